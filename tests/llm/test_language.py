import numpy as np
import pyarrow as pa
import pytest

from forgetide.llm.language import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(["aa", "bb"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, generate_text(1, 40), None), (91, None, "cc"), (92, "7", "dd")]
    return fit_language_model(create_documents_df(spark, TRAINING_ROWS + invalid_rows))


def features(texts, kernel=SpectrumKernel()):
    return np.concatenate(
        [vectors for _, vectors in kernel.passages(pa.array(texts))]
    ).astype(np.float64)


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def get_char_ngrams(text):
        return {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }

    ngrams_a = get_char_ngrams("banana bandana")
    ngrams_b = get_char_ngrams("ananas")
    vector_a, vector_b = features(
        ["Banana bandana", "ananas"], SpectrumKernel(max_order=3, bits=20)
    )
    assert vector_a @ vector_b == pytest.approx(
        len(ngrams_a & ngrams_b) / (len(ngrams_a) * len(ngrams_b)) ** 0.5
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    model,
):
    x_train = features([text for _, text, _ in TRAINING_ROWS])
    x_test = features([generate_text(99, 30), generate_text(99, 30, "bb")])
    y_train = np.array(
        [[lang == "aa", lang == "bb"] for *_, lang in TRAINING_ROWS], float
    )
    dual_coef = np.linalg.solve(
        x_train @ x_train.T + 0.01 * np.eye(len(x_train)), y_train
    )
    assert model.languages == ["aa", "bb"]
    assert x_test @ model.weights == pytest.approx(
        x_test @ x_train.T @ dual_coef, abs=1e-3
    )


def test_predicts_correctly_with_small_sample_and_few_landmarks(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(n, 15, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 200)
        ],
    )
    small_model = fit_language_model(
        docs_df.filter("doc_id < 200"), examples_per_language=20, landmarks=8
    )
    assert (
        identify_languages(docs_df, small_model).filter("lang <> lang_pred").isEmpty()
    )


def test_fit_is_robust_to_shared_boilerplate_header(spark):
    # Synthetic boilerplate header.
    header = " ".join(map(str, range(1_000, 1_500)))
    rows = [
        (n, f"{header} {generate_text(n, 600, lang)}", lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    header_model = fit_language_model(create_documents_df(spark, rows), landmarks=16)
    assert (
        identify_languages(create_documents_df(spark, TRAINING_ROWS), header_model)
        .filter("lang <> lang_pred OR score < 0.8")
        .isEmpty()
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                f"{generate_text(1, 3_000)} {generate_text(2, 9_000, 'bb')}",
                "12 + 3",
                None,
            ],
        ),
        "score",
    )
    (_, language, score), *undetermined_rows = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert language == "bb" and 0.6 < score < 0.95
    assert undetermined_rows == [(1, "und", 0), (2, "und", 0)]


def test_filters_out_low_confidence_documents(spark, model):
    texts = [
        generate_text(1, 50),
        generate_text(2, 50, "bb"),
        f"{generate_text(3, 50)} {generate_text(4, 35, 'bb')}",
        "",
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "lang_pred", "document"
    )
    filtered_df = filter_by_language_confidence(docs_df, model, min_score=0.8)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(0, "mine"), (1, "mine")]


def test_model_without_labeled_examples_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(1, "some text", None)])
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0)]
