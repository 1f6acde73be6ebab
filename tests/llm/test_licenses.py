import pytest

from forgetide.llm import licenses
from forgetide.llm.license_templates import NOTICES, Template
from tests.llm.corpora import (
    create_documents_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan

NOTICE_WORDS = [f"n{i}" for i in range(40)]
TEMPLATES = [
    Template("notice", "own", " ".join(NOTICE_WORDS), 0.7),
    Template("name", "ab", "A-B"),
    Template("none", "", ""),
]


def spans(scanned_df):
    return [
        [tuple(span) for span in row.licenses]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("broadcast_words", [1_000, 0], ids=["broadcast", "shuffled"])
def test_edits_shift_alignment_and_lower_match_score(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", broadcast_words)
    cases = [
        (["x", *NOTICE_WORDS, "x"], [(1, 41, 1.0)]),
        (
            [
                *NOTICE_WORDS[:20],
                *"the holder is somebody else".split(),
                *NOTICE_WORDS[20:],
            ],
            [(0, 45, 1 - 5 / 45)],
        ),
        (
            [*NOTICE_WORDS[:10], *NOTICE_WORDS[14:30], "x", *NOTICE_WORDS[31:]],
            [(0, 36, 1 - 5 / 40)],
        ),
        (NOTICE_WORDS * 2, [(0, 40, 1.0), (40, 80, 1.0)]),
        (NOTICE_WORDS[:20], []),
        ([*NOTICE_WORDS[:20], *["x"] * 30, *NOTICE_WORDS[20:]], []),
        (
            [
                word
                for i in range(0, 40, 10)
                for word in NOTICE_WORDS[i + 5 : i + 10] + NOTICE_WORDS[i : i + 5]
            ],
            [],
        ),
    ]
    docs = create_documents_df(spark, [" ".join(words) for words, _ in cases])
    assert spans(
        licenses.scan_licenses(docs, licenses.build_template_table(spark, TEMPLATES))
    ) == [
        [
            (start, end, "own", "notice", pytest.approx(score))
            for start, end, score in expected
        ]
        for _, expected in cases
    ]


def test_license_name_matches_each_occurrence_once_per_duplicate_row(spark, capsys):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b, A.B a")] * 2 + [(2, None)]),
        "licenses",
        "name",
        "_salt",
    )
    scanned_df = licenses.scan_licenses(
        docs, licenses.build_template_table(spark, TEMPLATES)
    )
    assert spans(scanned_df) == [
        [(0, 2, "ab", "name", 1.0), (2, 4, "ab", "name", 1.0)]
    ] * 2 + [[]]
    assert scanned_df.select("name", "_salt").first() == ("mine", "mine")
    assert "Python" not in get_query_plan(scanned_df, capsys)
    assert (
        spans(licenses.scan_licenses(docs, licenses.build_template_table(spark, [])))
        == [[]] * 3
    )


def test_detects_standard_notices_in_prose_with_one_word_changed(spark):
    def embed_edited_notice(words):
        return " ".join(
            [
                generate_text(1, 50),
                *words[:5],
                "changed",
                *words[6:],
                generate_text(2, 50),
            ]
        )

    docs = create_documents_df(
        spark, [embed_edited_notice(plain_words(notice.text)) for notice in NOTICES]
    )
    for notice, matches in zip(
        NOTICES,
        spans(licenses.scan_licenses(docs, licenses.build_template_table(spark))),
        strict=True,
    ):
        assert [
            (start, name) for start, _, _, name, _ in matches if name.endswith("notice")
        ] == [(50, notice.name)]
