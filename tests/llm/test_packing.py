import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgetide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    cut_examples,
    pack_pieces,
    pack_pool,
)
from forgetide.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\u00a0\x1fAΣ.!~\u0301\u03387😀", "it", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == expected

    assert_same_token_ids()


def test_pairs_pieces_with_complementary_loss_token_counts():
    lengths = np.array([50, 50, 50, 50])
    loss_tokens = np.array([5, 5, 45, 45])
    sequences, offsets = pack_pool(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [50, 50, 0, 0])


def test_rejects_oversized_pieces_and_invalid_limits():
    with pytest.raises(ValueError, match="does not fit"):
        pack_pool(np.array([5]), np.array([5]), SequenceLimits(loss_tokens=4))
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_instruction_packing_round_trips_and_respects_all_limits(spark, tokenizer_file):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    limits = SequenceLimits(64, 4, 24)
    # The prompts and answers are synthetic test data.
    rows = [
        (
            n,
            generate_text(n, rng.choice([1, 3, 40])),
            generate_text(-n, rng.choice([0, 1, 5, 30])),
        )
        for n in range(150)
    ]
    rows += [(200 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    examples_df = with_conflicting_columns(
        spark.createDataFrame(rows, ["doc_id", "question", "text"]), "prompt", "length"
    )
    packed_df = pack_pieces(
        cut_examples(examples_df, tokenizer_file, 2, limits, prompt="question"),
        limits,
        pool_pieces=60,
    )

    actual = []
    for sequence in assemble_sequences(packed_df, pad_id=1, limits=limits).collect():
        ids, segments = (
            np.frombuffer(sequence.token_ids, "<u4").tolist(),
            sequence.segments,
        )
        assert (
            len(ids) == 64
            and len(segments) <= 4
            and sum(segment.loss_tokens for segment in segments) <= 24
        )
        assert set(ids[sum(segment.length for segment in segments) :]) <= {1}
        for offset, length, loss_tokens, doc_id, start in segments:
            actual += [
                (doc_id, start + n, ids[offset + n], n >= length - loss_tokens)
                for n in range(length)
            ]

    expected = []
    for doc_id, *texts in rows:
        question_ids, answer_ids = (
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        )
        expected += [
            (doc_id, n, token, n >= len(question_ids))
            for n, token in enumerate([*question_ids, *answer_ids, 2])
        ]
    assert sorted(actual) == expected


def test_packing_is_independent_of_input_partitioning(spark, tokenizer_file):
    docs = create_documents_df(
        spark, [generate_text(n % 20, 10 * (n % 20)) for n in range(100)]
    )
    packings = [
        collect_sorted_rows(
            pack_pieces(cut_examples(docs.repartition(n), tokenizer_file, 2))
        )
        for n in (1, 3)
    ]
    assert packings[0] == packings[1]
