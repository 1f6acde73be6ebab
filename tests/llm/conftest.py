import os

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def corpora(sample_feed, tmp_path_factory):
    """Return the paths to the sample, edge-case and empty corpora. The embedded credentials are fake."""
    benchmark_text = generate_text("item", 30)
    duplicate_text = generate_text("copied", 90)
    long_text = f"{generate_text('long', 120_000)} {benchmark_text} MIT license password=0123456789abcdef01 {'z' * 70_000}"
    flagged_text = f"😀 CC-BY cc by, Apache\nLicense. Token: 'AKIA{'Q7' * 8}' gnu general public {benchmark_text.upper()}"
    rows = [
        (n, generate_text(n, 60 + n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    rows += [
        (100 + n, text, [None, "aa"][n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [(200 + n, duplicate_text) for n in range(25)] + [
        (230, f"{duplicate_text} more"),
        (231, long_text),
        (232, flagged_text),
    ]
    rows += [
        (232, flagged_text),
        (232, "one\nline\none\nline two " * 30),
        (None, duplicate_text),
        (None, generate_text("nameless", 70)),
    ]
    benchmark = [
        (2, benchmark_text),
        (10, benchmark_text),
        (2, "x"),
        (None, "12, 34"),
        (5, None),
        (6, "..."),
    ]
    labels = [
        *((n, 1, 0) for n in range(20)),
        (0, 1, 0),
        (1, 0, 0),
        (2, 1, 1),
        (None, 1, 0),
        (100, 1, None),
    ]
    return {
        "sample": sample_feed,
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward-corpus"), rows, benchmark, labels
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus"), []),
    }
