"""Small synthetic corpora and reference tokenization helpers for testing the operators."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = {
    "aa": "ka ki ku ta ti no mi ra shi".split(),
    "bb": "sch ung ber lich keit ver üt zu en".split(),
}

# Nulls, blanks, non-ASCII whitespace and uppercase letters, and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "x",
    "a\x00b\x1fc\x7f",
    "İ \u212a É\u00a0é\u2028 ẞ",
    "😀 𝒳y 😀",
    "12 34",
]


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(rows):
    """Build an Arrow table of documents from texts (ids assigned by position), (doc_id, text) or (doc_id, text, lang)."""
    normalized_rows = [
        (*row, "aa")[:3] if isinstance(row, tuple) else (index, row, "aa")
        for index, row in enumerate(rows)
    ]
    records = [
        (*row, "web", None if row[1] is None else len(row[1]))
        for row in normalized_rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record, strict=True)) for record in records],
        DOCUMENT_SCHEMA,
    )


def create_documents_df(spark, rows):
    return spark.createDataFrame(table(rows))


def with_conflicting_columns(docs_df, *column_names):
    """Add columns that collide with output or intermediate names, plus one that needs escaping and a map column."""
    conflicting_columns = dict.fromkeys([*column_names, "a.b`c"], F.lit("mine"))
    return docs_df.withColumns(
        {**conflicting_columns, "tags": F.create_map(F.lit(1), F.lit(2))}
    )


def write_corpus(output_dir, rows, benchmark=(), labels=()):
    pq.write_table(table(rows), output_dir / "documents.parquet")
    for name, schema, values in (
        (
            "benchmark",
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
            benchmark,
        ),
        (
            "labels",
            pa.schema(dict.fromkeys(["doc_id", "quality", "toxic"], pa.int64())),
            labels,
        ),
    ):
        records = [dict(zip(schema.names, row, strict=True)) for row in values]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(corpus_dir, table_name="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()
    ]


def ascii_lowercase(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
