"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the input tables. All stages except
the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgetide.llm import decontamination, jaccard, language, packing, secret_scan
from forgetide.llm.queries import tokenize_documents, read_corpus
from forgetide.llm.randomness import RandomnessModel, bootstrap_samples
from forgetide.session import materialize_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no labelled language. Drops all rows if no labels exist."""
    return language.filter_by_language_confidence(
        docs, language.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first. Wordless texts never match."""
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reach 5% benchmark overlap and strip benchmark text from the rest. Null texts are kept."""
    return decontamination.decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random-looking tokens. No rows are dropped, and null texts stay null."""
    return secret_scan.mask_secrets(docs, RandomnessModel.fit(bootstrap_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with token ids and sequence positions. A null text yields only the end token."""
    return packing.pack_pieces(tokenize_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
