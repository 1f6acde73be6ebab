"""Run the corpus operators with production settings on a directory of documents, benchmark and labels tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.llm import (
    context_mixing,
    decontamination,
    jaccard,
    language,
    licenses,
    ngrams,
    packing,
    perplexity,
    quality_rules,
    secret_scan,
    sharding,
)
from forgetide.llm.columns import text_or_empty
from forgetide.llm.license_templates import CORE_NAMES
from forgetide.llm.randomness import RandomnessModel, bootstrap_samples
from forgetide.session import materialize_as_table
from forgetide.sources.dataset import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with a CRC32 checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.cut_examples(docs, tokenizer_file, END_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False when ``doc_id`` is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with benchmark items and the spans to remove."""
    contamination = decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("removal_spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. Baseline columns cover only the four core license names."""
    scanned = licenses.scan_licenses(
        read_corpus(spark, data_dir), licenses.build_template_table(spark)
    )
    core_spans = F.filter(
        "licenses",
        lambda span: span["name"].isin([template.name for template in CORE_NAMES]),
    )
    return scanned.withColumn("core", core_spans).select(
        "doc_id",
        "n_words",
        F.size("core").cast("long").alias("n_base"),
        F.array_min("core.first_word").cast("long").alias("first_word"),
        F.array_max("core.first_word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("core.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_distinct("licenses.label")), ",").alias(
            "labels"
        ),
        F.zeroifnull(F.array_max("licenses.score")).alias("score"),
        _format_spans(F.col("licenses"), "label", "first_word", "end_word").alias(
            "spans"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's sequence ID and offset."""
    packed = packing.pack_pieces(
        tokenize_documents(read_corpus(spark, data_dir)).drop("token_ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document. Baseline columns cover only pattern matches, not model detections."""
    docs = read_corpus(spark, data_dir)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    return secret_scan.find_secrets(
        docs, RandomnessModel.fit(bootstrap_samples(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(
            _format_spans(filter_secrets(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training."""
    docs = read_corpus(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out(5)))
    )
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context mixing and a unigram baseline, both with a 10% holdout."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    train_docs = docs.filter(~held_out(10))
    unigram_model = ngrams.fit_unigrams(train_docs)
    scored = context_mixing.score_texts(
        docs, context_mixing.fit_context_mixing(train_docs)
    )
    return perplexity.score_ngrams(scored, unigram_model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        "bits_per_byte",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of trusted text and apply per-language thresholds."""
    docs = read_corpus(spark, data_dir).select("doc_id", "lang", "text")
    model = ngrams.fit_kneser_ney(
        perplexity.select_trusted_texts(docs, read_corpus(spark, data_dir, "labels"))
    )
    classified = perplexity.classify_by_perplexity(perplexity.score_ngrams(docs, model))
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "bucket", "kept"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively, linking documents with Jaccard similarity >= 85% on four-word shingles."""
    return jaccard.jaccard_join(read_corpus(spark, data_dir), width=4, percent=85)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's quality from rules alone. Very short or repetitive texts are always rejected."""
    signals = quality_rules.with_signals(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    fails_hard_filter = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return quality_rules.with_quality(
        materialize_as_table(signals.drop("text"), "quality-signals")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_hard_filter.alias("base_failed"),
        (~fails_hard_filter & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, co-locating identical texts."""
    sized_docs = sharding.with_sizes(read_corpus(spark, data_dir))
    rows = sized_docs.select(
        "doc_id", "size", "group", F.crc32(text_or_empty()).alias("text_crc32")
    )
    return sharding.assign_shards(rows, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
