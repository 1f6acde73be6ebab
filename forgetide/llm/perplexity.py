"""Score documents with an n-gram model and classify their quality by perplexity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetide.llm.columns import text_or_empty
from forgetide.llm.key_filter import BloomFilter
from forgetide.llm.ngrams import NgramModel, token_keys
from forgetide.llm.tasks import annotate, prepare_workers
from forgetide.llm.weight_blocks import sum_weights
from forgetide.llm.weight_table import HEAD_KEYS, PARTIAL_SUMS_SCHEMA, WeightTable
from forgetide.operators.skew import HotKeys
from forgetide.session import materialize_as_table

_BATCH_BYTES = 1 << 19
_STEPS_PER_DECADE = 1_000


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct texts of documents that every label marks as good and none marks as toxic."""
    trusted = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.zeroifnull(F.max("toxic")).alias("toxic")
    )
    trusted = trusted.filter("quality = 1 AND toxic = 0").select("doc_id")
    docs = docs.select("doc_id", "text")
    # Pre-filter with a Bloom filter to reduce the join's shuffle. ID types must match, or they would hash differently.
    if docs.schema["doc_id"].dataType == trusted.schema["doc_id"].dataType:
        prepare_workers(docs.sparkSession)
        key = F.xxhash64("doc_id")
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            BloomFilter.of(trusted.select(key.alias("key")), "key")
        )
        docs = docs.filter(
            F.arrow_udf(
                lambda keys: pa.array(bloom_filter.value.may_hold(keys.to_numpy())),
                "boolean",
            )(key)
        )
    return docs.join(trusted, "doc_id", "left_semi").select("text").distinct()


def score_ngrams(
    docs: DataFrame, model: NgramModel, max_broadcast_keys: int = HEAD_KEYS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (n-grams found in the model) and ``log10_probability``.

    At most ``max_broadcast_keys`` n-grams are broadcast at a time. The rest of the model stays sharded and is joined.
    ``docs`` is re-read for each model slice, so it must be deterministic.
    """
    # Include the document ID in the hash so that duplicate texts do not cause skew.
    doc_key = F.shiftright(
        F.xxhash64(*{"doc_id"}.intersection(docs.columns), text_or_empty()), 1
    ).alias("owner")
    slices = [(part.keys, weights, part.shards) for part, weights in model.slices]
    slice_sums = (
        sum_weights(docs.select(doc_key, "text"), slices, max_broadcast_keys)
        if slices
        else None
    )
    unigram_table = WeightTable(model.weights, max_broadcast_keys)
    broadcast_weights = unigram_table.head

    def score_batch(texts: pa.Array) -> dict:
        token_counts, keys = token_keys(texts)
        text_indices = np.repeat(np.arange(len(texts)), token_counts)
        return {
            "n_tokens": token_counts,
            **broadcast_weights.value.partial_sums(text_indices, keys, len(texts)),
        }

    document = F.struct("*").dropFields("text").alias("document")
    rows = docs.drop("n_tokens", "n_known", "log10_probability").select(
        document, doc_key, "text"
    )
    partial_scores = annotate(
        rows,
        score_batch,
        f"n_tokens long, {PARTIAL_SUMS_SCHEMA}",
        batch_bytes=_BATCH_BYTES,
    ).drop("text")
    scored = unigram_table.complete(partial_scores)
    n_known = F.col("n_found")
    weight = F.col("weight")
    if slice_sums is not None:
        higher_order_sums = slice_sums.withColumnsRenamed(
            {"n_found": "longer_found", "weight": "longer_weight"}
        )
        scored = scored.join(higher_order_sums, "owner", "left")
        n_known = n_known + F.col("longer_found")
        weight = weight + F.col("longer_weight")
    log_prob = weight + model.per_token * F.col("n_tokens")
    return scored.select(
        "document.*",
        "n_tokens",
        n_known.alias("n_known"),
        log_prob.alias("log10_probability"),
    )


def classify_by_perplexity(scored: DataFrame, keep_share: float = 0.9) -> DataFrame:
    """Add ``perplexity``, ``bucket``, ``max_perplexity`` and ``kept`` to the result of :func:`score_ngrams`.

    Perplexities are not comparable across languages, so quantiles are computed per ``lang``, including null. They cover
    all documents with at least one word and are rounded up to a multiple of 0.001 in log10 space. Terciles define the
    ``head``, ``middle`` and ``tail`` buckets, and ``max_perplexity`` is the ``keep_share`` quantile. Ties at a threshold
    go to the lower-perplexity side. Texts with no words go to ``tail`` and are not kept.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("the share to keep must be above 0 and at most 1")
    log_perplexity = -F.col("log10_probability") / F.col("n_tokens")
    rows = scored.drop("perplexity", "bucket", "max_perplexity", "kept").select(
        F.struct("*").alias("document"),
        F.struct("lang").alias("language"),
        F.pow(10, log_perplexity).alias("perplexity"),
        F.when(F.col("n_tokens") > 1, F.ceil(log_perplexity * _STEPS_PER_DECADE)).alias(
            "step"
        ),
    )
    rows = materialize_as_table(rows, "perplexities")
    step = F.col("step")

    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy(step)) / F.sum(
        "count"
    ).over(language_window)
    histogram = (
        rows.filter(step.isNotNull())
        .groupBy("language", step)
        .count()
        .withColumn("share", cumulative_share)
    )

    def quantile(level: float) -> Column:
        return F.min(F.when(F.col("share") >= level, step))

    thresholds = histogram.groupBy("language").agg(
        quantile(1 / 3).alias("head"),
        quantile(2 / 3).alias("middle"),
        quantile(keep_share).alias("last_kept"),
    )
    # Materialize the thresholds so Spark knows their size and broadcasts them, unless there are too many languages.
    hot_keys = HotKeys.of(rows, "language")
    thresholds = materialize_as_table(thresholds, "perplexity-cuts")
    return hot_keys.join_spread(
        hot_keys.spread(rows, "document.doc_id"), thresholds, "left"
    ).select(
        "document.*",
        "perplexity",
        F.when(step <= F.col("head"), "head")
        .when(step <= F.col("middle"), "middle")
        .otherwise("tail")
        .alias("bucket"),
        F.pow(10, F.col("last_kept") / _STEPS_PER_DECADE).alias("max_perplexity"),
        F.coalesce(step <= F.col("last_kept"), F.lit(False)).alias("kept"),
    )
