"""Deterministic, size-limited document sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.operators.ordering import top_k_per_group

MAX_CLASSES = 1_000

_HASH_RANGE = 1 << 53


def sample_per_class(
    docs: DataFrame, label: Column, size: int, value_col: str = "text"
) -> DataFrame:
    """Sample up to ``size`` distinct values per label, including null, and return them with ``label`` and ``position``.

    Sampling is hash-based, so the result does not depend on partitioning. Rows are pre-filtered to roughly twice the
    sample size before the shuffle.
    """
    labelled = docs.select(
        label.alias("label"), value_col, F.xxhash64("doc_id", value_col).alias("draw")
    )
    class_counts = labelled.groupBy(F.xxhash64("label")).count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the documents have more than {MAX_CLASSES} different labels")
    class_sizes = F.create_map(
        *[F.lit(value).cast("long") for row in class_counts for value in row]
    ).cast("map<long, long>")
    uniform_draw = F.pmod("draw", F.lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = labelled.filter(
        uniform_draw * class_sizes[F.xxhash64("label")] < 2 * size + 20
    )
    return top_k_per_group(
        candidates.select("label", value_col).distinct(),
        ["label"],
        [F.xxhash64(value_col), value_col],
        size,
    )
