"""Row numbers, running totals and lag over window partitions that are too large for one task.

A window function sends each group to a single task, and the groups here (a whole table, one poller's polls,
the busiest repository's events) can be most of the data. Rows are therefore range-partitioned by sort key into
slices of about equal size. Each slice is windowed independently, then merged with the aggregates of earlier slices.

The input is read more than once. Materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768

_SAMPLES_PER_SLICE = 32
_SLICE = "_slice"
_SORT_KEY = "_sort_key"


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over all rows preceding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    within_slice: Callable[[WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> PrecedingAggregate:
    """Return the sum of ``value`` over preceding rows, or 0 for the first row."""
    return PrecedingAggregate(
        value,
        F.sum,
        lambda rows: F.sum(value).over(_before(rows)),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def preceding_max(value: Column) -> PrecedingAggregate:
    """Return the maximum of ``value`` over preceding rows, or null for the first row."""
    return PrecedingAggregate(
        value, F.max, lambda rows: F.max(value).over(_before(rows)), F.greatest
    )


def previous_row(*columns: str) -> PrecedingAggregate:
    """The previous row as a struct; null for the first row. ``columns`` must start with the sort order."""
    row = F.struct(*columns)
    return PrecedingAggregate(row, F.max, F.lag(row).over, F.coalesce)


def with_preceding_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group, and return the rows in sort order.

    ``order`` is ascending with nulls first and must be unique within a group. Group columns must not be null.
    """
    sliced_df, slices = _with_range_bucket(rows, [*group_cols, *order])
    carry_cols = {name: f"_carried_{name}" for name in aggregates}

    cross_slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    carry_df = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            *group_cols,
            _SLICE,
            (F.row_number().over(cross_slice_window) > 1).alias("_continues"),
            *[
                agg.aggregate(F.col(name))
                .over(_before(cross_slice_window))
                .alias(carry_cols[name])
                for name, agg in aggregates.items()
            ],
        )
        .filter("_continues")
    )

    slice_window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order)
    windowed_df = sliced_df.repartitionById(slices, _SLICE).withColumns(
        {name: agg.within_slice(slice_window) for name, agg in aggregates.items()}
    )
    # Only a slice's first group can continue from an earlier slice, so fewer than MAX_SLICES rows are broadcast.
    return windowed_df.join(
        F.broadcast(carry_df), [_SLICE, *group_cols], "left"
    ).select(
        *rows.columns,
        *[
            agg.merge(F.col(name), F.col(carry_cols[name])).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return with_preceding_aggregates(
        rows, order, group_cols, **{name: preceding_sum(F.lit(1))}
    ).withColumn(name, F.col(name) + 1)


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark pushes the row number limit below the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def _before(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, -1)


def _with_range_bucket(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a slice id that is non-decreasing in ``order``, and return the DataFrame and the number of slices.

    The range boundaries are embedded in the plan as literals, so a retried task assigns each row to the same slice.
    They are estimated from a sample, which affects how balanced the slices are but not the result.
    """
    keyed_df = rows.withColumn(_SORT_KEY, F.struct(*order))
    count = rows.count()
    target_slices = max(
        2, rows.sparkSession.sparkContext.defaultParallelism, count / ROWS_PER_SLICE
    )
    slices = 2 ** math.ceil(math.log2(min(target_slices, MAX_SLICES)))
    boundaries = _estimate_range_boundaries(keyed_df.select(_SORT_KEY), count, slices)
    pivots_type = ArrayType(keyed_df.schema[_SORT_KEY].dataType)

    # Binary search over the boundaries: each step appends one bit to the slice id.
    sliced_df = keyed_df.withColumn(_SLICE, F.lit(0))
    step = slices
    while step > 1:
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[step // 2 :: step])}]"), pivots_type
        )
        upper_half = F.when(F.col(_SORT_KEY) >= F.get(pivots, _SLICE), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(_SLICE, 2 * F.col(_SLICE) + upper_half)
        step //= 2
    return sliced_df.drop(_SORT_KEY), slices


def _estimate_range_boundaries(keys: DataFrame, count: int, slices: int) -> list[str]:
    """Return the estimated lower bound of each slice as JSON."""
    fraction = min(1.0, slices * _SAMPLES_PER_SLICE / max(count, 1))
    sample_df = keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(_SORT_KEY)).alias("keys")
    )
    lower_bounds = F.transform(
        F.sequence(F.lit(0), F.lit(slices - 1)),
        lambda slice_id: F.to_json(
            F.get("keys", (slice_id / slices * F.size("keys")).cast("int"))
        ),
    )
    return [key or "null" for key in sample_df.select(lower_bounds).first()[0]]
