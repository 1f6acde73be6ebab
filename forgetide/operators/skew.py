"""Salted joins for skewed data, where a few hot keys may account for a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.session import materialize

HOT_KEY_ROWS = 50_000
CROWDED_KEY_ROWS = 1_000
LISTED_KEYS = 1_000
MAX_SALTS = 4_096

_MIN_SALTS = 8
_SAMPLED_ROWS_PER_HOT_KEY = 50
_HASH = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ``key`` values that have too many rows for one task, grouped by required salt count.

    The top ``LISTED_KEYS`` keys are inlined in the plan as literals. If there are more, ``table`` holds all hot keys
    and serves as a salt count lookup. Each key that needs it has under 0.1% of the rows, so that join is not skewed.

    Salting affects only partitioning. The join result is the same whichever keys are treated as hot.
    """

    key: tuple[str, ...]
    hashes_by_salts: Mapping[int, Sequence[int]] = field(default_factory=dict)
    table: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, *key: str) -> HotKeys:
        """Detect hot keys for a low fan-out join, where each row has only a few matches."""
        return cls._find(rows, key, HOT_KEY_ROWS)

    @classmethod
    def crowded(cls, rows: DataFrame, *key: str) -> HotKeys:
        """Detect hot keys for a many-to-many join, where the output can be quadratic in a key's row count."""
        return cls._find(rows, key, CROWDED_KEY_ROWS)

    @classmethod
    def _find(cls, rows: DataFrame, key: tuple[str, ...], threshold: int) -> HotKeys:
        """Find keys with at least ``threshold`` rows, estimated from a sample."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        required_salts = _MIN_SALTS * F.pow(
            2, F.floor(F.log2(F.col("rows") / threshold))
        )
        hot_keys = (
            rows.select(*key)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*key).alias(_HASH))
            .agg((F.count("*") / fraction).alias("rows"))
            .filter(F.col("rows") >= threshold)
            .withColumn(_SALTS, F.least(required_salts, F.lit(MAX_SALTS)).cast("int"))
        )
        top_keys = hot_keys.orderBy(F.desc("rows")).take(LISTED_KEYS)
        hashes_by_salts = defaultdict(list)
        for key_hash, _, salts in top_keys:
            hashes_by_salts[salts].append(key_hash)
        return cls(
            key,
            dict(hashes_by_salts),
            (
                materialize(hot_keys.drop("rows"))
                if len(top_keys) == LISTED_KEYS
                else None
            ),
        )

    def under(self, *key: str) -> HotKeys:
        """Return the same hot keys with different key column names."""
        return HotKeys(key, self.hashes_by_salts, self.table)

    @property
    def join_key(self) -> list[str]:
        return [*self.key, _SALT] if self.hashes_by_salts else list(self.key)

    def spread(self, skewed_df: DataFrame, *hash_cols: str) -> DataFrame:
        """Assign a salt to each row of a hot key by hashing ``hash_cols`` (all columns by default)."""
        if not self.hashes_by_salts:
            return skewed_df
        row_hash = F.hash(*(hash_cols or skewed_df.columns))
        return (
            self._with_salts(skewed_df, row_hash)
            .withColumn(_SALT, F.pmod(row_hash, F.col(_SALTS)))
            .drop(_SALTS)
        )

    def copy(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self.hashes_by_salts:
            return other_df
        salt = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
        return (
            self._with_salts(other_df, F.hash(*other_df.columns))
            .withColumn(_SALT, salt)
            .drop(_SALTS)
        )

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt ``skewed_df`` and join it to ``other_df``. ``how`` is inner, left, left_semi or left_anti."""
        return self.join_spread(self.spread(skewed_df), other_df, how)

    def join_spread(
        self, salted_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, for rows already salted by :meth:`spread`."""
        return salted_df.join(self.copy(other_df), self.join_key, how).drop(_SALT)

    def _with_salts(self, rows: DataFrame, row_hash: Column) -> DataFrame:
        """Add each row's salt count. Inlined keys need no lookup, so their rows join on ``row_hash`` to avoid skew."""
        key_hash = F.xxhash64(*self.key)
        inlined_salts = F.coalesce(
            *[
                F.when(key_hash.isin(*hashes), salts)
                for salts, hashes in self.hashes_by_salts.items()
            ]
        )
        if self.table is None:
            return rows.withColumn(_SALTS, F.coalesce(inlined_salts, F.lit(1)))
        keyed_df = rows.withColumn(
            _HASH, F.when(inlined_salts.isNull(), key_hash).otherwise(row_hash)
        )
        joined_df = keyed_df.join(self.table, _HASH, "left").drop(_HASH)
        return joined_df.withColumn(_SALTS, F.coalesce(inlined_salts, _SALTS, F.lit(1)))


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to ``other_df`` on ``key``, salting the hot keys of ``skewed_df``, which is read twice."""
    return HotKeys.of(skewed_df, *key).join(skewed_df, other_df, how)
