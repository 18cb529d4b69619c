"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyline.plans.lineage import checkpoint_dataframe

SALT_COLUMN = "_salt"
HOT_KEY_ROWS = 10_000
# Each hash is 8 bytes, which limits a broadcast to tens of megabytes.
MAX_BROADCAST_HASHES = 1_000_000

_SALTS_PER_TASK = 4
_HASH = "_key_hash"
_WAYS = "_ways"
_COPY = "_copy"
_SHUFFLED_COPIES = 256


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns with null-safe equality, returning each key column once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def prefilter_by_join_keys(
    history: DataFrame, batch_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Prefilter a large ``history`` before joining it to ``batch_df``, which has ``row_count`` rows.

    For a small batch, a broadcast semi join on key hashes keeps only the history that may match,
    so the rest is never shuffled. For a large batch, ``history`` is returned unchanged.
    """
    if row_count > MAX_BROADCAST_HASHES:
        return history
    key_hashes = F.broadcast(
        batch_df.select(F.xxhash64(*keys).alias("_hash")).distinct()
    )
    return history.join(key_hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a skewed key column: ``count`` keys covering ``row_count`` rows in total.

    Keys are not collected to the driver; ``table`` holds each key's hash and salt bucket count.
    """

    key: str
    key_type: DataType | None = None
    table: DataFrame | None = None
    count: int = 0
    row_count: int = 0

    @classmethod
    def of_sizes(cls, key_counts: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> "HotKeys":
        """Find keys with at least ``hot_rows`` rows, given a table of keys and their row counts.

        A key's salt bucket count grows with its row count, capped at enough to cover every task.
        """
        key, count_col = key_counts.columns
        num_partitions = int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = _SALTS_PER_TASK * F.least(
            F.ceil(F.max(count_col) / hot_rows), F.lit(num_partitions)
        )
        hot_groups = key_counts.filter(F.col(count_col) >= hot_rows).groupBy(
            F.xxhash64(key).alias(_HASH)
        )
        table = checkpoint_dataframe(
            hot_groups.agg(
                num_salts.cast("int").alias(_WAYS), F.sum(count_col).alias("_rows")
            )
        )
        count, row_count = table.agg(F.count("*"), F.sum("_rows")).first()
        return cls(
            key,
            key_counts.schema[key].dataType,
            table.drop("_rows"),
            count,
            row_count or 0,
        )

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Find keys with at least ``hot_rows`` rows by scanning the key column once."""
        return cls.of_sizes(df.groupBy(key).agg(F.count("*").alias("_rows")), hot_rows)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        if not self.count:
            return df, df.limit(0)
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def scatter(self, skewed_df: DataFrame) -> DataFrame:
        """Salt the skewed side by row hash, so that salts are deterministic across task retries."""
        salt = F.pmod(F.hash(*skewed_df.columns), F.col(_WAYS))
        return self._with_ways(skewed_df).withColumn(SALT_COLUMN, salt).drop(_WAYS)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the lookup side's hot-key rows once per salt value."""
        return (
            self._with_ways(lookup_df)
            .withColumn(SALT_COLUMN, _explode_range(F.col(_WAYS)))
            .drop(_WAYS)
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the key, salting only if there are hot keys."""
        if not self.count:
            return skewed_df.join(lookup_df, self.key, how)
        return (
            self.scatter(skewed_df)
            .join(self.replicate(lookup_df), [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        if not self.count:
            return df.withColumn(_WAYS, F.lit(1))
        return self._match(df, "left").withColumn(_WAYS, F.coalesce(_WAYS, F.lit(1)))

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the hot-key table, using a salted join if it is too large to broadcast."""
        key_matches = F.xxhash64(F.col(self.key).try_cast(self.key_type)) == F.col(
            _HASH
        )
        if self.count <= MAX_BROADCAST_HASHES:
            return df.join(F.broadcast(self.table), key_matches, how).drop(_HASH)
        replicas = self.table.withColumn(_COPY, _explode_range(F.lit(_SHUFFLED_COPIES)))
        replica_matches = F.pmod(F.hash(*df.columns), F.lit(_SHUFFLED_COPIES)) == F.col(
            _COPY
        )
        return df.join(replicas, key_matches & replica_matches, how).drop(_HASH, _COPY)


def _explode_range(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), end - 1))


def salted_lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting hot keys to avoid skew.

    Hot keys are detected eagerly, which costs one extra scan of ``skewed_df``.
    """
    return HotKeys.measure(skewed_df, key, hot_rows).join(skewed_df, lookup_df, how)
