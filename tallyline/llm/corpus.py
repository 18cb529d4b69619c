"""Shared helpers for operators on document tables."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import MAX_BROADCAST_HASHES, salted_lookup_join
from tallyline.plans.lineage import materialize_to_parquet

_MIN_HOT_KEY_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text_or_empty())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_HASHES else df


def skew_aware_join(
    materialized_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, salting keys larger than an average partition.

    The number of hot keys is bounded by the shuffle partition count, regardless of table size.
    """
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return salted_lookup_join(
        materialized_df,
        lookup_df,
        key,
        how,
        max(materialized_df.count() // num_partitions, _MIN_HOT_KEY_ROWS),
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash, so the result is independent of partitioning."""
    key_hash = F.xxhash64(key, F.lit("sample"))
    modulus = max(ceil(df.count() / (2 * max_rows)), 1)
    return (
        df.filter(F.pmod(key_hash, F.lit(modulus)) == 0)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document marked ``kept``.

    Decisions are keyed by ``doc_id`` and ``text_hash``. Only dropped or duplicated keys are
    joined, so no text is shuffled as long as there are few enough to broadcast.
    """
    by_key = decisions.groupBy("doc_id", "text_hash")
    by_key = by_key.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
    flagged_keys = materialize_to_parquet(
        by_key.filter(~F.col("kept") | (F.col("repeats") > 1)), "verdicts"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), text_hash()
    ).toDF("row", "id", "hash")
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    kept_docs = keyed_docs.join(
        broadcast_if_small(flagged_keys), join_condition, "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys), join_condition, "left_semi"
        )
        kept_docs = kept_docs.union(duplicate_docs.dropDuplicates(["id", "hash"]))
    return kept_docs.select("row.*")
