"""Exact rankings and medians, without sorting all rows or a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.lineage import checkpoint_dataframe

_VALUES_PER_BUCKET = 4096


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. The ordering must have no ties.

    Rows are range-partitioned, sorted and checkpointed to keep their order stable. A row's number
    is its position in its partition plus the row counts of all earlier partitions; only one row
    per partition is broadcast.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
    )
    sorted_df = checkpoint_dataframe(sorted_df)
    partition_stats = sorted_df.groupBy("_partition").agg(
        F.count("*").alias("size"), F.min("_place").alias("low")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_partition")) - F.col("size")
    offsets = partition_stats.select(
        "_partition", (preceding_count - F.col("low") + 1).alias("_shift")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_partition")
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median of an integer column per key. Neither column may contain nulls.

    Equal values are counted first and ranked within range buckets, so a task processes either
    one bucket of a key or one row per bucket, however many rows the key has.
    """
    value_counts = df.groupBy(key, value_col).count()
    value_counts = value_counts.withColumn(
        "band", F.floor(F.col(value_col) / _VALUES_PER_BUCKET)
    )
    value_counts = value_counts.repartition(key, "band")
    key_window = Window.partitionBy(key)
    buckets = value_counts.groupBy(key, "band").agg(F.sum("count").alias("size"))
    buckets = buckets.select(
        key,
        "band",
        (F.sum("size").over(key_window.orderBy("band")) - F.col("size")).alias(
            "before"
        ),
        F.sum("size").over(key_window).alias("all"),
    )
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    ranked = value_counts.join(buckets, [key, "band"]).withColumn(
        "up_to", cumulative_count
    )
    # A middle value has at most half the rows below it and at most half above it.
    count_below = F.col("up_to") - F.col("count")
    middle_values = ranked.filter(
        (2 * count_below <= F.col("all")) & (2 * F.col("up_to") >= F.col("all"))
    )
    return middle_values.groupBy(key).agg(F.avg(value_col).alias(output_col))
