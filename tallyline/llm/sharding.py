"""Size-bounded sharding that co-locates document groups, using best-fit decreasing bin packing.

Groups are hashed into *buckets* of bounded size (the ``lane`` column), each packed in one task.
A bucket seals all its bins except the least full. That bin's groups are combined into small
bundles, which become the next level's items, until a single bucket is enough. This leaves one
underfilled shard for the whole corpus rather than one per bucket, and shuffles sizes, never texts.
"""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.best_fit import best_fit_decreasing
from tallyline.llm.corpus import broadcast_if_small, skew_aware_join, text_or_empty
from tallyline.llm.tasks import Columns, map_groups
from tallyline.operators.ranking import add_global_row_number
from tallyline.plans.lineage import Workspace, materialize_to_parquet

ITEMS_PER_BUCKET = 100_000

# A bucket carries over at most about twice this fraction of a full bucket's item count.
_BUNDLE_FRACTION = 1 / 32
_INITIAL_SLACK = 2**-11


def shard_by_capacity(
    docs: DataFrame,
    capacity: int,
    group_key: Column | None = None,
    lane_items: int = ITEMS_PER_BUCKET,
) -> DataFrame:
    """Bin-pack all rows into shards of at most ``capacity`` bytes without splitting any group.

    Each output row has ``doc_id``, ``size`` (UTF-8 text bytes plus 1), ``text_crc32``, ``shard``
    and its ``slot`` in that shard, both numbered consecutively from 0. Rows are grouped by
    ``group_key``, which defaults to the text; null is treated as empty. A group that exceeds the
    capacity gets its own shard. Every row gets its own slot, even with duplicate or null ids.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    with Workspace() as workspace:
        doc_sizes, group_sizes = _compute_sizes(docs, group_key, workspace)
        return _assign_shards(
            doc_sizes, _pack_levels(group_sizes, capacity, lane_items, workspace)
        )


def shard_evenly(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    lane_items: int = ITEMS_PER_BUCKET,
) -> DataFrame:
    """Like ``shard_by_capacity``, with a near-minimal capacity that fits the data in ``num_shards``.

    The capacity starts just above an even split and grows until the packing fits. Larger groups
    get their own shards, and the rest share the others. Too few groups leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with Workspace() as workspace:
        doc_sizes, group_sizes = _compute_sizes(docs, group_key, workspace)
        target_size, slack = (
            _compute_target_shard_size(group_sizes, num_shards),
            _INITIAL_SLACK,
        )
        while True:
            with Workspace() as attempt_workspace:
                levels = _pack_levels(
                    group_sizes,
                    ceil(target_size * (1 + slack)),
                    lane_items,
                    attempt_workspace,
                )
                if _get_sealed_bin_sizes(levels).count() <= num_shards:
                    return _assign_shards(doc_sizes, levels)
            slack *= 2


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned by their assigned ``shard``.

    All columns are preserved except an existing ``shard``. A shard is written by multiple tasks, and
    its files in name order hold the rows in slot order. Rows with the same id and text stay together.
    """
    locations = assignments.groupBy(F.struct("doc_id", "text_crc32").alias("key"))
    locations = locations.agg(F.min(F.struct("shard", "slot")).alias("place"))
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    join_key = F.struct(
        doc_id, F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    joined = skew_aware_join(
        docs.select(F.struct("*").alias("row"), join_key.alias("key")), locations, "key"
    )
    sorted_docs = (
        joined.select("row", "place.*")
        .orderBy("shard", "slot")
        .select("row.*", "shard")
    )
    column_names = ["_replaced" if name == "shard" else name for name in docs.columns]
    sorted_docs.toDF(*column_names, "shard").drop("_replaced").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_sizes(
    docs: DataFrame, group_key: Column | None, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return per-document sizes without the text, and each group's total size keyed by ``item``."""
    content = text_or_empty().cast("binary")
    key = (
        content
        if group_key is None
        else F.coalesce(group_key.cast("string"), F.lit(""))
    )
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(key, 256)).alias("item"),
    )
    doc_sizes = workspace.stage(doc_sizes)
    return doc_sizes, workspace.stage(
        doc_sizes.groupBy("item").agg(F.sum("size").alias("size"))
    )


def _compute_target_shard_size(group_sizes: DataFrame, num_shards: int) -> float:
    """Return the average shard size after giving each oversized group its own shard."""
    (remaining_bytes,) = group_sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    for (size,) in (
        group_sizes.select("size").orderBy(F.desc("size")).take(num_shards - 1)
    ):
        if size * num_shards > remaining_bytes:
            remaining_bytes = remaining_bytes - size
            num_shards = num_shards - 1
    return max(remaining_bytes / num_shards, 1)


def _pack_levels(
    items: DataFrame, capacity: int, lane_items: int, workspace: Workspace
) -> list[DataFrame]:
    """For each level, map every ``item`` to its ``container``: a ``sealed`` bin or a bundle."""
    bundle_size = min(ceil(capacity / (_BUNDLE_FRACTION * lane_items)), capacity)
    schema = "item binary, size long, container binary, sealed boolean"
    levels = []
    while True:
        num_buckets = max(ceil(items.count() / max(lane_items, 2)), 1)
        pack_bucket = partial(
            _pack_bucket,
            len(levels),
            capacity,
            bundle_size if num_buckets > 1 else None,
        )
        bucketed = items.withColumn(
            "lane", F.pmod(F.xxhash64("item"), F.lit(num_buckets))
        )
        levels.append(
            workspace.stage(map_groups(bucketed, ["lane"], pack_bucket, schema))
        )
        if num_buckets == 1:
            return levels
        bundles = levels[-1].filter(~F.col("sealed")).groupBy("container").sum("size")
        items = workspace.stage(bundles.toDF("item", "size"))


def _pack_bucket(
    level: int, capacity: int, parcel_size: int | None, lane: pa.Table
) -> Columns:
    lane = lane.sort_by("item").combine_chunks()
    sizes = lane["size"].to_numpy()
    bins = np.array(best_fit_decreasing(sizes.tolist(), capacity))
    sealed = np.ones(len(bins), bool)
    if parcel_size:
        loads = np.bincount(bins, weights=sizes)
        sealed = bins != loads.argmin()
        bundles = best_fit_decreasing(sizes[~sealed].tolist(), parcel_size)
        bins[~sealed] = len(loads) + np.array(bundles)
    prefix = f"{level}/{lane['lane'][0]}"
    return (
        lane["item"].chunk(0),
        sizes,
        [f"{prefix}/{n}".encode() for n in bins.tolist()],
        sealed,
    )


def _get_sealed_bin_sizes(levels: list[DataFrame]) -> DataFrame:
    sealed = reduce(DataFrame.union, levels).filter("sealed")
    return sealed.groupBy("container").agg(F.sum("size").alias("size"))


def _assign_shards(doc_sizes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Number bins by descending size, propagate these shard ids down the levels, and assign slots."""
    bins = add_global_row_number(
        _get_sealed_bin_sizes(levels), [F.desc("size"), F.col("container")], "number"
    )
    bins = bins.select("container", (F.col("number") - 1).cast("int").alias("shard"))
    containers = bins
    for level in reversed(levels):
        items = level.join(containers, "container").select("item", "shard")
        containers = bins.union(items)
    sort_keys = [F.col(name) for name in ("shard", "item", "doc_id", "text_crc32")]
    numbered = add_global_row_number(
        skew_aware_join(doc_sizes, items, "item"), sort_keys, "number"
    )
    shard_starts = materialize_to_parquet(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shards"
    )
    slot = (F.col("number") - F.col("first")).alias("slot")
    assignments = numbered.join(broadcast_if_small(shard_starts), "shard")
    return assignments.select("doc_id", "size", "text_crc32", "shard", slot)
