"""Shared helpers for near-duplicate search: size-bounded tiling and connected components."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import broadcast_if_small, skew_aware_join
from tallyline.llm.tasks import Columns, map_groups
from tallyline.operators.graphs import find_component_roots
from tallyline.plans.lineage import materialize_to_parquet


def search_tiles(
    df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``search_fn(probes, entries)`` per tile, covering each pair in a bucket exactly once.

    The input has ``bucket``, ``node`` and ``is_probe`` columns. If a bucket's probe or entry side
    exceeds ``tile_rows`` rows, it is hash-partitioned by node into blocks of about that size, and
    each block is paired with every block of the other side. This spreads a skewed bucket over many
    tasks without dropping rows.
    """
    is_probe = F.col("is_probe")

    def count_blocks(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / tile_rows), F.lit(1)).cast(
            "int"
        )

    block_counts = df.groupBy("bucket").agg(
        count_blocks(is_probe).alias("down"), count_blocks(~is_probe).alias("across")
    )
    skewed_buckets = materialize_to_parquet(
        block_counts.filter(F.greatest("down", "across") > 1), "crowded-buckets"
    )
    probe_blocks, entry_blocks = (
        F.coalesce(name, F.lit(1)).cast("long") for name in ("down", "across")
    )
    own_block = F.pmod(
        F.xxhash64("node"), F.when(is_probe, probe_blocks).otherwise(entry_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_probe, entry_blocks).otherwise(probe_blocks) - 1
    )
    other_block = F.col("other_block")
    tile_id = F.when(is_probe, own_block * entry_blocks + other_block).otherwise(
        other_block * entry_blocks + own_block
    )
    tiled = (
        df.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .withColumn("other_block", F.explode(other_block_ids))
        .select(*df.columns, tile_id.alias("tile"))
    )

    def process_tile(group: pa.Table) -> Columns:
        probes = group.filter(group["is_probe"])
        entries = group.filter(pc.invert(group["is_probe"]))
        return search_fn(probes, entries) if len(probes) and len(entries) else []

    return map_groups(tiled, ["bucket", "tile"], process_tile, schema)


class UnionFind:
    """Union-find over the nodes of one tile, so that each tile emits at most one edge per node."""

    def __init__(self, probes: np.ndarray, entries: np.ndarray) -> None:
        self.nodes, indices = np.unique(
            np.concatenate([probes, entries]), return_inverse=True
        )
        self.probe_places = indices[: len(probes)]
        self.entry_places = indices[len(probes) :]
        self._roots = np.arange(len(self.nodes))

    def link(self, probes: np.ndarray, entries: np.ndarray) -> None:
        """Merge the components of each probe-entry pair, given as row indices."""
        left = self.probe_places[probes]
        right = self.entry_places[entries]
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in the component of each of ``nodes``."""
        return self.nodes[self._roots]


def assign_component_representatives(
    members: DataFrame, edges: DataFrame, rank: Column
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``rank`` in each member's connected component.

    Members have a ``node``, which need not be unique. Edges connect a ``src`` to a ``dst`` node.
    """
    components = skew_aware_join(members, find_component_roots(edges), "node", "left")
    components = materialize_to_parquet(
        components.withColumn("root", F.coalesce("root", "node")), "classes"
    )
    representatives = components.groupBy("root").agg(F.min(rank).alias("leader"))
    return skew_aware_join(components, representatives, "root").drop("root")
