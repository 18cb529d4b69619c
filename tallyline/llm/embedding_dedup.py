"""Near-duplicate embeddings: candidates from an inverted multi-index, verified by exact cosine.

Identical vectors are searched once, as one *node*. A node is stored in its own cell and probes
the cells nearest to it. Cells of one grid row share a bucket, so a vector travels once per
bucket that it visits and not once per cell. Tasks count links and unite their ends on the spot;
no pair is ever written.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import bounded_sample, skew_aware_join
from tallyline.llm.linking import (
    UnionFind,
    search_tiles,
    assign_component_representatives,
)
from tallyline.llm.multi_index import VECTOR_BATCH_SIZE, MultiIndex
from tallyline.llm.numerics import normalize_rows
from tallyline.llm.tasks import Columns, map_partitions, map_slices, binary_to_matrix
from tallyline.plans.lineage import Workspace, staged, materialize_to_parquet

_ROUTED_SCHEMA = (
    "node long, copies long, vector binary, cells binary, bucket long, is_probe boolean"
)
_MATCHES_SCHEMA = "node long, root long, links long"
_PROBE_BATCH_SIZE = 256
_SAMPLES_PER_CENTROID = 8


@dataclass(frozen=True)
class SearchConfig:
    """What counts as a link, and how the index is sized.

    Pairs at exactly ``min_cosine`` are found with ``target_recall``. The codebooks are fitted on
    at most ``sample_size`` vectors and grow with the table, aiming at ``cell_rows`` vectors per
    cell. A task compares about ``tile_rows`` vectors with as many.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.995
    sample_size: int = 32_768
    cell_rows: int = 64
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if not (-1 <= self.min_cosine <= 1 and 0 < self.target_recall <= 1):
            raise ValueError("the cosine must lie in [-1, 1] and the recall in (0, 1]")


def find_near_duplicate_embeddings(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link the rows whose ``embedding`` values have at least the search's cosine.

    Every row gets ``vec_id``, its ``n_links`` to other rows, the smallest id that links lead to
    as ``component_id``, and ``kept`` if that is its own. No link is below the cosine. Vectors
    that are null, empty or zero, or that hold a null or a value that is not finite, link with
    nothing, nor do vectors of different lengths. A repeated row links to its repeats, and a null
    id names a component only if it has no other.
    """
    packed, dtype = _serialize_embeddings(embeddings)
    with Workspace() as space:
        rows = space.stage(packed)
        loners = materialize_to_parquet(
            rows.filter(F.isnull("digest")).select("vec_id"), "unusable-vectors"
        )
        usable = rows.filter(F.isnotnull("digest"))
        nodes = usable.groupBy("digest", "width", "vector").agg(
            F.count("*").alias("copies")
        )
        nodes = space.stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        searches = (
            _search_neighbors(
                nodes.filter(F.col("width") == width), count, dtype, width, search
            )
            for width, count in nodes.groupBy("width")
            .count()
            .filter("count > 1")
            .collect()
        )
        nothing = embeddings.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
        found = space.stage(reduce(DataFrame.union, searches, nothing))
        degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        counted = nodes.join(degrees, "node", "left").select("digest", "node", n_links)
        members = skew_aware_join(
            usable.select("vec_id", "digest"), counted, "digest"
        ).drop("digest")
        links = found.select("node", "root").toDF("src", "dst")
        grouped = assign_component_representatives(
            space.stage(members), links, F.col("vec_id")
        )
    alone = loners.select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = grouped.select(
        "vec_id", "n_links", F.col("leader").alias("component_id")
    ).union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def estimate_link_recall(
    embeddings: DataFrame,
    found: DataFrame,
    search: SearchConfig = SearchConfig(),
    one_in: int = 20,
) -> float:
    """The share of their true links that a result has for the ids divisible by ``one_in``.

    These rows are compared with all rows by brute force, tile by tile. Without links it is 1.
    """

    def count(probes: pa.Table, entries: pa.Table) -> Columns:
        width = probes["bucket"][0].as_py()
        sides = (
            normalize_rows(binary_to_matrix(rows["vector"], dtype, width))
            for rows in (probes, entries)
        )
        return [
            [
                sum(
                    len(left)
                    for left, _ in _find_similar_pairs(*sides, search.min_cosine)
                )
            ]
        ]

    packed, dtype = _serialize_embeddings(embeddings)
    is_query = F.col("vec_id") % one_in == 0
    with staged(packed.filter(F.isnotnull("digest"))) as usable:
        rows = usable.withColumn("is_probe", F.explode(F.lit([False, True])))
        rows = rows.filter(is_query | ~F.col("is_probe"))
        rows = rows.withColumnsRenamed({"vec_id": "node", "width": "bucket"})
        tiles = search_tiles(rows, count, "pairs long", search.tile_rows)
        true_links = (tiles.agg(F.sum("pairs")).first()[0] or 0) - usable.filter(
            is_query
        ).count()
    (found_links,) = found.filter(is_query).agg(F.sum("n_links")).first()
    return found_links / true_links if true_links > 0 else 1.0


def _serialize_embeddings(embeddings: DataFrame) -> tuple[DataFrame, str]:
    """Each usable vector as bytes with its digest and width, else nulls; and the numbers' type."""
    is_single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    dtype, kind = ("<f4", "array<float>") if is_single else ("<f8", "array<double>")

    def describe(vector: np.ndarray | None) -> tuple:
        if vector is None or not np.isfinite(vector).all() or not vector.any():
            return None, None, None
        content = vector.astype(dtype).tobytes()
        return sha256(content).digest(), len(vector), content

    def work(batch: pa.RecordBatch) -> Columns:
        vectors = batch["embedding"].to_numpy(zero_copy_only=False)
        return batch["vec_id"], *zip(*map(describe, vectors))

    given = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(kind)
    )
    return (
        map_slices(given, work, "vec_id long, digest binary, width int, vector binary"),
        dtype,
    )


def _search_neighbors(
    nodes: DataFrame, count: int, dtype: str, width: int, search: SearchConfig
) -> DataFrame:
    """Per tile, the linked nodes of one width with their local root and their links there."""

    def vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return normalize_rows(binary_to_matrix(rows["vector"], dtype, width))

    sample = vectors(
        bounded_sample(nodes, "digest", search.sample_size).select("vector").toArrow()
    )
    side = ceil(
        min(sqrt(count / search.cell_rows), len(sample) / _SAMPLES_PER_CENTROID)
    )
    index = MultiIndex.fit(sample, side, search.min_cosine, search.target_recall)
    # A bucket gets several times more probes than entries, and both should fit one tile.
    buckets_per_row = min(ceil(8 * count / side / search.tile_rows), side)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                block = batch.slice(start, VECTOR_BATCH_SIZE)
                cells = index.cells(vectors(block))
                block = block.append_column(
                    "cells", pa.array(map(bytes, cells.astype("<u4")))
                )
                buckets = cells * buckets_per_row // side
                yield *block.columns, buckets[:, 0], np.zeros(len(block), bool)
                buckets = np.sort(buckets, axis=1)
                rows, places = np.nonzero(np.diff(buckets, axis=1, prepend=-1))
                yield *block.take(rows).columns, buckets[rows, places], np.ones(
                    len(rows), bool
                )

    def verify(probes: pa.Table, entries: pa.Table) -> Columns:
        pairs = _find_similar_pairs(
            vectors(probes), vectors(entries), search.min_cosine
        )
        return _count_links(probes, entries, pairs, index)

    routed = map_partitions(
        nodes.select("node", "copies", "vector"), route, _ROUTED_SCHEMA
    )
    return search_tiles(routed, verify, _MATCHES_SCHEMA, search.tile_rows)


def _find_similar_pairs(
    probes: np.ndarray, entries: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        left, right = np.nonzero(
            probes[start : start + _PROBE_BATCH_SIZE] @ entries.T >= min_cosine
        )
        yield left + start, right


def _count_links(
    probes: pa.Table,
    entries: pa.Table,
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    index: MultiIndex,
) -> Columns:
    """Count each link once for each of its ends, over all tiles.

    A probe finds the close entries in the cells that it visits, and counts them for itself. It
    counts for the entry too, unless that one visits the probe's cell and so finds it in turn.
    """
    forest = UnionFind(probes["node"].to_numpy(), entries["node"].to_numpy())
    asking, stored = (
        binary_to_matrix(rows["cells"], "<u4", index.visits)
        for rows in (probes, entries)
    )
    reaches, entry_homes = _match_probed_cells(asking, stored)
    answers, probe_homes = _match_probed_cells(stored, asking)
    probe_copies = probes["copies"].to_numpy()
    entry_copies = entries["copies"].to_numpy()
    links = np.zeros(len(forest.nodes), np.int64)
    for left, right in pairs:
        is_other = forest.probe_places[left] != forest.entry_places[right]
        found = is_other & reaches[left, entry_homes[right]]
        left, right = left[found], right[found]
        forest.link(left, right)
        one_way = ~answers[right, probe_homes[left]]
        np.add.at(links, forest.probe_places[left], entry_copies[right])
        np.add.at(links, forest.entry_places[right], probe_copies[left] * one_way)
    return forest.nodes[links > 0], forest.roots()[links > 0], links[links > 0]


def _match_probed_cells(
    visitors: np.ndarray, hosts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each visitor visits each of the hosts' own cells, and each host's column there."""
    homes, columns = np.unique(hosts[:, 0], return_inverse=True)
    places = np.searchsorted(homes, visitors).clip(max=len(homes) - 1)
    rows, steps = np.nonzero(homes[places] == visitors)
    visited = np.zeros((len(visitors), len(homes)), bool)
    visited[rows, places[rows, steps]] = True
    return visited, columns
