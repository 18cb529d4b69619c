"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and give each a threshold of -1 or more, such that the
thresholds sum to ``distance - m + 1``. Two fingerprints within the distance are then within the
threshold in at least one partition (Qin et al., 2018). Any such allocation has full recall, so
each fingerprint uses the one estimated to produce the fewest candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.linking import UnionFind, search_tiles
from tallyline.llm.tasks import Columns, map_partitions, split_by_size, aggregate_counts

FINGERPRINT_BITS = 64
TILE_ROWS = 20_000
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 200

_HISTOGRAM_BITS = 16
_MAX_BATCH_VALUES = 1 << 20

BitPositions = tuple[int, ...]


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``src``, ``dst``) edges with the same components as all pairs within ``distance``.

    ``fingerprints`` is a materialised table of distinct ``node`` values. The number of bit
    partitions defaults to the cheapest for the row count; neither it nor the tile size affects
    the connected components.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    count = fingerprints.count()
    plan = SearchPlan.measure(
        fingerprints,
        distance,
        num_partitions or choose_partition_count(count, distance),
    )
    num_buckets = max(ceil(2 * count * len(plan.partitions) / tile_rows), 1)
    signatures = map_partitions(
        fingerprints, plan.signatures, "node long, key long, is_probe boolean"
    )
    signatures = signatures.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.lit(num_buckets))
    )
    return search_tiles(
        signatures,
        partial(_verify_candidates, distance),
        "src long, dst long",
        tile_rows,
    )


def choose_partition_count(count: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions need more probes, but each probe matches fewer candidates.
    """

    def estimate_cost(num_partitions: int) -> float:
        thresholds = [(distance - i) // num_partitions for i in range(num_partitions)]
        num_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // num_partitions, threshold)
            for threshold in thresholds
        )
        return num_probes * (
            PROBE_COST + count / 2 ** (FINGERPRINT_BITS / num_partitions)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, num_partitions: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of nearly equal width.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Grouping correlated bits
    confines skew to a few partitions, which the threshold allocation can then skip.
    """
    means = np.diag(cooccurrence) / max(count, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    covariance = cooccurrence / max(count, 1) - np.outer(means, means)
    correlation = (
        np.abs(covariance) / np.outer(stddevs, stddevs) * (1 - np.eye(FINGERPRINT_BITS))
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for i in range(num_partitions):
        selected = []
        for _ in range((FINGERPRINT_BITS + i) // num_partitions):
            candidate_corr = correlation[np.ix_(unassigned, selected or unassigned)]
            scores = (
                candidate_corr.sum(axis=1) if selected else candidate_corr.max(axis=1)
            )
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs[partition, units, fingerprint]`` is the cost of the threshold ``units - 1``. All
    ``distance + 1`` units must be allocated.
    """
    num_partitions, num_levels, count = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.full((num_partitions, count), num_levels - 1)
    for i in range(num_partitions - 1, 0, -1):
        units[i] = choices[i - 1][units[0], np.arange(count)]
        units[0] -= units[i]
    return units - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and, for each of their segments, corpus frequencies by distance and value."""

    distance: int
    count: int
    partitions: list[BitPositions]
    shares: dict[BitPositions, np.ndarray]

    @classmethod
    def measure(
        cls, fingerprints: DataFrame, distance: int, num_partitions: int
    ) -> "SearchPlan":
        """Build a plan from fixed-size aggregates: bit correlations, then value histograms."""

        def update_cooccurrence(
            cooccurrence: np.ndarray, batch: pa.RecordBatch
        ) -> None:
            bits = _unpack_bits(batch["node"].to_numpy()).astype(np.float64)
            cooccurrence[:FINGERPRINT_BITS] += (bits.T @ bits).astype(np.int64)
            cooccurrence[FINGERPRINT_BITS] += len(batch)

        sums = aggregate_counts(
            fingerprints, update_cooccurrence, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS)
        )
        count = int(sums[FINGERPRINT_BITS, 0])
        partitions = group_correlated_bits(
            sums[:FINGERPRINT_BITS], count, num_partitions
        )
        segments = [
            segment
            for partition in partitions
            for segment in _split_partition(partition)
        ]

        def update_histograms(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = _unpack_bits(batch["node"].to_numpy())
            for histogram, segment in zip(histograms, segments):
                np.add.at(histogram, _pack_bits(bits, segment), 1)

        histograms = aggregate_counts(
            fingerprints, update_histograms, (len(segments), 1 << _HISTOGRAM_BITS)
        )
        frequencies = {
            segment: _count_by_distance(
                histogram / max(count, 1), len(segment), distance
            )
            for segment, histogram in zip(segments, histograms)
        }
        return cls(distance, count, partitions, frequencies)

    def thresholds(self, nodes: np.ndarray) -> np.ndarray:
        """Return the allocated thresholds, indexed by (partition, fingerprint)."""
        bits = _unpack_bits(nodes)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(nodes)))
        for cost, partition in zip(costs, self.partitions):
            probe_counts = [
                float(_hamming_ball_size(len(partition), radius))
                for radius in range(len(cost) - 1)
            ]
            cost[1:] = (
                self._candidates(bits, partition) + PROBE_COST * np.c_[probe_counts]
            )
        return allocate_thresholds(costs)

    def _candidates(self, bits: np.ndarray, partition: BitPositions) -> np.ndarray:
        """Estimate candidates per threshold, assuming a partition's segments are independent."""
        segments = _split_partition(partition)
        pmf, *other_pmfs = (
            self.shares[segment][:, _pack_bits(bits, segment)] for segment in segments
        )
        for other_pmf in other_pmfs:
            convolved = [
                (pmf[dist::-1] * other_pmf[: dist + 1]).sum(axis=0)
                for dist in range(len(pmf))
            ]
            pmf = np.stack(convolved)
        return self.count * pmf.cumsum(axis=0, dtype=np.float64)

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield, per partition, each fingerprint's key and all probe keys within its threshold."""
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for partition, thresholds in zip(self.partitions, self.thresholds(nodes)):
                keys = nodes & _build_bit_masks([partition])
                yield nodes, keys, np.zeros(len(nodes), bool)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    masks = _hamming_ball_masks(partition, int(threshold))
                    rows = np.flatnonzero(thresholds == threshold)
                    for chunk in split_by_size(
                        np.full(len(rows), len(masks)), _MAX_BATCH_VALUES
                    ):
                        probe_keys = (keys[rows[chunk], None] ^ masks).ravel()
                        probe_nodes = nodes[rows[chunk]].repeat(len(masks))
                        yield probe_nodes, probe_keys, np.ones(len(probe_keys), bool)


def _verify_candidates(distance: int, probes: pa.Table, entries: pa.Table) -> Columns:
    """Verify candidate pairs that share a key in one tile, and link each node to its local root."""
    entries = entries.sort_by("key")
    probe_nodes = probes["node"].to_numpy()
    entry_nodes = entries["node"].to_numpy()
    entry_keys = entries["key"].to_numpy()
    probe_keys = probes["key"].to_numpy()
    offsets = np.searchsorted(entry_keys, probe_keys)
    counts = np.searchsorted(entry_keys, probe_keys, side="right") - offsets
    union_find = UnionFind(probe_nodes, entry_nodes)
    for chunk in split_by_size(counts, _MAX_BATCH_VALUES):
        sizes = counts[chunk]
        left = np.arange(chunk.start, chunk.stop).repeat(sizes)
        right = np.arange(len(left)) + (offsets[chunk] + sizes - sizes.cumsum()).repeat(
            sizes
        )
        is_match = (
            np.bitwise_count((probe_nodes[left] ^ entry_nodes[right]).view(np.uint64))
            <= distance
        )
        union_find.link(left[is_match], right[is_match])
    roots = union_find.roots()
    return union_find.nodes[roots != union_find.nodes], roots[roots != union_find.nodes]


def _unpack_bits(nodes: np.ndarray) -> np.ndarray:
    return (nodes[:, None] >> np.arange(FINGERPRINT_BITS)) & 1


def _split_partition(partition: BitPositions) -> list[BitPositions]:
    segments = np.array_split(partition, ceil(len(partition) / _HISTOGRAM_BITS))
    return [tuple(segment.tolist()) for segment in segments]


def _pack_bits(bits: np.ndarray, segment: BitPositions) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _count_by_distance(histogram: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value."""
    values = np.arange(1 << width)
    masses = np.zeros((distance + 1, len(values)), np.float32)
    masses[0] = histogram[values]
    for bit in range(width):
        masses[1:] += masses[:-1, values ^ (1 << bit)]
    return masses


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


@cache
def _hamming_ball_masks(partition: BitPositions, radius: int) -> np.ndarray:
    return _build_bit_masks(
        [bits for size in range(radius + 1) for bits in combinations(partition, size)]
    )


def _build_bit_masks(groups: list[BitPositions]) -> np.ndarray:
    return np.array([sum(1 << bit for bit in bits) for bits in groups], np.uint64).view(
        np.int64
    )
