"""Training sequence packing using the Harmonic bin packing algorithm (Lee and Lee, 1985).

A document segment longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class
``k``, and a sequence of that class holds exactly ``k`` segments. This needs no sorting and only one
open sequence per class, so each task packs its own partition as a stream, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import select_texts
from tallyline.llm.tasks import Columns, map_partitions
from tallyline.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BATCH_BYTES, Vocabulary

_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, size_class int"
)
_SEQUENCES_PER_TASK = 1 << 32
_SEGMENT_BATCH_SIZE = 1024


class Piece(NamedTuple):
    """A segment of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(frozen=True)
class HarmonicPacking:
    """Packs sequences of ``capacity`` tokens using ``classes`` size classes.

    The last class holds all short segments. A document is not split if it leaves at most a
    ``max_slack`` fraction of its class's slot empty. Otherwise, a segment that exactly fills the
    next smaller slot is split off. ``max_slack`` thus bounds padding at the cost of more splits.
    """

    capacity: int = 4096
    classes: int = 16
    max_slack: float = 0.05

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity:
            raise ValueError(
                "there must be from one class to one per token of a sequence"
            )

    def sequences(
        self, documents: Iterable[Piece]
    ) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and segments of each packed sequence.

        Sequences in the last class are filled to capacity, splitting any segment that overflows.
        Segments left over from other classes are flushed into that class at the end, so only the
        final sequence can be incomplete.
        """
        open_bins, buffer, remaining_capacity = defaultdict(list), [], self.capacity

        def pack_greedily(segment: Piece) -> Iterator[tuple[int, list[Piece]]]:
            nonlocal buffer, remaining_capacity
            while len(segment.ids):
                head, segment = segment.split(remaining_capacity)
                buffer.append(head)
                remaining_capacity -= len(head.ids)
                if not remaining_capacity:
                    yield self.classes, buffer
                    buffer, remaining_capacity = [], self.capacity

        for segment in (
            segment for document in documents for segment in self._cut(document)
        ):
            size_class = self.capacity // len(segment.ids)
            if size_class >= self.classes:
                yield from pack_greedily(segment)
                continue
            open_bins[size_class].append(segment)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
        for segment in (
            segment for segments in open_bins.values() for segment in segments
        ):
            yield from pack_greedily(segment)
        if buffer:
            yield self.classes, buffer

    def _cut(self, remainder: Piece) -> Iterator[Piece]:
        while length := len(remainder.ids):
            size_class = max(self.capacity // length, 1)
            slot_size = self.capacity // size_class
            if size_class < self.classes and length < (1 - self.max_slack) * slot_size:
                slot_size = self.capacity // (size_class + 1)
            segment, remainder = remainder.split(slot_size)
            yield segment


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packer: HarmonicPacking = HarmonicPacking()
) -> DataFrame:
    """Tokenize and pack documents, assigning each token to exactly one segment of one sequence.

    Returns one row per segment with ``doc_id``, ``start`` (in the document), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and the sequence's ``size_class``.
    Null or empty text encodes to just the end token. Every row is packed, even if its ``doc_id``
    is duplicated or null. Sequence ids are unique but not consecutive. Each partition is sorted
    first so that task retries are deterministic.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"])
            ):
                yield Piece(doc_id, len(ids), 0, ids)

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        sequences = packer.sequences(tokenize_batches(batches))
        for sequence_id, (size_class, segments) in enumerate(sequences, first_id):
            offset = 0
            for doc_id, doc_tokens, start, ids in segments:
                yield doc_id, start, len(
                    ids
                ), ids.tobytes(), doc_tokens, sequence_id, offset, size_class
                offset += len(ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*rows))
            for rows in batched(generate_rows(batches), _SEGMENT_BATCH_SIZE)
        )

    sorted_df = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return map_partitions(sorted_df, pack_partition, _SEGMENTS_SCHEMA, TEXT_BATCH_BYTES)


def build_padded_sequences(
    segments_df: DataFrame, pad_id: int, capacity: int = HarmonicPacking.capacity
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row has the sequence's token ``ids`` and its segments' ``doc_ids`` and ``lengths``.
    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_count = F.sum("length")
    pad_length = (
        F.when(F.bit_count(token_count) == 1, 0)
        .otherwise(capacity - token_count)
        .cast("int")
    )
    grouped_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments.alias("all"), pad_length.alias("missing")
    )
    token_ids = F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), F.col("missing")
        )
    )
    return grouped_df.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )
