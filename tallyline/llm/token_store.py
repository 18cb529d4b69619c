"""Token ids stored as raw binary shards, with an index for constant-time document lookup.

A store is a directory with three kinds of files, all little-endian:

- ``shard-N.bin``: token ids only, sorted by ascending ``doc_id`` within and across shards.
- ``index-N.bin``: the pilots of a minimal perfect hash, then one ``SLOT_DTYPE`` record per document.
  A document's fingerprint is the XXH64 of its id; modulo the file count, it selects the index file.
- ``manifest.json``: the token id dtype and the file sizes. It is written last.

XXH64 is a bijection on 64-bit integers, so checking the stored fingerprint gives no false positives.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm import perfect_hash
from tallyline.llm.corpus import select_texts
from tallyline.llm.perfect_hash import PILOT_DTYPE
from tallyline.llm.tasks import Columns, map_groups, map_partitions, split_by_size
from tallyline.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BATCH_BYTES, Vocabulary
from tallyline.plans.lineage import staged

DOCS_PER_SHARD = 20_000
KEYS_PER_INDEX = 50_000
# Offset and length are in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)

_MANIFEST_FILE = "manifest.json"
_SPARK_HASH_SEED = 42
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, length int"
_MAX_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """A fully written store at an absolute path or URI that all executors can access via Arrow."""

    path: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        path: str,
        docs_per_shard: int = DOCS_PER_SHARD,
        keys_per_index: int = KEYS_PER_INDEX,
    ) -> "TokenStore":
        """Tokenize all documents into a new store, using 16-bit ids if the vocabulary allows.

        A null or empty text encodes to just the end token. Rows with a null id are dropped, as they
        cannot be looked up. Rows with duplicate ids are all stored, sorted by text, and the index
        points to the first. Files are written atomically, so tasks can be retried.
        """
        filesystem, directory = fs.FileSystem.from_uri(path)
        if filesystem.get_file_info(f"{directory}/{_MANIFEST_FILE}").is_file:
            raise FileExistsError(f"{path} holds a token store already")
        filesystem.create_dir(directory)
        valid_docs = select_texts(docs).filter(F.isnotnull("doc_id"))
        num_docs = valid_docs.count()
        shuffle_partitions = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        num_shards = max(ceil(num_docs / docs_per_shard), int(shuffle_partitions))
        num_indexes = max(ceil(num_docs / keys_per_index), 1)
        id_type = "<u2" if vocabulary.largest_id() < 1 << 16 else TOKEN_ID_DTYPE
        sorted_docs = valid_docs.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        with staged(_write_shards(sorted_docs, vocabulary, id_type, path)) as locations:
            token_counts = dict(locations.groupBy("shard").sum("length").collect())
            key_counts = dict(_write_indexes(locations, num_indexes, path).collect())
        manifest = {
            "id_type": id_type,
            "shard_tokens": [
                token_counts.get(shard, 0)
                for shard in range(max(token_counts, default=0) + 1)
            ],
            "index_keys": [key_counts.get(index, 0) for index in range(num_indexes)],
        }
        with _create_file_atomically(path, _MANIFEST_FILE) as file:
            file.write(json.dumps(manifest).encode())
        return cls.open(path)

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open an existing store. Does not require a Spark session."""
        with _open_input_file(path, _MANIFEST_FILE) as file:
            return cls(path, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, in three small reads: pilot, slot and payload."""
        key_hash = xxh64_intdigest(np.array(doc_id, "<i8").tobytes(), _SPARK_HASH_SEED)
        fingerprint = np.array([key_hash], np.uint64)
        index = int(fingerprint.view(np.int64)[0]) % len(self.index_keys)
        if not (num_keys := self.index_keys[index]):
            return None
        with _open_input_file(self.path, _index_name(index)) as file:
            pilot = _read_array(
                file,
                PILOT_DTYPE,
                perfect_hash.compute_buckets(fingerprint, num_keys)[0],
                1,
            )
            slot_index = perfect_hash.compute_slots(fingerprint, pilot, num_keys)[0]
            (slot,) = _read_array(
                file, SLOT_DTYPE, slot_index, 1, skip=_pilot_bytes(num_keys)
            )
        if slot["fingerprint"] != key_hash:
            return None
        with _open_input_file(self.path, _shard_name(slot["shard"])) as file:
            return _read_array(file, self.id_type, slot["offset"], slot["length"])

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up documents in bulk, returning one row per distinct ``doc_id`` found in the store.

        Each row has ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``ids`` and
        ``shard``. Adjacent documents are fetched in a single read.
        """
        lookup_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        lookup_keys = lookup_keys.withColumns(
            _build_index_key_columns(len(self.index_keys))
        )
        lookup_keys = lookup_keys.repartition("index").sortWithinPartitions("index")
        locations = map_partitions(lookup_keys, self._locate, _LOCATIONS_SCHEMA)
        offset_bucket = F.floor(F.col("offset") / _MAX_BATCH_TOKENS)
        locations = locations.repartition(
            len(self.shard_tokens), "shard", offset_bucket
        )
        schema = "doc_id long, start long, n_tokens long, ids binary, shard int"
        return map_partitions(
            locations.sortWithinPartitions("shard", "offset"), self._fetch, schema
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for keys in _split_batch(batch, np.diff(batch["index"].to_numpy()) != 0):
                index = keys["index"][0].as_py()
                if not (num_keys := self.index_keys[index]):
                    continue
                with _open_input_file(self.path, _index_name(index)) as file:
                    pilots = _read_array(
                        file, PILOT_DTYPE, 0, perfect_hash.pilot_count(num_keys)
                    )
                    slots = _read_array(
                        file, SLOT_DTYPE, 0, num_keys, skip=_pilot_bytes(num_keys)
                    )
                fingerprints = keys["fingerprint"].to_numpy().view(np.uint64)
                slots = slots[_lookup_slots(fingerprints, pilots, num_keys)]
                is_stored = slots["fingerprint"] == fingerprints
                doc_ids = keys["doc_id"].filter(is_stored)
                slots = slots[is_stored]
                yield doc_ids, slots["shard"], slots["offset"], slots["length"]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_starts = np.cumsum([0, *self.shard_tokens])
        for docs in chain.from_iterable(map(_iter_contiguous_batches, batches)):
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in docs.columns
            )
            with _open_input_file(self.path, _shard_name(shards[0])) as file:
                ids = _read_array(file, self.id_type, offsets[0], lengths.sum()).astype(
                    TOKEN_ID_DTYPE
                )
            payloads = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids, lengths.cumsum()[:-1])
            ]
            yield doc_ids, shard_starts[shards] + offsets, lengths, payloads, shards


def _write_shards(
    docs: DataFrame, vocabulary: Vocabulary, id_type: str, path: str
) -> DataFrame:
    """Write each partition as one shard and return each document's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, offset = TaskContext.get().partitionId(), 0
        with _create_file_atomically(path, _shard_name(shard)) as file:
            for batch in batches:
                encoded = vocabulary.encode(batch["text"])
                file.write(np.concatenate(encoded).astype(id_type).tobytes())
                lengths = np.array([len(ids) for ids in encoded])
                offsets = offset + lengths.cumsum() - lengths
                yield batch["doc_id"], np.full(len(batch), shard), offsets, lengths
                offset += lengths.sum()

    return map_partitions(docs, write_partition, _LOCATIONS_SCHEMA, TEXT_BATCH_BYTES)


def _write_indexes(places: DataFrame, num_indexes: int, path: str) -> DataFrame:
    """Write the index files and return the number of keys in each."""

    def write_index(keys: pa.Table) -> Columns:
        index = keys["index"][0].as_py()
        fingerprints = keys["fingerprint"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(fingerprints)
        order = np.argsort(_lookup_slots(fingerprints, pilots, len(keys)))
        slots = np.rec.fromarrays(
            [keys[name].to_numpy()[order] for name in SLOT_DTYPE.names], SLOT_DTYPE
        )
        with _create_file_atomically(path, _index_name(index)) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return [index], [len(keys)]

    first_locations = places.groupBy("doc_id", "shard").agg(
        F.min("offset").alias("offset"), F.min_by("length", "offset").alias("length")
    )
    index_entries = first_locations.withColumns(_build_index_key_columns(num_indexes))
    return map_groups(index_entries, ["index"], write_index, "index long, keys long")


def _build_index_key_columns(num_indexes: int) -> dict[str, Column]:
    fingerprint = F.xxhash64("doc_id")
    return {
        "fingerprint": fingerprint,
        "index": F.pmod(fingerprint, F.lit(num_indexes)),
    }


def _lookup_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, num_keys)]
    return perfect_hash.compute_slots(fingerprints, key_pilots, num_keys)


def _iter_contiguous_batches(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batches of documents that are contiguous within a shard."""
    _, shards, offsets, lengths = (column.to_numpy() for column in places.columns)
    for adjacent in _split_batch(
        places, (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1])
    ):
        yield from (
            adjacent[rows]
            for rows in split_by_size(adjacent["length"].to_numpy(), _MAX_BATCH_TOKENS)
        )


def _split_batch(
    batch: pa.RecordBatch, split_after: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [0, *(np.flatnonzero(split_after) + 1), len(batch)]
    return (batch[start:stop] for start, stop in pairwise(bounds))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _index_name(index: int) -> str:
    return f"index-{index:07d}.bin"


def _pilot_bytes(num_keys: int) -> int:
    return perfect_hash.pilot_count(num_keys) * PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype | str, start: int, count: int, skip: int = 0
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, skip + int(start) * itemsize), dtype, count
    )


def _open_input_file(path: str, name: str) -> pa.NativeFile:
    filesystem, directory = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(f"{directory}/{name}")


@contextmanager
def _create_file_atomically(path: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, directory = fs.FileSystem.from_uri(path)
    temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, f"{directory}/{name}")
