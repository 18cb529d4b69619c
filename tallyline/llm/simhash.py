"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.corpus import filter_kept_documents, text_hash, select_texts
from tallyline.llm.linking import assign_component_representatives
from tallyline.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_links
from tallyline.llm.tasks import Columns, map_slices
from tallyline.plans.lineage import staged, materialize_to_parquet
from tallyline.plans.parallelism import ensure_min_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_WHITESPACE_OR_END_RE = re.compile(rb"\s|\Z")
_BYTES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is a single shingle, and a text with no words hashes to 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text chunk at a time, to avoid holding all of the words in memory."""
    start, num_words, words = 0, 0, []
    while start < len(text):
        end = _WHITESPACE_OR_END_RE.search(text, start + _BYTES_AT_ONCE).start()
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + new_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
        start, num_words = end, num_words + len(new_words)
    if 0 < num_words < size:
        yield iter([b" ".join(words)])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Each output row has ``doc_id``, a hexadecimal ``fingerprint``, ``component_id`` (the smallest
    id in its cluster), a ``kept`` flag and ``text_hash``. Null, empty and blank texts all have
    fingerprint 0. Null ids sort last, and duplicate rows with the same id and text get the same
    result. Only distinct fingerprints are searched, so a group of exact duplicates costs no more
    than a single document.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        encoded = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = [fingerprint(text, shingle_words) for text in encoded]
        return batch["doc_id"], batch["text_hash"], fingerprints

    hashed = ensure_min_parallelism(select_texts(docs)).withColumn(
        "text_hash", text_hash()
    )
    members = map_slices(
        hashed, compute_fingerprints, "doc_id long, text_hash long, node long"
    )
    members = materialize_to_parquet(members, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    with staged(members.select("node").distinct()) as nodes:
        clustered = assign_component_representatives(
            members, find_hamming_links(nodes, max_distance), sort_key
        )
    return clustered.select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``find_near_duplicates``."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
