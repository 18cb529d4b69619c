"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on the content, so shared passages produce identical chunks. Each text is
represented by its *signature* (the ``recipe`` column): the ordered list of its chunk hashes.
Chunks are deduplicated within each task and shuffled once to check for hash collisions. After
that, only signatures are shuffled.

Everything here is Spark SQL; no Python runs on the executors.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import (
    broadcast_if_small,
    skew_aware_join,
    filter_kept_documents,
    text_hash,
    select_texts,
)
from tallyline.plans.lineage import materialize_to_parquet

WHITE_SPACE = " \t\n\x0b\x0c\r"

# This encoding maps each byte to one character, so regexes treat all writing systems alike.
_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking parameters. None of them affects which texts compare equal.

    A chunk ends after the first anchor beyond ``shortest`` bytes, or else at ``longest``. An
    anchor is ``anchor_bytes`` long, and each position matches its own pseudo-random half of all
    byte values. Beyond ``4 * shortest`` bytes, half an anchor is enough, so writing systems with
    few distinct bytes also get content-defined boundaries. Chunk hashes are ``identifier_bits``
    wide, at most 64.
    """

    shortest: int = 512
    longest: int = 8192
    anchor_bytes: int = 9
    identifier_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into ordered chunks. Empty text yields no chunks."""
        anchor = [
            _build_anchor_byte_class(position) for position in range(self.anchor_bytes)
        ]
        strict_limit = min(4 * self.shortest, self.longest)
        strict = f".{{{self.shortest},{strict_limit}}}?" + "".join(anchor)
        lenient = f".{{{strict_limit},{self.longest}}}?" + "".join(
            anchor[: len(anchor) // 2]
        )
        pattern = f"(?s){strict}|{lenient}|.{{1,{self.longest}}}"
        chunk_strings = F.regexp_extract_all(
            F.decode(text.cast("binary"), _BYTE_ENCODING), F.lit(pattern), 0
        )
        return F.transform(chunk_strings, lambda chunk: F.encode(chunk, _BYTE_ENCODING))

    def identifier(self, chunk: Column) -> Column:
        """Return the chunk's hash, truncated to ``identifier_bits`` bits."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.identifier_bits)


def _build_anchor_byte_class(position: int) -> str:
    bits = int.from_bytes(sha256(bytes([position])).digest())
    return (
        "["
        + "".join(f"\\x{value:02x}" for value in range(256) if bits >> value & 1)
        + "]"
    )


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each output row has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of
    the normalized text and the ``text_hash`` of the original. The row with the most code points is
    kept, with ties broken by smallest id, nulls last. Null, empty and blank texts form one group.
    Rows with the same id and text all count toward ``group_size`` and share one ``kept`` value.
    """
    normalized = select_texts(docs).select(
        "doc_id",
        F.length("text").alias("code_points"),
        text_hash().alias("text_hash"),
        remove_whitespace(F.col("text")).alias("form"),
    )
    signatures = _build_chunk_signatures(normalized, config)
    sort_key = F.struct(
        -F.col("code_points"), F.isnull("doc_id"), "doc_id", "text_hash"
    )
    groups = signatures.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return skew_aware_join(signatures, groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("best")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, config))


def _build_chunk_signatures(normalized: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Replace the normalized text (``form``) with a collision-free signature (``recipe``).

    When different chunks share a hash, the affected signatures also include those chunks' bytes.
    """
    chunked = normalized.withColumns(
        {"text_sha256": F.sha2("form", 256), "chunks": config.chunks(F.col("form"))}
    ).drop("form")
    hashed = chunked.withColumn("recipe", F.transform("chunks", config.identifier))
    signatures = materialize_to_parquet(hashed.drop("chunks"), "recipes")

    chunk_rows = chunked.select(
        "text_sha256", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunk_rows = chunk_rows.withColumn("identifier", config.identifier(F.col("chunk")))
    chunks_per_hash = (
        chunk_rows.select("identifier", "chunk")
        .distinct()
        .groupBy("identifier")
        .count()
    )
    colliding_hashes = materialize_to_parquet(
        chunks_per_hash.filter(F.col("count") > 1).select("identifier"), "ambiguous"
    )
    if colliding_hashes.isEmpty():
        return signatures
    colliding_chunks = (
        chunk_rows.join(broadcast_if_small(colliding_hashes), "identifier", "left_semi")
        .distinct()
        .groupBy("text_sha256")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("spelled"))
    )
    joined = skew_aware_join(
        signatures,
        materialize_to_parquet(colliding_chunks, "spelled-chunks"),
        "text_sha256",
        "left",
    )
    return joined.withColumn("recipe", F.struct("recipe", "spelled")).drop("spelled")
