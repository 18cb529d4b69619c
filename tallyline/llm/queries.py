"""Corpus queries that run each operator with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    embedding_dedup,
    exact_dedup,
    mixing,
    packing,
    sharding,
    simhash,
)
from tallyline.llm.corpus import read_table
from tallyline.llm.main_text import extract_main_text
from tallyline.llm.mixing import TemperatureSampling
from tallyline.llm.pii.detection import Detector
from tallyline.llm.pii.rules import PII_KINDS
from tallyline.llm.quality import QualityModel
from tallyline.llm.token_store import TokenStore
from tallyline.llm.tokenizing import Vocabulary
from tallyline.llm.topics import compute_document_facets
from tallyline.plans.lineage import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 2
STORED_END_ID = 1
SHARDS = 16
# Weight sources equally, and partially upweight underrepresented languages and topics.
MIX_TARGETS = {
    "source": TemperatureSampling(0),
    "lang": TemperatureSampling(0.7),
    "topic": TemperatureSampling(0.5),
}
MIX_TOKEN_SHARE = 0.5


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts by kind, a digest of those matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda s: s["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return (
        Detector.fit(docs)
        .detect(docs)
        .select(
            "doc_id",
            *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
            F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, PACKED_END_ID)
    return _with_checksum(
        packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then read every document back through its index, with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, STORED_END_ID)
    store = TokenStore.write(docs, vocabulary, new_scratch_path(spark, "token-store"))
    return _with_checksum(store.read(docs))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's facets, calibrated sampling probability, and whether it was sampled."""
    facets = compute_document_facets(read_table(spark, data_dir, "documents"))
    return mixing.sample_mixture(facets, MIX_TARGETS, MIX_TOKEN_SHARE).drop("text_hash")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    assignments = sharding.shard_evenly(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    law = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = QualityModel.fit(docs, training_labels(spark, data_dir)).classify(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return embedding_dedup.find_near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
