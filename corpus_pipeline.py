"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last stage only filter rows, preserving their columns and values. Null text is treated as empty,
a null source or language is treated as a distinct value, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import exact_dedup, mixing, packing, queries, simhash
from tallyline.llm.corpus import read_table
from tallyline.llm.quality import QualityModel
from tallyline.llm.tokenizing import Vocabulary
from tallyline.plans.lineage import Workspace, materialize_to_parquet
from tallyline.session import get_spark_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``, keeping duplicates."""
    return QualityModel.fit(docs, queries.training_labels(spark, sf_dir)).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target source, language and topic weights."""
    return mixing.mix_documents(docs, queries.MIX_TARGETS, queries.MIX_TOKEN_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return the packed training sequence segments with their ids."""
    return packing.pack_documents(
        docs, Vocabulary.load(queries.TOKENIZER_FILE, queries.PACKED_END_ID)
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging Parquet in the shared directory."""
    *filter_stages, (final_name, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.advance(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="a new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    run_pipeline(get_spark_session("corpus pipeline"), args.data).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
