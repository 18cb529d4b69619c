"""Parquet readers that validate input tables against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline import schemas
from tallyline.sources.files import Folder
from tallyline.sources.page_versions import get_current_pages

INPUT_SCHEMAS = {
    "feed_actions": schemas.FEED_ACTIONS_SCHEMA,
    "message_actions": schemas.MESSAGE_ACTIONS_SCHEMA,
    "feed_export": schemas.FEED_EXPORT_SCHEMA,
    "leagues": schemas.LEAGUES_SCHEMA,
    "crawl_pages": schemas.CRAWL_PAGES_SCHEMA,
    "page_store": schemas.PAGE_STORE_SCHEMA,
    "game_results": schemas.GAME_RESULTS_SCHEMA,
    "upcoming_games": schemas.UPCOMING_GAMES_SCHEMA,
    "box_score_archive": schemas.BOX_SCORE_ARCHIVE_SCHEMA,
}
LOAD_TIME_COLUMN = "loaded_at"


def enforce_input_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` and conform it to the schema of the named input table.

    ``loaded_at`` is optional because only jobs that handle late-arriving data need it. The event
    store's ``event_date`` column is kept so that date filters can prune partitions.
    """
    if table_name == "page_store" and "page_state" in df.columns:
        df = get_current_pages(df)
    missing_optional_cols = {LOAD_TIME_COLUMN} - set(df.columns)
    required_fields = [
        field
        for field in INPUT_SCHEMAS[table_name]
        if field.name not in missing_optional_cols
    ]
    return schemas.conform_to_schema(
        df, StructType(required_fields), table_name, keep=("event_date",)
    )


def require_load_time(*tables: DataFrame) -> None:
    """Raise ``SchemaError`` if any event table lacks a ``loaded_at`` timestamp column."""
    for events in tables:
        schemas.conform_to_schema(
            events, schemas.make_schema(**{LOAD_TIME_COLUMN: schemas.TIME}), "events"
        )


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory and enforce its schema."""
    return enforce_input_schema(spark.read.parquet(path), table_name)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def load_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed and message event tables from ``data_dir``."""
    return load(spark, data_dir, "feed_actions"), load(
        spark, data_dir, "message_actions"
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in ``data_dir`` as a temporary view of the same name."""
    folder = Folder(spark, data_dir)
    for table_name in INPUT_SCHEMAS:
        if folder.has(f"{table_name}.parquet"):
            load(spark, data_dir, table_name).createOrReplaceTempView(table_name)
