"""Parsing and line-by-line schema validation of tab-separated feed exports.

Spark's CSV reader trims, unquotes and coerces values. This format allows none of that, and
rejected lines must be preserved verbatim, so lines are read as text and split here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyline.functions.text import parse_integer, parse_time
from tallyline.schemas import FEED_EVENT_SCHEMA, INT, LONG, TIME

SEPARATOR = "\t"
NULL_MARKER = r"\N"
HEADER = SEPARATOR.join(FEED_EVENT_SCHEMA.names)


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == TIME:
        return parse_time(raw_value)
    if field.dataType in (INT, LONG):
        return parse_integer(raw_value, field.dataType.simpleString())
    return F.when(raw_value != NULL_MARKER, raw_value)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop headers, parse each ``line`` into typed columns and add a rejection ``reason``.

    The reason is null for a valid line. Otherwise it is the first failed check among
    ``field_count``, ``bad_number`` and ``bad_time``. All fields except ``time`` are nullable.
    """
    raw_values = {
        name: F.get("fields", index)
        for index, name in enumerate(FEED_EVENT_SCHEMA.names)
    }
    parsed = (
        lines.filter(F.col("line") != HEADER)
        # Exploding makes Spark split each line once, rather than once per field in a later filter.
        .withColumn(
            "fields", F.explode(F.array(F.split("line", SEPARATOR)))
        ).withColumns(
            {
                field.name: _parse_field(raw_values[field.name], field)
                for field in FEED_EVENT_SCHEMA
            }
        )
    )
    reason = F.when(F.size("fields") != len(FEED_EVENT_SCHEMA), "field_count")
    for field in FEED_EVENT_SCHEMA:
        if field.dataType in (INT, LONG):
            is_malformed = F.isnull(field.name) & (
                raw_values[field.name] != NULL_MARKER
            )
            reason = reason.when(is_malformed, "bad_number")
    return parsed.withColumn("reason", reason.when(F.isnull("time"), "bad_time")).drop(
        "fields"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with their file, line number and ``reason``."""
    invalid_lines = validate_lines(lines).filter(F.isnotnull("reason"))
    return invalid_lines.select("file_name", "line_no", "reason", "line")
