"""Test export line validation and page directory I/O."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.schemas import LONG, STRING, TIME, make_schema
from tallyline.sources import exports, page_folders
from tests.building import make_timestamp
from tests.comparing import assert_rows_equal

NOTES_SCHEMA = make_schema(id=LONG, note=STRING)


def make_export_line(**overrides):
    defaults = ["1", "2", "view", "2023-11-01 10:00:00", "1", "20", "iOS", "ads"]
    return "\t".join(
        {**dict(zip(schemas.FEED_EVENT_SCHEMA.names, defaults)), **overrides}.values()
    )


def test_malformed_export_lines_report_first_rejection_reason(build):
    # These lines are intentionally malformed.
    reasons_by_line = {
        "": "field_count",
        make_export_line() + "\t": "field_count",
        make_export_line().replace("\t", ","): "field_count",
        make_export_line(user_id=""): "bad_number",
        make_export_line(post_id=str(2**63)): "bad_number",
        make_export_line(age="20 ", time="never"): "bad_number",
        exports.HEADER.upper(): "bad_number",
        make_export_line(time=r"\N"): "bad_time",
        make_export_line(time="2023-11-31 10:00:00"): "bad_time",
    }
    lines = [
        *reasons_by_line,
        exports.HEADER,
        make_export_line(),
        make_export_line(user_id=r"\N", age="-007", os='"', source=""),
    ]
    lines_df = build.table(
        schemas.FEED_EXPORT_SCHEMA, [("f", n, line) for n, line in enumerate(lines)]
    )
    expected = [
        ("f", n, reason, line)
        for n, (line, reason) in enumerate(reasons_by_line.items())
    ]
    assert_rows_equal(exports.get_rejected_lines(lines_df), expected)


def test_valid_export_fields_are_neither_trimmed_nor_unquoted(build):
    line = make_export_line(
        user_id=r"\N", action="like ", age="-007", os='"iOS"', source=r"\N"
    )
    parsed_df = exports.validate_lines(build.table("line string", [(line,)])).drop(
        "line"
    )
    assert_rows_equal(
        parsed_df,
        [(None, 2, "like ", make_timestamp("11-01 10:00"), 1, -7, '"iOS"', None, None)],
    )


def test_pages_round_trip_through_files(spark, build, target):
    keys = [
        "a.html",
        "A.html",
        "",
        ".",
        "..",
        "_SUCCESS",
        "a b+c%41?x=1&y=é",
        "../up",
        "x.gz",
        "я" * 300,
    ]
    contents = ["", "\ufeffone\r\ntwo\n\n", " ž🏀 ", "x" * 300_000]
    rows = [
        (collection, key, None, contents[n % 4])
        for collection in ("scores", "a/b")
        for n, key in enumerate(keys)
    ]
    page_folders.write_pages(build.pages(*rows), target)

    expected = [
        (collection, key, len(html.encode()), html) for collection, key, _, html in rows
    ]
    assert_rows_equal(page_folders.read_pages(spark, target), expected)
    assert_rows_equal(
        page_folders.list_pages(spark, target), [row[:3] for row in expected]
    )
    assert sorted(folder.name for folder in Path(target).iterdir()) == [
        "a%2Fb",
        "scores",
    ]


def test_reads_directories_written_by_other_tools(spark, tmp_path):
    (tmp_path / "scores").mkdir()
    (tmp_path / "unused").mkdir()
    (tmp_path / "scores" / "g.html?v=1").write_bytes(b"caf\xe9")
    assert_rows_equal(
        page_folders.read_pages(spark, str(tmp_path)),
        [("scores", "g.html?v=1", 4, "caf�")],
    )


def test_single_collection_listing_is_balanced_across_partitions(spark, tmp_path):
    (tmp_path / "scores").mkdir()
    for index in range(2000):
        (tmp_path / "scores" / f"2020{index}.html").touch()
    listing_df = page_folders.list_pages(spark, str(tmp_path))
    partition_sizes = [
        count
        for _, count in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 4000 / min(spark.sparkContext.defaultParallelism, 8)
