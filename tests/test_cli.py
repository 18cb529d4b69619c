"""End-to-end tests that run the CLI commands in typical operational workflows."""

import gzip
import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyline.analytics import sql as metrics
from tallyline.catalog import get_named_queries
from tallyline.cli import main
from tallyline.collector import sql as collector
from tallyline.defaults import RUN_DATE, SITE_PREFIX
from tallyline.schemas import MESSAGE_ACTIONS_SCHEMA
from tallyline.sources import page_folders
from tallyline.sources.inputs import load
from tests.building import make_message
from tests.comparing import assert_matches_sql, assert_rows_equal


def run_cli(command, **options):
    argv = [command]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    main(argv)


def make_input_paths(input_dir, *table_names):
    return {name: f"{input_dir}/{name}.parquet" for name in table_names}


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        run_cli("load-slices", target="anywhere")
    assert "required: --feed-actions, --message-actions\n" in capsys.readouterr().err


def test_lists_and_runs_named_queries(spark, awkward_dir, target, capsys):
    run_cli("list-queries")
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    run_cli("query", name="dau", data=awkward_dir, target=target)
    assert_matches_sql(spark.read.parquet(target), awkward_dir, metrics.DAU)
    run_cli("ask", sql="SELECT max(league) FROM leagues", data=awkward_dir)
    assert "BBBB" in capsys.readouterr().out


def test_daily_report_includes_ingested_exports(spark, tmp_path, capsys):
    yesterday = date.today() - timedelta(days=1)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    line = f"1\t2\tview\t{yesterday} 10:00:00\t1\t20\tiOS\tads\n"
    (landing_dir / "a.tsv").write_text(line)
    (landing_dir / "x.tsv.gz").write_bytes(gzip.compress(f"2{line}".encode()))
    run_cli(
        "ingest-exports",
        landing=landing_dir,
        target=tmp_path / "exports",
        files_per_batch=1,
    )
    run_cli(
        "write-report",
        feed_actions=tmp_path / "exports" / "events",
        target=tmp_path / "reports",
    )
    assert f"{yesterday}:\nDAU: 2\n" in capsys.readouterr().out


def test_named_query_accepts_run_date(spark, awkward_dir, target):
    run_cli(
        "query",
        name="trailing_kpis",
        data=awkward_dir,
        run_date="2023-10-01",
        target=target,
    )
    assert_rows_equal(spark.read.parquet(target).select("date"), [(date(2023, 9, 30),)])


def test_page_import_export_and_game_loading(spark, awkward_dir, tmp_path):
    store_dir = tmp_path / "store"
    import_dir = tmp_path / "before"
    export_dir = tmp_path / "after"
    page_folders.write_pages(load(spark, awkward_dir, "page_store"), str(import_dir))
    run_cli("import-pages", folders=import_dir, store=store_dir)
    site_options = {
        "site_prefix": SITE_PREFIX,
        "seasons": [1994, 2000],
        "years": [1994],
    }
    input_paths = make_input_paths(awkward_dir, "leagues", "crawl_pages")
    run_cli(
        "collect-pages",
        **input_paths,
        **site_options,
        store=store_dir,
        target=tmp_path / "report",
    )
    run_cli("repair-pages", crawl_pages=input_paths["crawl_pages"], store=store_dir)
    run_cli("export-pages", store=store_dir, folders=export_dir)
    expected_keys_sql = (
        f"SELECT collection, page_key FROM ({collector.PAGE_COLLECTION_RUN})"
    )
    assert_matches_sql(
        page_folders.list_pages(spark, str(export_dir)).drop("size_bytes"),
        awkward_dir,
        expected_keys_sql,
    )

    run_cli(
        "store-pages",
        crawl_pages=input_paths["crawl_pages"],
        store=store_dir,
        collection="scores",
    )
    run_cli("load-games", page_store=store_dir, target=tmp_path / "games")
    assert not spark.read.parquet(str(tmp_path / "games" / "games")).isEmpty()


FEED_INPUTS = {"feed_actions": "feed_actions"}
EVENT_INPUTS = {**FEED_INPUTS, "message_actions": "message_actions"}
STREAMING_FEED_INPUTS = {"landing": "feed_actions"}
OTHER_COMMANDS = {
    "refresh-dashboard": (
        FEED_INPUTS,
        {"run_date": RUN_DATE, "cohort_date": "2023-11-07"},
    ),
    "merge-profiles": (FEED_INPUTS, {"delivery": "all", "buckets": 2}),
    "sketch-users": (FEED_INPUTS, {"first": "2024-01-01"}),
    "sample-users": (EVENT_INPUTS, {"share": 0.5, "seed": 3}),
    "segment-users": (EVENT_INPUTS, {}),
    "train-gone-users": (FEED_INPUTS, {"week": "2023-12-25"}),
    "train-likes": (FEED_INPUTS, {"cutoff": "2024-01-01", "training_days": 3}),
    "backtest-wins": ({"game_results": "game_results"}, {}),
    "model-box-scores": ({"box_score_archive": "box_score_archive"}, {}),
    "stream-slices": (
        {**STREAMING_FEED_INPUTS, "message_landing": "message_actions"},
        {"received": "inbound"},
    ),
    "stream-kpis": (STREAMING_FEED_INPUTS, {"files_per_batch": 1}),
    "stream-flow": (STREAMING_FEED_INPUTS, {"run_date": RUN_DATE}),
    "stream-post-counters": (STREAMING_FEED_INPUTS, {}),
    "stream-activity": (STREAMING_FEED_INPUTS, {}),
    "stream-distinct-feed": (STREAMING_FEED_INPUTS, {}),
    "stream-liked-views": (STREAMING_FEED_INPUTS, {}),
    "stream-conversations": ({"landing": "message_actions"}, {}),
    "stream-box-score-queue": (
        {"landing": "crawl_pages", "page_store": "page_store"},
        {"site_prefix": SITE_PREFIX},
    ),
}


@pytest.mark.parametrize("command", OTHER_COMMANDS)
def test_command_writes_parquet_output(spark, awkward_dir, tmp_path, target, command):
    tables, options = OTHER_COMMANDS[command]
    for option, table_name in tables.items():
        (tmp_path / option).mkdir()
        shutil.copy(f"{awkward_dir}/{table_name}.parquet", tmp_path / option)
    run_cli(
        command,
        **{option: tmp_path / option for option in tables},
        **options,
        target=target,
    )
    assert list(Path(target).glob("[!_]*/**/part-*.parquet"))
