"""Test query plan properties that determine scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyline.analytics import kpis, sessions
from tallyline.catalog import get_named_queries
from tallyline.jobs.event_store import EventStore
from tallyline.plans import lineage, parallelism
from tallyline.plans.parallelism import (
    PartitionGroups,
    run_concurrently,
    kept_by,
    repartition_by_row_count,
    ensure_min_parallelism,
)
from tallyline.sources.files import Folder
from tallyline.sources.inputs import load
from tests.building import make_timestamp, make_date, view

SHUFFLE_FREE_QUERIES = [
    "enriched_events",
    "feed_preview",
    "feed_export_rejects",
    "usable_pages",
]
PARSING_QUERIES = [
    "extract_links",
    "extract_scoped_links",
    "schedule_games",
    "box_score_players",
]
SINGLE_PASS_QUERIES = [
    "user_flow",
    "rolling_active_users",
    "retention_matrix",
    "top_posts_by_day",
]
SINGLE_PASS_QUERIES += [
    "message_user_day_inbound",
    "kpi_hourly_alerts",
    "cohort_retention",
]
PER_KEY_QUERIES = [
    "feed_sessions",
    "like_attribution",
    "user_profile_history",
    "team_rolling_predictors",
]


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return plan_text.split("\n+- == Initial Plan")[0]


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_executed_plan(get_named_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize("name", SHUFFLE_FREE_QUERIES)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_page_parsing_avoids_python_udfs_hash_partitioning_and_windows(plan, name):
    assert not re.search("Python|MapInArrow|hashpartitioning|Window ", plan(name))


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_events_are_read_once(plan, name):
    assert plan(name).count("FileScan") == 1


@pytest.mark.parametrize("name", PER_KEY_QUERIES)
def test_per_key_queries_avoid_single_partition_and_cross_joins(plan, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize("name", ["feed_sessions", "like_attribution"])
def test_events_are_shuffled_once_without_hot_keys(plan, name):
    assert plan(name).count("Exchange") == 1


def test_sessionization_with_hot_key_scans_once(spark, awkward_dir):
    sessions_df = sessions.feed_sessions(
        load(spark, awkward_dir, "feed_actions"), hot_rows=100
    )
    assert get_executed_plan(sessions_df).count("FileScan") == 1


def test_hourly_gap_fill_is_balanced_across_partitions(spark, build):
    feed_df = build.feed(
        view(1, 1, "11-01"),
        view(1, 1, None) | {"time": make_timestamp("11-01").replace(1900)},
    )
    partition_counts_df = (
        kpis.count_hourly_events(feed_df).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == 2 * (
        24 * (make_date("11-01") - make_date("11-01").replace(1900)).days + 1
    )
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_dau_prunes_unused_columns(plan):
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in plan("dau")


def test_trailing_kpis_skip_files_outside_date_range(spark, build, tmp_path):
    store = EventStore(spark, str(tmp_path), "feed_actions")
    store.land("all", build.feed(view(1, 1, "11-01"), view(1, 1, "11-20")))
    # Corrupt the later date's file so the query fails if it reads it.
    (later_file,) = tmp_path.glob("*/event_date=2023-11-20/*/*.parquet")
    later_file.write_bytes(b"not parquet")
    assert (
        kpis.trailing_kpis(
            load(spark, str(tmp_path), "feed_actions"), make_date("11-03")
        ).count()
        == 1
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=lineage.CHECKPOINT_DIR_KEY):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_repartitions_only_below_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize("needed, tasks", [(101, 101), (200, 200), (1000, 2000)])
def test_grouped_repartition_does_not_introduce_shuffle_buffering(spark, needed, tasks):
    row_count = needed * parallelism.ROWS_PER_TASK
    groups = PartitionGroups(F.col("id"), {0: row_count})
    repartitioned_df = repartition_by_row_count(
        spark.range(1), row_count, "id", stored_in=groups
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks


def test_join_reuses_cached_partitioning(spark):
    with kept_by(spark.range(100, numPartitions=3), "id") as cached_df:
        cached_df.count()
        join_plan = get_executed_plan(
            cached_df.join(spark.range(50).hint("merge"), "id")
        )
    assert "SortMergeJoin" in join_plan and join_plan.count("ENSURE_REQUIREMENTS") == 1
    assert not cached_df.storageLevel.useMemory


def test_staged_data_is_deleted_on_context_exit(spark, tmp_path):
    with lineage.staged(spark.range(3), Folder(spark, str(tmp_path))) as staged_df:
        assert staged_df.count() == 3 and list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())


def test_workspace_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Folder(spark, lineage.get_checkpoint_dir(spark))
    initial_entries = set(checkpoint_dir.names())
    with lineage.Workspace() as workspace:
        df = workspace.stage(spark.range(1))
        for _ in range(3):
            df = workspace.advance(df.union(df))
        assert (
            df.count() == 8 and len(set(checkpoint_dir.names()) - initial_entries) == 1
        )
    assert set(checkpoint_dir.names()) <= initial_entries


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
