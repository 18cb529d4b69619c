"""Test generic operators against brute-force implementations on small and skewed inputs."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.operators import graphs, joins, ranking, timelines
from tallyline.operators.filters import filter_by_date_range, filter_by_dates
from tallyline.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    join_null_safe,
    salted_lookup_join,
)
from tests import brute_force
from tests.building import make_timestamp, make_date, view
from tests.comparing import assert_rows_equal

EDGES_SCHEMA = "src long, dst long"


def test_date_filters_are_inclusive(build):
    times = [
        "11-01 23:59:59",
        "11-02",
        "11-03 12:00",
        "11-04 23:59:59.999999",
        "11-05",
        None,
    ]
    feed_df = build.feed(*(view(user, 1, time) for user, time in enumerate(times)))
    assert_rows_equal(
        filter_by_date_range(feed_df, make_date("11-02"), make_date("11-04")).select(
            "user_id"
        ),
        [(1,), (2,), (3,)],
    )
    assert_rows_equal(
        filter_by_dates(feed_df, [make_date("11-02"), make_date("11-04")]).select(
            "user_id"
        ),
        [(1,), (3,)],
    )
    assert filter_by_date_range(feed_df, None, None).count() == 5
    assert filter_by_dates(feed_df, []).isEmpty()


def test_null_safe_join_matches_null_keys(build):
    left_df = build.table("k int, a int", [(None, 1), (1, 2)])
    right_df = build.table("k int, b int", [(None, 3), (2, 4)])
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["k"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )
    assert_rows_equal(join_null_safe(left_df, right_df, ["k"], "left_anti"), [(1, 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(build, how):
    fact_df = build.table(
        "k int, n int", [(7, n) for n in range(300)] + [(1, 0), (2, 0), (None, 0)]
    )
    lookup_df = build.table(
        "k int, name string", [(7, "hot"), (1, "cold"), (3, "unused")]
    )
    assert_rows_equal(
        salted_lookup_join(fact_df, lookup_df, "k", how, hot_rows=100),
        fact_df.join(lookup_df, "k", how),
    )


def test_join_key_prefilter_applies_only_within_broadcast_limit(build):
    history_df = build.table(
        "k string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)]
    )
    batch_df = build.table("k string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        joins.prefilter_by_join_keys(history_df, batch_df, ["k"], 3),
        history_df.filter("n < 4"),
    )
    assert (
        joins.prefilter_by_join_keys(
            history_df, batch_df, ["k"], joins.MAX_BROADCAST_HASHES + 1
        )
        is history_df
    )


def test_salting_applies_only_to_hot_keys(build):
    skewed_df = build.table("k int, n int", [(n % 3 and n, n) for n in range(900)])
    counts_df = (
        HotKeys.measure(skewed_df, "k", hot_rows=100)
        .scatter(skewed_df)
        .groupBy("k", SALT_COLUMN)
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 60
    assert counts_df.filter((F.col("k") != 0) & (F.col(SALT_COLUMN) != 0)).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [1000, 10], ids=["broadcast", "shuffled"])
def test_salting_handles_hundreds_of_hot_keys(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    join_key = F.when(F.col("id") < 12_000, F.col("id") % 300).otherwise(F.col("id"))
    fact_df = spark.range(12_100).withColumn("k", join_key)
    lookup_df = spark.range(12_050).select(
        F.col("id").cast("int").alias("k"), -F.col("id")
    )
    hot_keys = HotKeys.measure(fact_df, "k", hot_rows=20)
    salt_counts_df = (
        hot_keys.scatter(fact_df)
        .groupBy("k")
        .agg(F.count_distinct(SALT_COLUMN).alias("salts"))
    )
    assert_rows_equal(
        salt_counts_df.filter("salts > 1").select("k"), [(k,) for k in range(300)]
    )
    assert [df.count() for df in hot_keys.split(fact_df)] == [100, 12_000]
    assert_rows_equal(
        hot_keys.join(fact_df, lookup_df, "left"), fact_df.join(lookup_df, "k", "left")
    )


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1000).withColumn("score", F.col("id") % 3)
    sorted_ids = sorted(range(1000), key=lambda n: (-(n % 3), n))
    expected = [
        (n, n % 3, row_number) for row_number, n in enumerate(sorted_ids, start=1)
    ]
    order_by = [F.desc("score"), F.col("id")]
    assert_rows_equal(ranking.add_global_row_number(df, order_by, "place"), expected)
    assert_rows_equal(ranking.get_top_n_rows(df, order_by, 4, "place"), expected[:4])


def test_median_is_exact_within_and_across_buckets(build):
    rng = random.Random(1)
    groups = [[5], [1, 2], [0, 10**7], [3, 3, 3, 9], [4095, 4096], [-9, -1, 4]]
    groups += [
        rng.choices(range(limit), k=size) for limit in (5, 10**5) for size in (200, 201)
    ]
    df = build.table(
        "k int, v long", [(k, v) for k, values in enumerate(groups) for v in values]
    )
    expected = [
        (k, float(statistics.median(values))) for k, values in enumerate(groups)
    ]
    assert_rows_equal(ranking.exact_median(df, "k", "v", "median"), expected)


@pytest.mark.parametrize(
    "hot_rows", [1, 150, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_asof_self_join_matches_across_hours_and_days(build, hot_rows):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, 1, 2]),
            make_timestamp("09-30") + timedelta(minutes=20 * rng.randrange(200)),
            n % 4 == 0,
        )
        for n in range(400)
    ]
    expected = [
        (
            key,
            time,
            flag,
            max((t for k, t, f in rows if k == key and f and t < time), default=None),
        )
        for key, time, flag in set(rows)
    ]
    events_df = build.table(
        "k int, time timestamp_ntz, flag boolean", [*rows, (0, None, True)]
    )
    flag = F.col("flag")
    assert_rows_equal(
        timelines.asof_self_join(events_df, ["k"], flag, {"last": flag}, hot_rows),
        expected,
    )


def test_sessionize_merges_nested_intervals(build):
    intervals = [
        ("10:00", "14:00"),
        ("10:10", "10:20"),
        ("13:00", "13:00"),
        ("14:30", "14:30"),
        ("15:01", "15:02"),
    ]
    intervals_df = build.table(
        "k int, started_at timestamp_ntz, ended_at timestamp_ntz",
        [
            (1, make_timestamp(f"11-01 {start}"), make_timestamp(f"11-01 {end}"))
            for start, end in intervals
        ],
    )
    sessionized_df = timelines.sessionize(
        intervals_df, ["k"], timedelta(minutes=30), "spell"
    )
    assert [row.spell for row in sessionized_df.orderBy("started_at").collect()] == [
        1,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("hot_rows", [20, 1000])
def test_connected_components_with_chain_hub_and_isolated_nodes(build, hot_rows):
    edges = [(n, n + 1) for n in range(60)] + [(500, n) for n in range(100, 140)]
    edges += [(700, 700), (800, None), (None, -900), (None, None), (1, 0), (1, 0)]
    components_df = graphs.connected_components(
        build.table(EDGES_SCHEMA, edges), hot_rows
    )
    assert_rows_equal(components_df, brute_force.connected_components(edges))


@pytest.mark.parametrize("iterations", [0, 1, 4])
def test_page_rank_with_hub_weighted_edges_and_dangling_nodes(build, iterations):
    edges = [(0, n) for n in range(1, 30)] + [(1, 2), (1, 2), (1, 0), (2, 0), (40, 41)]
    scores_df = graphs.page_rank(
        build.table(EDGES_SCHEMA, edges), iterations, hot_rows=10
    )
    assert_rows_equal(scores_df, brute_force.page_rank(edges, iterations))


def test_page_rank_on_acyclic_graph(build):
    edges = [(1, 2), (2, 3)]
    assert_rows_equal(
        graphs.page_rank(build.table(EDGES_SCHEMA, edges), 5),
        brute_force.page_rank(edges, 5),
    )


def test_shortest_depths_with_cycles_shortcuts_and_hub(build):
    edges = (
        [(n, n + 1) for n in range(8)]
        + [(8, 0), (0, 3), (50, 0)]
        + [(3, n) for n in range(20, 40)]
    )
    seeds_df = build.table("node long", [(0,), (0,), (99,)])
    depths_df = graphs.compute_shortest_depths(
        build.table(EDGES_SCHEMA, edges), seeds_df, hot_rows=10
    )
    assert_rows_equal(depths_df, brute_force.depths(edges, [0, 99]).items())
