"""Test approximate aggregates against error bounds, and deterministic user-level sampling."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from tallyline.analytics import estimates, queries, sampling, sql
from tallyline.jobs import queries as jobs
from tests.comparing import query_duckdb, assert_rows_equal


def assert_close(estimated_df, exact_rows):
    """Assert that the last column is within 5% or 2 of the exact value and all others match."""
    expected = {row[:-1]: row[-1] for row in exact_rows}
    actual = {row[:-1]: row[-1] for row in estimated_df.collect()}
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(val, rel=0.05, abs=2)
        for key, val in expected.items()
    )


def test_approx_user_flow_within_tolerance(spark, data_dir):
    assert_close(
        queries.approx_user_flow(spark, data_dir), query_duckdb(data_dir, sql.USER_FLOW)
    )


def test_active_users_from_stored_sketches(spark, data_dir):
    starts = {
        "day": "time::DATE",
        "week": sql.WEEK,
        "month": sql.MONTH,
        "all": "min(time)::DATE",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}, count(*), count(DISTINCT user_id)
        FROM {sql.FEED_WITH_USER_AND_TIME} GROUP BY ALL"""
        for grain, start in starts.items()
    )
    assert_close(
        jobs.approx_active_users(spark, data_dir), query_duckdb(data_dir, exact_sql)
    )


def test_post_coverage_with_varying_cardinality_and_null_users(spark):
    post_id = F.floor(F.log2(F.col("id") + 1))
    feed_df = spark.range(500_000).select(
        post_id.alias("post_id"), F.when(post_id != 3, F.col("id")).alias("user_id")
    )
    exact_rows = (
        feed_df.groupBy("post_id")
        .agg(F.count("*"), F.count_distinct("user_id"))
        .collect()
    )
    assert_close(estimates.estimate_post_coverage(feed_df), exact_rows)


def test_percentiles_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""SELECT event_date, list(views ORDER BY views) FROM ({sql.FEED_USER_DAY})
        WHERE user_id IS NOT NULL GROUP BY 1"""
    views_by_date = dict(query_duckdb(data_dir, exact_sql))
    actual = queries.approx_activity_quantiles(spark, data_dir).collect()
    assert {row.date: row.users for row in actual} == {
        day: len(views) for day, views in views_by_date.items()
    }
    for row in actual:
        for name, quantile in estimates.PERCENTILES.items():
            ranks = [
                i
                for i, v in enumerate(views_by_date[row.date], start=1)
                if v == row[name]
            ]
            assert any(
                abs(rank - quantile * row.users) <= 0.01 * row.users + 1
                for rank in ranks
            )


def test_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    num_rows, idx = 400_000, F.col("id")
    user = (
        F.when(idx % 100 == 0, -1)
        .when(idx % 250 == 1, -2)
        .when(idx % 4 == 2, -3)
        .otherwise(idx)
    )
    post = F.when(idx < 2000, -4).when(idx < num_rows / 2, idx)
    df = spark.range(num_rows, numPartitions=16).select(
        user.alias("user_id"), post.alias("post_id")
    )
    actual = {row[:2]: row[2:] for row in estimates.find_heavy_hitters(df).collect()}
    expected = {
        ("user", -1): (4000, num_rows),
        ("user", -3): (100_000, num_rows),
        ("post", -4): (2000, num_rows // 2),
    }
    assert actual.keys() == expected.keys()
    for key, (events, total) in expected.items():
        assert actual[key] == (pytest.approx(events, abs=0.005 * total), total)


def test_sampled_users_keep_all_their_rows(spark, data_dir):
    all_users = query_duckdb(
        data_dir,
        """SELECT user_id, sum(in_feed), sum(1 - in_feed) FROM (SELECT user_id, 1 AS in_feed
        FROM feed_actions UNION ALL SELECT user_id, 0 FROM message_actions)
        WHERE user_id IS NOT NULL GROUP BY 1""",
    )
    sampled_users = set(map(tuple, jobs.user_sample(spark, data_dir).collect()))
    assert sampled_users <= set(all_users)
    assert abs(len(sampled_users) - len(all_users) / 10) <= sqrt(len(all_users))


def test_samples_are_nested_and_depend_only_on_id_and_seed(spark):
    def sample(num_users, fraction, seed=0):
        return set(
            sampling.sample_by_user(
                spark.range(num_users).toDF("user_id"), fraction, seed
            ).collect()
        )

    assert sample(1000, 0.1) < sample(1000, 0.3) and sample(1000, 0.1) != sample(
        1000, 0.1, seed=1
    )
    assert_rows_equal(
        sample(1000, 0.1), [row for row in sample(3000, 0.1) if row.user_id < 1000]
    )
    assert len(sample(1000, 1)) == 1000 and not sample(1000, 0)
