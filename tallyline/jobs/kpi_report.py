"""Daily KPI report: a summary of the latest day and four seven-day time series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.analytics import kpis
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication

CHART_TITLES = {"dau": "DAU", "ctr": "CTR"}


def write_report(
    feed: DataFrame, target: str, run_date: date, template: str = kpis.SUMMARY_TEMPLATE
) -> Publication:
    """Write ``summary`` and ``series`` to the run date's directory, overwriting any earlier run."""
    daily_kpis = checkpoint_dataframe(
        kpis.trailing_kpis(enforce_input_schema(feed, "feed_actions"), run_date)
    )
    series = kpis.unpivot_kpis(daily_kpis).replace(CHART_TITLES, subset="metric")
    report = Publication(feed.sparkSession, f"{target}/{run_date}")
    return report.write(
        {"summary": kpis.render_summary(daily_kpis, template), "series": series}
    )


def read_report_items(report: Publication) -> DataFrame:
    """Read a report as one DataFrame with a ``value`` per chart point and the summary ``text``."""
    points = report.read("series").select(
        F.col("metric").alias("item"), "date", "value"
    )
    summary = report.read("summary").withColumn("item", F.lit("summary"))
    return points.unionByName(summary, allowMissingColumns=True)
