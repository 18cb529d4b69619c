"""Split event tables into named batches, each applied to a stored table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import day_literal, month_start, time_literal
from tallyline.sources.inputs import require_load_time


def split_into_monthly_batches(events: DataFrame) -> dict[str, DataFrame]:
    """Split a complete event history into one batch per ``loaded_at`` month, oldest first."""
    require_load_time(events)
    months = sorted(events.select(month_start("loaded_at")).distinct().collect())
    loaded_at = F.col("loaded_at")
    return {
        f"{month:%Y-%m}": events.filter(
            (loaded_at >= time_literal(month))
            & (loaded_at < F.add_months(day_literal(month), 1).cast("timestamp_ntz"))
        )
        for (month,) in months
    }
