"""Default dates and site prefix for the named queries."""

from datetime import date

RUN_DATE = date(2024, 1, 10)
COHORT_DATE = date(2023, 11, 7)
SCORED_WEEK = date(2023, 12, 25)
HOLDOUT_START = date(2024, 1, 1)
FORECAST_DAY = date(2023, 2, 1)
SITE_PREFIX = "https://hoops.example"
