"""Reference DuckDB queries that tests run on the input tables to get each job's expected output."""

from tallyline.analytics import sql as metrics
from tallyline.defaults import RUN_DATE

PREVIOUS_DAY_SLICES = f"""
SELECT * FROM ({metrics.DAILY_SLICES}) WHERE event_date = DATE '{RUN_DATE}' - 1"""

APPENDED_SLICES = f"({metrics.DAILY_SLICES}) UNION ALL ({PREVIOUS_DAY_SLICES})"

REPORT_ITEMS = f"""
SELECT if(metric IN ('dau', 'ctr'), upper(metric), metric) AS item, date, value, NULL::TEXT AS text
FROM ({metrics.KPI_SERIES})
UNION ALL SELECT 'summary', date, NULL, text FROM ({metrics.KPI_REPORT_TEXT})"""

DASHBOARD_POINTS = f"""
SELECT 'dau' AS panel, 'users' AS series, date::TEXT AS x, users::DOUBLE AS value
    FROM ({metrics.DAU})
UNION ALL SELECT 'wau', 'users', week::TEXT, users FROM ({metrics.WAU})
UNION ALL SELECT 'mau', 'users', month::TEXT, users FROM ({metrics.MAU})
UNION ALL SELECT 'activity', 'like', date::TEXT, likes FROM ({metrics.DAILY_ACTIVITY})
UNION ALL SELECT 'activity', 'view', date::TEXT, views FROM ({metrics.DAILY_ACTIVITY})
UNION ALL SELECT 'flow', status, this_week::TEXT, amount FROM ({metrics.USER_FLOW})
UNION ALL SELECT 'retention', source, days::TEXT, rate FROM ({metrics.COHORT_RETENTION})"""

_LATEST_NON_NULL = (
    "first({0} ORDER BY time DESC, {0} DESC) FILTER ({0} IS NOT NULL) AS {0}"
)

USER_PROFILES = f"""
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen, count(*) AS events,
    {", ".join(map(_LATEST_NON_NULL.format, ("gender", "age", "os", "source")))}
FROM {metrics.FEED_WITH_USER_AND_TIME} GROUP BY 1"""

_IS_NUMBER = r"""(f[{0}] = '\N'
    OR regexp_full_match(f[{0}], '-?[0-9]+') AND try_cast(f[{0}] AS {1}) IS NOT NULL)"""

VALIDATED_EXPORT_LINES = f"""
SELECT *, CASE WHEN len(f) <> 8 THEN 'field_count'
    WHEN NOT ({_IS_NUMBER.format(1, "BIGINT")} AND {_IS_NUMBER.format(2, "BIGINT")}
        AND {_IS_NUMBER.format(5, "INT")} AND {_IS_NUMBER.format(6, "INT")}) THEN 'bad_number'
    WHEN f[4] < '0001' OR strftime(try_strptime(f[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
        IS DISTINCT FROM f[4] THEN 'bad_time' END AS reason
FROM (SELECT *, string_split(line, chr(9)) AS f FROM feed_export)
WHERE f <> ['user_id', 'post_id', 'action', 'time', 'gender', 'age', 'os', 'source']"""

REJECTED_EXPORT_LINES = f"""
SELECT file_name, line_no, reason, line FROM ({VALIDATED_EXPORT_LINES}) WHERE reason IS NOT NULL"""
