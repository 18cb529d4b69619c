"""Reference DuckDB SQL for each exact metric, defined over the input tables.

The queries prioritize clarity over scalability. The tests use them as an independent
specification to validate the Spark results.
"""

from tallyline.defaults import COHORT_DATE, RUN_DATE

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
FEED_WITH_TIME = "(SELECT * FROM feed_actions WHERE time IS NOT NULL)"
FEED_WITH_USER_AND_TIME = (
    "(SELECT * FROM feed_actions WHERE time IS NOT NULL AND user_id IS NOT NULL)"
)
WEEK = "date_trunc('week', time)::DATE"
MONTH = "date_trunc('month', time)::DATE"

_PROFILE = (
    "if(max(gender) = 1, 'male', 'female') AS gender, max(age) AS age, max(os) AS os"
)
_AGE_GROUP = """CASE WHEN age >= 60 THEN 'пожилые' WHEN age >= 35 THEN 'взрослые'
    WHEN age >= 21 THEN 'молодежь' WHEN age >= 14 THEN 'подростки' WHEN age < 14 THEN 'дети' END"""
_USER_DAYS = (
    f"(SELECT DISTINCT user_id, time::DATE AS date FROM {FEED_WITH_USER_AND_TIME})"
)
_USER_WEEKS = (
    f"(SELECT DISTINCT user_id, {WEEK} AS week FROM {FEED_WITH_USER_AND_TIME})"
)
_FIRST_USER_EVENTS = f"""(SELECT user_id, source, time AS first_time FROM {FEED_WITH_USER_AND_TIME}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1)"""
_ALL_EVENTS = """(SELECT 'feed_actions' AS table_name, * FROM feed_actions
    UNION ALL BY NAME SELECT 'message_actions' AS table_name, * FROM message_actions)"""
_WEEK_ON_WEEK = f"""(
    SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.week, b.week + 7) AS week,
        a.week IS NOT NULL AS is_active, b.week IS NOT NULL AS was_active
    FROM {_USER_WEEKS} a FULL JOIN {_USER_WEEKS} b
        ON a.user_id = b.user_id AND a.week = b.week + 7)"""

ENRICHED_EVENTS = f"""
SELECT *, monthname(time) AS month_name, {_AGE_GROUP} AS age_group FROM feed_actions"""

DAU = f"SELECT time::DATE AS date, count(DISTINCT user_id) AS users FROM {FEED_WITH_TIME} GROUP BY 1"

WAU = f"""
SELECT *, row_number() OVER (ORDER BY users DESC, week) AS ranking
FROM (SELECT {WEEK} AS week, count(DISTINCT user_id) AS users FROM {FEED_WITH_TIME} GROUP BY 1)"""

MAU = f"""
SELECT month, monthname(month) AS month_name, users,
    row_number() OVER (ORDER BY users DESC, month) AS ranking
FROM (SELECT {MONTH} AS month, count(DISTINCT user_id) AS users FROM {FEED_WITH_TIME} GROUP BY 1)"""

ROLLING_ACTIVE_USERS = f"""
SELECT *, dau / users_30d AS stickiness FROM (
    SELECT d.date, count(DISTINCT user_id) FILTER (u.date = d.date) AS dau,
        count(DISTINCT user_id) FILTER (u.date > d.date - 7) AS users_7d,
        count(DISTINCT user_id) FILTER (u.date > d.date - 30) AS users_30d,
        count(DISTINCT user_id) AS users_ever
    FROM (SELECT DISTINCT date FROM {_USER_DAYS}) d JOIN {_USER_DAYS} u ON u.date <= d.date
    GROUP BY 1)"""

SERVICE_OVERLAP_DAILY = f"""
SELECT date, count(*) FILTER (m.user_id IS NULL) AS feed_only,
    count(*) FILTER (f.user_id IS NULL) AS messages_only,
    count(*) FILTER (f.user_id = m.user_id) AS both_services, count(*) AS users
FROM {_USER_DAYS} f FULL JOIN (
    SELECT DISTINCT user_id, time::DATE AS date FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL) m USING (user_id, date)
GROUP BY 1"""

AUDIENCE_CUBE = f"""
SELECT month, grouping(os, gender, age_group)::INT AS rolled_up, os, gender, age_group,
    count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes
FROM (SELECT {MONTH} AS month, os, if(gender = 1, 'male', 'female') AS gender,
        {_AGE_GROUP} AS age_group, user_id, action FROM {FEED_WITH_TIME})
GROUP BY month, CUBE (os, gender, age_group)"""

POST_STATS = f"""
SELECT *, row_number() OVER (ORDER BY likes DESC, post_id NULLS LAST) AS ranking FROM (
    SELECT post_id, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
        count(DISTINCT user_id) AS coverage
    FROM feed_actions GROUP BY 1)"""

TOP_POSTS = f"SELECT * FROM ({POST_STATS}) WHERE ranking <= 5"

TOP_POSTS_BY_DAY = f"""
SELECT date, row_number() OVER (PARTITION BY date ORDER BY likes DESC, post_id)::INT AS ranking,
    post_id, likes, views, likes / sum(likes) OVER (PARTITION BY date) AS like_share
FROM (SELECT time::DATE AS date, post_id, {LIKES} AS likes, {VIEWS} AS views
    FROM {FEED_WITH_TIME} WHERE post_id IS NOT NULL GROUP BY 1, 2)
WHERE likes > 0 QUALIFY ranking <= 5"""

POST_ENGAGEMENT_DECAY = f"""
SELECT *, sum(views) OVER (ORDER BY age_days) / nullif(sum(views) OVER (), 0)
    AS cumulative_view_share
FROM (
    SELECT age_days, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes, {CTR}
        AS ctr
    FROM (SELECT *, (time::DATE - min(time::DATE) OVER (PARTITION BY post_id))::INT AS age_days
        FROM {FEED_WITH_TIME} WHERE post_id IS NOT NULL)
    GROUP BY 1)"""

LIKE_ATTRIBUTION = f"""
SELECT l.user_id, l.post_id, l.time AS like_time, v.time AS view_time,
    (epoch_us(l.time) - epoch_us(v.time)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT user_id, post_id, time FROM {FEED_WITH_USER_AND_TIME}
    WHERE action = 'like' AND post_id IS NOT NULL) l
ASOF LEFT JOIN (SELECT * FROM {FEED_WITH_USER_AND_TIME} WHERE action = 'view') v
    ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.time <= l.time"""

FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(time - lag(time) OVER in_order > INTERVAL 30 MINUTE, true) AS starts
    FROM {FEED_WITH_USER_AND_TIME} WINDOW in_order AS (PARTITION BY user_id ORDER BY time))
SELECT user_id, session_no, min(time) AS started_at, max(time) AS ended_at, count(*) AS events,
    count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY time)::BIGINT AS session_no
    FROM marked)
GROUP BY 1, 2"""

USER_FLOW = f"""
SELECT week AS this_week,
    CASE WHEN NOT is_active THEN 'gone' WHEN was_active THEN 'old' ELSE 'new' END AS status,
    sum(if(is_active, 1, -1))::BIGINT AS amount
FROM {_WEEK_ON_WEEK}
WHERE is_active OR week <> date_trunc('week', DATE '{RUN_DATE}')::DATE + 7
GROUP BY 1, 2"""

USER_FLOW_WIDE = f"""
SELECT this_week, max(amount) FILTER (status = 'gone') AS gone,
    max(amount) FILTER (status = 'new') AS "new", max(amount) FILTER (status = 'old') AS "old"
FROM ({USER_FLOW}) GROUP BY 1"""

USER_ACTIVE_WEEKS = f"""
WITH runs AS (
    SELECT *, week - 7 * row_number() OVER (PARTITION BY user_id ORDER BY week)::INT AS run
    FROM {_USER_WEEKS})
SELECT user_id, list(week ORDER BY week) AS weeks, count(*)::INT AS week_count,
    max(length)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, run) AS length FROM runs) GROUP BY 1"""

USER_LIFECYCLE_BY_SOURCE = f"""
SELECT week, source, count(*) FILTER (f.first_time >= week) AS first_time,
    count(*) FILTER (is_active AND was_active) AS retained,
    count(*) FILTER (NOT was_active AND f.first_time < week) AS returned,
    count(*) FILTER (NOT is_active) AS gone
FROM {_WEEK_ON_WEEK} JOIN {_FIRST_USER_EVENTS} f USING (user_id)
WHERE week <= (SELECT max(time) FROM {FEED_WITH_USER_AND_TIME}) GROUP BY 1, 2"""

COHORT_RETENTION = f"""
WITH visits AS (SELECT DISTINCT user_id, source, time::DATE AS date FROM {FEED_WITH_USER_AND_TIME}),
members AS (SELECT user_id, source FROM visits GROUP BY ALL HAVING min(date) = DATE '{COHORT_DATE}')
SELECT members.source, (date - DATE '{COHORT_DATE}')::INT AS days,
    100 * count(*) / max(count(*)) OVER (PARTITION BY members.source) AS rate
FROM members JOIN visits USING (user_id) GROUP BY 1, 2"""

RETENTION_MATRIX = f"""
SELECT cohort_date, source, (date - cohort_date)::INT AS days, count(*) AS active_users,
    cohort_size, 100 * count(*) / cohort_size AS rate
FROM (SELECT user_id, source, first_time::DATE AS cohort_date,
        count(*) OVER (PARTITION BY first_time::DATE, source) AS cohort_size FROM {_FIRST_USER_EVENTS})
JOIN {_USER_DAYS} USING (user_id) GROUP BY 1, 2, 3, 5"""

ACTIVATION_FUNNEL = f"""
WITH viewers AS (SELECT user_id, min(time) AS viewed FROM {FEED_WITH_USER_AND_TIME} WHERE action = 'view'
    GROUP BY 1),
likers AS (SELECT user_id, min(time) AS liked FROM feed_actions JOIN viewers USING (user_id)
    WHERE action = 'like' AND time >= viewed GROUP BY 1),
writers AS (SELECT user_id, min(time) AS messaged FROM message_actions JOIN likers USING (user_id)
    WHERE time >= liked GROUP BY 1)
SELECT source, count(*) AS users, count(viewed) AS viewed, count(liked) AS liked,
    count(messaged) AS messaged
FROM {_FIRST_USER_EVENTS} LEFT JOIN viewers USING (user_id) LEFT JOIN likers USING (user_id)
LEFT JOIN writers USING (user_id) GROUP BY 1"""

FEED_USER_DAY = f"""
SELECT time::DATE AS event_date, user_id, {VIEWS} AS views, {LIKES} AS likes, {_PROFILE}
FROM {FEED_WITH_TIME} GROUP BY 1, 2"""

_SENDERS = f"""(
    SELECT time::DATE AS event_date, user_id, count(*) AS own, count(receiver_id) AS sent,
        count(DISTINCT receiver_id) AS addressees, {_PROFILE}
    FROM message_actions WHERE time IS NOT NULL GROUP BY 1, 2)"""
_RECEIVERS = """(
    SELECT time::DATE AS event_date, receiver_id AS user_id, count(*) AS received,
        count(DISTINCT m.user_id) AS senders
    FROM message_actions m WHERE time IS NOT NULL AND receiver_id IS NOT NULL GROUP BY 1, 2)"""

MESSAGE_USER_DAY = f"""
SELECT event_date, user_id, sent AS messages_sent, if(received > 0, own, 0) AS messages_received,
    addressees AS users_sent, if(received > 0, own, 0) AS users_received, gender, age, os
FROM {_SENDERS} LEFT JOIN {_RECEIVERS} USING (event_date, user_id)"""

MESSAGE_USER_DAY_INBOUND = f"""
SELECT event_date, user_id, coalesce(sent, 0) AS messages_sent,
    coalesce(received, 0) AS messages_received, coalesce(addressees, 0) AS users_sent,
    coalesce(senders, 0) AS users_received, gender, age, os
FROM {_SENDERS} FULL JOIN {_RECEIVERS} USING (event_date, user_id)"""

USER_DAY_ACTIVITY = f"""
SELECT event_date, user_id, gender, age, os, max(likes) AS likes, max(views) AS views,
    max(messages_received) AS messages_received, max(messages_sent) AS messages_sent,
    max(users_received) AS users_received, max(users_sent) AS users_sent
FROM (({FEED_USER_DAY}) UNION ALL BY NAME ({MESSAGE_USER_DAY})) GROUP BY 1, 2, 3, 4, 5"""

USER_PROFILE_HISTORY = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_date)
        - row_number() OVER (PARTITION BY user_id, gender, age, os ORDER BY event_date) AS run
    FROM ({FEED_USER_DAY}) WHERE user_id IS NOT NULL)
SELECT user_id, min(event_date) AS valid_from,
    lead(min(event_date)) OVER (PARTITION BY user_id ORDER BY min(event_date)) AS valid_to,
    gender, age, os, count(*) AS active_days
FROM days GROUP BY user_id, gender, age, os, run"""

_SLICES = """
SELECT event_date, dimension,
    coalesce(CASE dimension WHEN 'os' THEN os WHEN 'gender' THEN gender ELSE age::TEXT END,
    {missing})
        AS dimension_value,
    coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(messages_received), 0)::BIGINT AS messages_received,
    coalesce(sum(messages_sent), 0)::BIGINT AS messages_sent,
    coalesce(sum(users_received), 0)::BIGINT AS users_received,
    coalesce(sum(users_sent), 0)::BIGINT AS users_sent
FROM (SELECT *, unnest(['os', 'gender', 'age']) AS dimension FROM ({activity}))
WHERE dimension_value IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_SLICES = _SLICES.format(activity=USER_DAY_ACTIVITY, missing="NULL")
SLICE_BY_OS = f"SELECT * FROM ({DAILY_SLICES}) WHERE dimension = 'os'"
SLICE_BY_GENDER = f"SELECT * FROM ({DAILY_SLICES}) WHERE dimension = 'gender'"
SLICE_BY_AGE = f"SELECT * FROM ({DAILY_SLICES}) WHERE dimension = 'age'"
DAILY_SLICES_INBOUND = _SLICES.format(
    activity=f"({FEED_USER_DAY}) UNION ALL BY NAME ({MESSAGE_USER_DAY_INBOUND})",
    missing="'unknown'",
)

DAILY_KPIS = f"""
SELECT time::DATE AS date, count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
    {CTR} AS ctr
FROM {FEED_WITH_TIME} GROUP BY 1"""

DAILY_ACTIVITY = f"SELECT date, likes, views FROM ({DAILY_KPIS})"

TRAILING_KPIS = (
    f"SELECT * FROM ({DAILY_KPIS}) WHERE DATE '{RUN_DATE}' - date BETWEEN 1 AND 7"
)

_UNPIVOT_METRICS = """date, unnest(['dau', 'likes', 'views', 'ctr']) AS metric,
    unnest([dau, likes, views, ctr]) AS value"""

KPI_SERIES = f"SELECT {_UNPIVOT_METRICS} FROM ({TRAILING_KPIS})"

KPI_REPORT_TEXT = f"""
SELECT date, concat_ws(chr(10), 'Ключевые метрики за ' || date || ':', 'DAU: ' || dau,
    'Просмотры: ' || views, 'Лайки: ' || likes, 'CTR: ' || coalesce(
        printf('%.4f%%', round_even(likes * 1000000 / nullif(views, 0), 0) / 10000), 'n/a')) AS text
FROM ({TRAILING_KPIS}) ORDER BY date DESC LIMIT 1"""

KPI_PERIOD_CHANGE = f"""
WITH points AS (SELECT {_UNPIVOT_METRICS} FROM ({DAILY_KPIS}))
SELECT p.*, p.value / nullif(d.value, 0) AS day_ratio, p.value / nullif(w.value, 0) AS week_ratio
FROM points p LEFT JOIN points d ON d.metric = p.metric AND d.date = p.date - 1
LEFT JOIN points w ON w.metric = p.metric AND w.date = p.date - 7"""

KPI_HOURLY_ALERTS = """
WITH stamped AS (SELECT date_trunc('hour', time) AS hour_start, action, time FROM feed_actions),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM stamped),
counted AS (
    SELECT hour_start, action, count(time) AS events
    FROM (SELECT *, unnest(['view', 'like']) AS action FROM hours)
    LEFT JOIN stamped USING (hour_start, action) GROUP BY 1, 2)
SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN events > 2 * baseline THEN 'high'
    WHEN events < baseline / 2 THEN 'low' ELSE 'normal' END AS alert
FROM (
    SELECT c.*, if(count(p.events) = 7, median(p.events)::BIGINT, NULL) AS baseline
    FROM counted c LEFT JOIN counted p ON p.action = c.action
        AND hour(p.hour_start) = hour(c.hour_start)
        AND c.hour_start::DATE - p.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL)"""

EVENT_QUALITY_AUDIT = f"""
SELECT table_name, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) - count(user_id) AS null_user, count(*) - count(time) AS null_time,
    count(*) - count(coalesce(post_id, receiver_id)) AS null_target,
    if(table_name = 'feed_actions', count(*) - {VIEWS} - {LIKES}, 0) AS odd_action,
    count(*) - count(*) FILTER (os IN ('Android', 'iOS')) AS odd_os,
    count(*) FILTER (time > loaded_at) AS future_time, count(*) FILTER (delivery > 1) AS repeated
FROM (SELECT *, row_number() OVER (
        PARTITION BY table_name, user_id, post_id, receiver_id, action, time, gender, age, os,
        source
        ORDER BY loaded_at) AS delivery FROM {_ALL_EVENTS})
GROUP BY 1, 2"""

LATE_ROWS_MISSED = f"""
SELECT table_name, time::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (loaded_at > time::DATE + INTERVAL 35 HOUR) AS after_report,
    count(*) FILTER (loaded_at > time::DATE + INTERVAL 47 HOUR) AS after_load,
    count(DISTINCT user_id)
        - count(DISTINCT user_id) FILTER (loaded_at <= time::DATE + INTERVAL 47 HOUR)
            AS users_missed
FROM {_ALL_EVENTS} WHERE time IS NOT NULL GROUP BY 1, 2"""

PAIR_MESSAGES = """(
    SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b, *
    FROM message_actions WHERE user_id <> receiver_id)"""

MESSAGE_PAIRS = f"""
SELECT user_a, user_b, count(*) FILTER (user_id = user_a) AS a_to_b,
    count(*) FILTER (user_id = user_b) AS b_to_a, count(DISTINCT user_id) = 2 AS mutual,
    min(time) AS first_time, max(time) AS last_time, count(DISTINCT time::DATE) AS active_days
FROM {PAIR_MESSAGES} GROUP BY 1, 2"""

MESSAGE_REPLY_TIMES = f"""
SELECT user_id, count(*) AS replies, count(DISTINCT receiver_id) AS partners,
    median(delay) AS median_seconds, max(delay) AS max_seconds
FROM (
    SELECT *, (epoch_us(time) - epoch_us(lag(time) OVER in_order)) // 1000000 AS delay
    FROM {PAIR_MESSAGES} WHERE time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_a, user_b ORDER BY time, user_id)
    QUALIFY lag(user_id) OVER in_order <> user_id)
GROUP BY 1"""
