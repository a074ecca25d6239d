"""The session and login queries in DuckDB SQL."""

from lootlens.queries.shared_sql import CALENDAR, LAST_DAY, count_if

CURRENT_SESSIONS = """(
    SELECT DISTINCT * FROM session_log QUALIFY load_date = max(load_date) OVER (PARTITION BY session_id)
)"""

_MINUTES_BETWEEN = (
    "CAST(floor((epoch_us({end}) - epoch_us({start})) / 60000000) AS BIGINT)"
)

CONFORMED_SESSIONS = f"""
WITH completed AS (
    SELECT *, coalesce(logout_time, login_time + to_minutes(session_duration)) AS logout,
        {_MINUTES_BETWEEN.format(start="login_time", end="logout")} AS elapsed
    FROM {CURRENT_SESSIONS}
)
SELECT session_id, user_id, CAST(login_time AS DATE) AS session_date, login_time, logout AS logout_time,
    coalesce(c.session_duration, elapsed) AS session_duration,
    CASE WHEN logout IS NULL THEN 'open'
        WHEN logout < login_time OR c.session_duration <> elapsed THEN 'invalid'
        WHEN c.logout_time IS NULL OR c.session_duration IS NULL THEN 'completed'
        ELSE 'ok' END AS status
FROM completed c
"""

PLAY_PERIODS = f"""
WITH closed AS (SELECT * FROM {CURRENT_SESSIONS} WHERE logout_time > login_time),
starts AS (
    SELECT DISTINCT user_id, login_time AS period_start FROM closed s
    WHERE NOT EXISTS (
        SELECT 1 FROM closed o
        WHERE o.user_id = s.user_id AND o.login_time < s.login_time AND o.logout_time >= s.login_time
    )
)
SELECT closed.user_id, period_start, max(logout_time) AS period_end, count(*) AS session_count,
    {_MINUTES_BETWEEN.format(start="period_start", end="period_end")} AS period_minutes
FROM closed ASOF JOIN starts ON closed.user_id = starts.user_id AND login_time >= period_start
GROUP BY 1, 2
"""

SESSION_CONCURRENCY = f"""
WITH pieces AS (
    SELECT metric_date, greatest(period_start, CAST(metric_date AS TIMESTAMP)) AS begins,
        least(period_end, CAST(metric_date + 1 AS TIMESTAMP)) AS ends
    FROM {CALENDAR} JOIN ({PLAY_PERIODS}) ON period_start < metric_date + 1 AND period_end > metric_date
), crowds AS (
    SELECT i.metric_date, instant, count(*) AS online
    FROM (SELECT DISTINCT metric_date, begins AS instant FROM pieces) i
    JOIN pieces p ON p.metric_date = i.metric_date AND begins <= instant AND instant < ends
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY i.metric_date ORDER BY online DESC, instant) = 1
)
SELECT metric_date, coalesce(online, 0) AS pcu, instant AS peak_time,
    (SELECT coalesce(sum(epoch_us(ends) - epoch_us(begins)), 0) / 86400000000 FROM pieces p
     WHERE p.metric_date = days.metric_date) AS acu
FROM {CALENDAR} days LEFT JOIN crowds USING (metric_date)
"""

LOGIN_STREAKS = f"""
WITH days AS (SELECT DISTINCT user_id, CAST(login_time AS DATE) AS day FROM session_log),
starts AS (SELECT * FROM days EXCEPT SELECT user_id, day + 1 FROM days),
ends AS (SELECT * FROM days EXCEPT SELECT user_id, day - 1 FROM days),
runs AS (
    SELECT s.user_id, s.day AS streak_start, min(e.day) AS streak_end, min(e.day) - s.day + 1 AS streak_days
    FROM starts s JOIN ends e ON e.user_id = s.user_id AND e.day >= s.day GROUP BY s.user_id, s.day
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streak_days DESC, streak_start) = 1 AS is_longest,
    {LAST_DAY} BETWEEN streak_start AND streak_end AS is_current
FROM runs
"""

REFRESHED_LAST_LOGINS = f"""
SELECT * REPLACE (if(updated, {LAST_DAY}, last_login_date) AS last_login_date)
FROM (
    SELECT *, coalesce({LAST_DAY} - last_login_date BETWEEN 1 AND 7, false)
        AND user_id IN (SELECT user_id FROM session_log WHERE CAST(login_time AS DATE) = {LAST_DAY}) AS updated
    FROM users
)
"""

ACTIVITY_ROLLUP = f"""
WITH logins AS (
    SELECT user_id, CAST(login_time AS DATE) AS event_date, count(*) AS session_count,
        CAST(coalesce(sum(session_duration), 0) AS BIGINT) AS playtime_minutes
    FROM {CURRENT_SESSIONS} GROUP BY 1, 2
), streak_starts AS (
    SELECT user_id, event_date FROM logins EXCEPT SELECT user_id, event_date + 1 FROM logins
), fights AS (
    SELECT user_id, event_date, max(stage_id) FILTER (WHERE clear_yn) AS won, {count_if("used_item_yn")} AS items
    FROM (SELECT DISTINCT ON (battle_id) * FROM stage_clear_log) GROUP BY 1, 2
), draws AS (
    SELECT user_id, gacha_date AS event_date, count(*) AS tries,
        arg_max(result_grade, list_position(['N', 'R', 'SR', 'SSR'], result_grade)) AS gacha_result
    FROM gacha_history GROUP BY 1, 2
)
SELECT user_id, event_date, true AS login_yn, playtime_minutes, coalesce(won, 1) AS level,
    won IS NOT NULL AS stage_clear_yn, gacha_result, coalesce(tries, 0) AS gacha_try_count,
    coalesce(items, 0) AS item_use_count, session_count,
    event_date + 1 - (
        SELECT max(s.event_date) FROM streak_starts s WHERE s.user_id = l.user_id AND s.event_date <= l.event_date
    ) AS consecutive_login_days
FROM logins l LEFT JOIN fights USING (user_id, event_date) LEFT JOIN draws USING (user_id, event_date)
"""

ACTIVITY_RECONCILIATION = f"""
WITH devices AS (
    SELECT user_id, event_date AS activity_date, coalesce(sum(playtime_minutes), 0) AS reported
    FROM game_events GROUP BY 1, 2
), server AS (
    SELECT user_id, CAST(login_time AS DATE) AS activity_date, coalesce(sum(session_duration), 0) AS logged
    FROM {CURRENT_SESSIONS} GROUP BY 1, 2
)
SELECT activity_date, count(reported + logged) AS users_in_both,
    {count_if("logged IS NULL")} AS users_reported_only, {count_if("reported IS NULL")} AS users_logged_only,
    CAST(coalesce(sum(reported), 0) AS BIGINT) AS reported_minutes,
    CAST(coalesce(sum(logged), 0) AS BIGINT) AS logged_minutes,
    CAST(coalesce(sum(abs(reported - logged)), 0) AS BIGINT) AS absolute_gap_minutes
FROM devices FULL JOIN server USING (user_id, activity_date) GROUP BY activity_date
"""
