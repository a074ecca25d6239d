"""The KPI queries in DuckDB SQL."""

from lootlens.queries.players_sql import COHORT_RETENTION
from lootlens.queries.shared_sql import (
    AMOUNT,
    CALENDAR,
    RANGE_START,
    count_if,
    label,
    rounded_ratio,
)

DAILY_GAME_METRICS = f"""
WITH days AS (
    SELECT metric_date,
        (SELECT count(*) FROM game_events WHERE event_date = metric_date AND login_yn) AS dau,
        (SELECT count(*) FROM users WHERE signup_date = metric_date) AS dnu,
        (SELECT count(DISTINCT user_id) FROM game_events
         WHERE event_date BETWEEN CAST(date_trunc('month', metric_date) AS DATE) AND metric_date) AS mau,
        (SELECT coalesce(sum(gacha_try_count), 0) FROM game_events WHERE event_date = metric_date) AS draws,
        (SELECT coalesce(sum({AMOUNT}), 0) FROM purchases WHERE purchase_date = metric_date) AS revenue,
        (SELECT count(DISTINCT user_id) FROM purchases WHERE purchase_date = metric_date) AS payers
    FROM {CALENDAR}
)
SELECT metric_date, dau, dnu, mau,
    CAST(floor(dau * 0.12) AS BIGINT) AS pcu,
    CAST(round(dau * 0.06, 1) AS DOUBLE) AS acu,
    CAST(revenue AS DOUBLE) AS total_revenue,
    CAST(draws AS BIGINT) AS total_gacha_count,
    coalesce({rounded_ratio("payers", "dau", 4)}, 0) AS pur,
    coalesce({rounded_ratio("revenue", "dau", 4)}, 0) AS arpu,
    coalesce({rounded_ratio("revenue", "payers", 2)}, 0) AS arppu
FROM days WHERE EXISTS (SELECT 1 FROM game_events)
"""

KPI_TREND = f"""
SELECT metric_date, total_revenue, dau, dnu, mau, arpu, arppu
FROM ({DAILY_GAME_METRICS}) WHERE metric_date >= {RANGE_START}
"""

KPI_CARDS = f"""
SELECT CAST(floor(avg(dau)) AS BIGINT) AS avg_dau, arg_max(mau, metric_date) AS latest_mau,
    avg(arpu) AS avg_arpu, avg(arppu) AS avg_arppu, avg(pur) AS avg_pur
FROM ({DAILY_GAME_METRICS}) WHERE metric_date >= DATE '2026-04-21' HAVING count(*) > 0
"""

BEST_PERIODS = f"""
(SELECT 'day1_retention' AS question, cohort AS period, day1_pct AS best_value
 FROM ({COHORT_RETENTION}) ORDER BY day1_pct DESC, cohort LIMIT 1)
UNION ALL
(SELECT 'arpu', strftime(metric_date, '%Y-%m-%d'), arpu
 FROM ({DAILY_GAME_METRICS}) ORDER BY arpu DESC, metric_date LIMIT 1)
"""

USER_FUNNEL = f"""
WITH stages AS (
    SELECT 'all' AS stage, count(DISTINCT user_id) AS user_count FROM game_events
    UNION ALL SELECT 'active', count(DISTINCT user_id) FROM game_events WHERE event_date >= {RANGE_START}
    UNION ALL SELECT 'paying', count(DISTINCT user_id) FROM purchases WHERE purchase_date >= {RANGE_START}
)
SELECT *, 100 * user_count / nullif((SELECT user_count FROM stages WHERE stage = 'all'), 0) AS pct_of_all
FROM stages
"""

CATEGORY_REVENUE = f"""
SELECT *, total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT item_category, count(*) AS purchase_count, CAST(round(sum({AMOUNT})) AS DOUBLE) AS total_revenue
    FROM purchases WHERE purchase_date >= {RANGE_START} GROUP BY item_category
)
"""

DAILY_PAYING_RATE = f"""
SELECT e.event_date, count(DISTINCT e.user_id) AS dau, count(DISTINCT p.user_id) AS paying_users,
    count(DISTINCT p.user_id) / count(DISTINCT e.user_id) AS pur
FROM game_events e LEFT JOIN purchases p ON p.user_id = e.user_id AND p.purchase_date = e.event_date
WHERE e.event_date >= {RANGE_START} GROUP BY e.event_date
"""

MONTHLY_SEGMENT_KPIS = f"""
WITH log AS (
    SELECT user_id, event_date AS day, true AS played, NULL AS amount FROM game_events
    UNION ALL SELECT user_id, purchase_date, false, {AMOUNT} FROM purchases
), segments AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS metric_month,
        {label("u.country")} AS country, {label("u.device_type")} AS device_type,
        count(DISTINCT user_id) FILTER (WHERE played) AS mau,
        count(DISTINCT user_id) FILTER (WHERE NOT played) AS paying_users,
        CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue
    FROM log LEFT JOIN users u USING (user_id) GROUP BY 1, 2, 3
)
SELECT *, coalesce(total_revenue / nullif(mau, 0), 0) AS arpu,
    coalesce(total_revenue / nullif(paying_users, 0), 0) AS arppu,
    coalesce(paying_users / nullif(mau, 0), 0) AS pur
FROM segments
"""

ROLLING_ACTIVE_USERS = f"""
SELECT *, active_1d / nullif(active_30d, 0) AS stickiness
FROM (
    SELECT metric_date,
        count(DISTINCT user_id) FILTER (WHERE event_date = metric_date) AS active_1d,
        count(DISTINCT user_id) FILTER (WHERE event_date > metric_date - 7) AS active_7d,
        count(DISTINCT user_id) AS active_30d
    FROM {CALENDAR} LEFT JOIN game_events ON event_date BETWEEN metric_date - 29 AND metric_date
    GROUP BY metric_date
)
"""

DAILY_ELIGIBLE_REACH = f"""
WITH eligible AS (
    SELECT metric_date, u.user_id,
        EXISTS (SELECT 1 FROM game_events e WHERE e.user_id = u.user_id AND event_date = metric_date) AS played,
        EXISTS (
            SELECT 1 FROM marketing_events m WHERE m.user_id = u.user_id AND campaign_date = metric_date
        ) AS shown
    FROM {CALENDAR} LEFT JOIN users u ON metric_date BETWEEN signup_date AND last_login_date
)
SELECT metric_date, count(user_id) AS eligible_users,
    {count_if("played")} AS active_users, {count_if("shown")} AS reached_users,
    active_users / nullif(eligible_users, 0) AS active_rate,
    reached_users / nullif(eligible_users, 0) AS reach_rate
FROM eligible GROUP BY metric_date
"""
