"""DuckDB reference SQL for the draw, inventory and pickup queries."""

from lootlens.queries.shared_sql import AMOUNT, CALENDAR

UNIT_INVENTORY = """
SELECT user_id, result_unit_id AS unit_id, min(gacha_date) AS acquired_date,
    CAST(0 AS BIGINT) AS enhance_level, false AS is_favorite
FROM gacha_history WHERE result_unit_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_NEW_ACQUISITIONS = """
WITH draws AS (
    SELECT *, gacha_date = min(gacha_date) OVER (PARTITION BY user_id, result_unit_id) AS on_first_day
    FROM gacha_history WHERE result_unit_id IS NOT NULL
)
SELECT gacha_date, count(*) AS draw_count,
    count(DISTINCT (user_id, result_unit_id)) FILTER (WHERE on_first_day) AS new_units,
    count(DISTINCT user_id) FILTER (WHERE on_first_day) AS users_with_new,
    draw_count - new_units AS duplicate_draws
FROM draws GROUP BY gacha_date
"""

GACHA_DROP_RATES = """
WITH grades AS (
    SELECT nullif(lower(trim(gacha_type, ' ')), '') AS kind, nullif(upper(trim(result_grade, ' ')), '') AS grade,
        count(*) AS draw_count, CAST(coalesce(sum(cost_amount), 0) AS BIGINT) AS gems_spent
    FROM gacha_history GROUP BY 1, 2
)
SELECT kind AS gacha_type, grade AS result_grade, draw_count,
    draw_count / sum(draw_count) OVER (PARTITION BY kind) AS drop_rate, gems_spent,
    CAST(CASE kind WHEN 'normal' THEN 100 WHEN 'premium' THEN 300 WHEN 'event' THEN 200 END AS BIGINT) AS list_cost,
    list_cost / drop_rate AS list_cost_per_result
FROM grades
"""

PICKUP_CANDIDATES = """
SELECT unit_id, unit_name, unit_grade, count(user_id) AS draw_count, count(DISTINCT user_id) AS owners
FROM unit_stats LEFT JOIN gacha_history ON result_unit_id = unit_id
WHERE unit_grade IN ('SR', 'SSR') OR (SELECT count(*) FROM unit_stats WHERE unit_grade IN ('SR', 'SSR')) < 50
GROUP BY 1, 2, 3
"""

PICKUP_DRAW_ATTRIBUTION = f"""
WITH days AS (
    SELECT metric_date, count(event_id) AS active_pickups, list_sort(list_distinct(list(unit_id))) AS featured_units
    FROM {CALENDAR} LEFT JOIN gacha_event_log ON metric_date BETWEEN event_start_date AND event_end_date
    GROUP BY metric_date
)
SELECT metric_date AS gacha_date, active_pickups, featured_units, count(user_id) AS event_draws,
    count(*) FILTER (WHERE list_contains(featured_units, result_unit_id)) AS featured_draws,
    featured_draws / nullif(event_draws, 0) AS featured_rate
FROM days LEFT JOIN gacha_history g ON g.gacha_date = metric_date AND gacha_type = 'event'
GROUP BY 1, 2, 3
"""

PICKUP_TOTALS = """
SELECT event_id, unit_id, event_start_date, event_end_date,
    count(user_id) AS total_gacha_count, count(DISTINCT user_id) AS unique_user_count
FROM gacha_event_log
LEFT JOIN gacha_history ON gacha_type = 'event' AND gacha_date BETWEEN event_start_date AND event_end_date
GROUP BY 1, 2, 3, 4
"""

PICKUP_REVENUE_LIFT = f"""
WITH visits AS (SELECT DISTINCT user_id, event_date FROM game_events),
pickups AS (
    SELECT event_id, unit_id,
        (SELECT count(*) FROM visits WHERE event_date BETWEEN event_start_date AND event_end_date) AS player_days,
        (SELECT CAST(coalesce(sum({AMOUNT}), 0) AS DOUBLE) FROM purchases
         WHERE purchase_date BETWEEN event_start_date AND event_end_date) AS revenue,
        (SELECT sum({AMOUNT}) FROM purchases) / (SELECT nullif(count(*), 0) FROM visits) AS usual
    FROM gacha_event_log
)
SELECT * EXCLUDE (usual), revenue / nullif(player_days, 0) AS revenue_per_player_day,
    100 * (revenue_per_player_day / nullif(usual, 0) - 1) AS lift_pct
FROM pickups
"""
