"""DuckDB reference SQL for the end-to-end job reports."""

from lootlens.queries import experiments_sql, kpis_sql, players_sql, risk_sql
from lootlens.queries.gacha_sql import UNIT_INVENTORY
from lootlens.queries.shared_sql import AMOUNT, count_if

LOG_DATE_COLUMNS = {
    "session_log": "login_time",
    "gacha_history": "gacha_date",
    "stage_clear_log": "event_date",
    "stage_unit_log": "event_date",
    "party_composition_log": "event_date",
    "game_events": "event_date",
    "purchases": "purchase_date",
    "marketing_events": "campaign_date",
}
DIMENSIONS = ("users", "unit_stats", "pilot_unit_synergy", "gacha_event_log")

_STORED_TABLES = [
    *((name, name, "NULL") for name in DIMENSIONS),
    *((name, name, date_col) for name, date_col in LOG_DATE_COLUMNS.items()),
    ("user_unit_inventory", f"({UNIT_INVENTORY})", "acquired_date"),
    ("user_daily_snapshot", f"({players_sql.USER_DAILY_SNAPSHOT})", "snapshot_date"),
    ("daily_game_metrics", f"({kpis_sql.DAILY_GAME_METRICS})", "metric_date"),
]

STORE_CONTENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({date_col} AS DATE) AS day, count(*) AS row_count FROM {relation} GROUP BY 1, 2"
    for name, relation, date_col in _STORED_TABLES
)

_KNOWN_USER = "user_id IN (SELECT user_id FROM users)"
_VALIDATION_RULES = [
    ("session_log", "known_user", _KNOWN_USER),
    (
        "session_log",
        "id_format",
        "regexp_full_match(session_id, strftime(login_time, 'S%Y%m%d') || '[0-9]{7,}')",
    ),
    (
        "session_log",
        "duration",
        "logout_time = login_time + to_minutes(session_duration)",
    ),
    ("gacha_history", "known_user", _KNOWN_USER),
    (
        "gacha_history",
        "known_unit",
        "result_unit_id IN (SELECT unit_id FROM unit_stats)",
    ),
    (
        "gacha_history",
        "cost",
        "gacha_type || ':' || cost_amount IN ('normal:100', 'premium:300', 'event:200')",
    ),
    ("stage_clear_log", "known_user", _KNOWN_USER),
    ("stage_clear_log", "clear_time", "sign(clear_time_sec) = CAST(clear_yn AS INT)"),
    ("purchases", "known_user", _KNOWN_USER),
    (
        "purchases",
        "price",
        "purchase_amount IN (990, 1900, 4900, 9900, 29900, 49900, 99900)",
    ),
    ("marketing_events", "known_user", _KNOWN_USER),
    ("marketing_events", "funnel", "conversion_yn IS NOT TRUE OR click_yn"),
]

RULE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
        {count_if("kept IS NOT TRUE")} AS failed_rows FROM (SELECT {condition} AS kept FROM {table})"""
    for table, rule, condition in _VALIDATION_RULES
)

DELIVERY_LATENESS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, days_late, count(*) AS row_count, max(arrived) AS share_arrived
        FROM (SELECT load_date - CAST({date_col} AS DATE) AS days_late, cume_dist() OVER (ORDER BY days_late) AS arrived
              FROM {name})
        GROUP BY days_late"""
    for name, date_col in LOG_DATE_COLUMNS.items()
)

DASHBOARD_REPORTS = {
    "kpi_cards": kpis_sql.KPI_CARDS,
    "kpi_trend": kpis_sql.KPI_TREND,
    "ab_summary": experiments_sql.AB_SUMMARY,
    "ab_rates_lift": experiments_sql.AB_RATES_LIFT,
    "ab_chi_square": experiments_sql.AB_CHI_SQUARE,
    "ab_revenue_impact": experiments_sql.AB_REVENUE_IMPACT,
    "risk_overview": risk_sql.RISK_OVERVIEW,
    "risk_segments": risk_sql.RISK_SEGMENTS,
    "risk_histogram": risk_sql.RISK_HISTOGRAM,
    "top_risk_users": risk_sql.TOP_RISK_USERS,
    "user_funnel": kpis_sql.USER_FUNNEL,
    "category_revenue": kpis_sql.CATEGORY_REVENUE,
    "daily_paying_rate": kpis_sql.DAILY_PAYING_RATE,
    "cohort_retention": players_sql.COHORT_RETENTION,
}

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in DASHBOARD_REPORTS.items()
)

TOP_SPENDERS = f"""
SELECT user_id,
    (SELECT CAST(coalesce(sum({AMOUNT}), 0) AS DOUBLE) FROM purchases p WHERE p.user_id = e.user_id) AS revenue,
    (SELECT count(*) FROM purchases p WHERE p.user_id = e.user_id) AS payments,
    count(DISTINCT event_date) AS active_days, max(event_date) AS last_active_date
FROM game_events e GROUP BY user_id ORDER BY revenue DESC, user_id LIMIT 500
"""

# Per-player totals for the bucketed tables. The bucket id is omitted because it depends on Spark's hash function.
PLAYER_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, user_id, count(*) AS row_count,
        CAST(coalesce(sum({control_expr}), 0) AS DOUBLE) AS control_total FROM {relation} GROUP BY user_id"""
    for name, relation, control_expr in [
        ("game_events", "game_events", "playtime_minutes"),
        ("purchases", "purchases", AMOUNT),
        (
            "user_daily_snapshot",
            f"({players_sql.USER_DAILY_SNAPSHOT})",
            "total_playtime",
        ),
    ]
)
