"""The churn risk queries in DuckDB SQL."""

from lootlens.queries.players_sql import USER_DAILY_SNAPSHOT
from lootlens.queries.shared_sql import count_if, to_decimal, rounded_ratio

_SNAPSHOT_WITH_RISK_LEVEL = f"""(
    SELECT *, CASE WHEN churn_risk_score >= 0.7 THEN 'High' WHEN churn_risk_score >= 0.4 THEN 'Medium'
        ELSE 'Low' END AS risk_level
    FROM ({USER_DAILY_SNAPSHOT})
)"""

LATEST_PLAYERS = f"SELECT * FROM {_SNAPSHOT_WITH_RISK_LEVEL} QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1"

RISK_OVERVIEW = f"""
SELECT count(*) AS user_count, {count_if("risk_level = 'High'")} AS high_risk_users,
    100 * high_risk_users / user_count AS high_risk_pct,
    avg(churn_risk_score) AS avg_score, avg(total_spent) AS avg_spent
FROM ({LATEST_PLAYERS}) HAVING count(*) > 0
"""

RISK_SEGMENTS = f"""
SELECT risk_level, count(*) AS user_count,
    {rounded_ratio(f"sum({to_decimal('total_spent')})", "count(*)", 1)} AS avg_spent,
    {rounded_ratio("sum(level)", "count(level)", 1)} AS avg_level,
    {rounded_ratio("sum(total_playtime)", "count(*)", 1)} AS avg_playtime
FROM ({LATEST_PLAYERS}) GROUP BY risk_level
"""

RISK_HISTOGRAM = f"""
SELECT CAST(least(greatest(floor({to_decimal("churn_risk_score")} * 40) + 1, 1), 40) AS BIGINT) AS score_bin,
    risk_level, count(*) AS user_count
FROM ({LATEST_PLAYERS}) WHERE churn_risk_score IS NOT NULL GROUP BY 1, 2
"""

TOP_RISK_USERS = f"""
SELECT user_id, row_number() OVER (ORDER BY churn_risk_score DESC, user_id) AS risk_rank,
    churn_risk_score, total_spent, level, total_playtime
FROM ({LATEST_PLAYERS}) WHERE churn_risk_score IS NOT NULL QUALIFY risk_rank <= 20
"""

LATEST_PLAYER_STATE = f"""
SELECT user_id, snapshot_date, DATE '2026-04-28' - snapshot_date AS idle_days, level, total_playtime,
    total_gacha, total_spent, churn_risk_score, risk_level
FROM {_SNAPSHOT_WITH_RISK_LEVEL} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
"""
