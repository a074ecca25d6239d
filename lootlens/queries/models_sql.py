"""The feature and evaluation queries in DuckDB SQL."""

from lootlens.queries.players_sql import PURCHASE_LEDGER, USER_DAILY_SNAPSHOT
from lootlens.queries.risk_sql import LATEST_PLAYER_STATE
from lootlens.queries.shared_sql import (
    AMOUNT,
    CHURN_DAY,
    LAST_DAY,
    count_if,
    to_decimal,
)

_SNAPSHOT_MAXIMA = f"""(
    SELECT user_id, count(*) AS days, max(level) AS max_level,
        max(COLUMNS('total_.*|churn_risk_score|snapshot_date'))
    FROM ({USER_DAILY_SNAPSHOT}) GROUP BY user_id
)"""

CHURN_FEATURES = f"""
SELECT user_id, max_level, total_playtime, total_gacha, total_spent, churn_risk_score,
    days * reports AS active_days, playtime AS avg_daily_playtime, sessions AS avg_sessions,
    counter AS max_consec_login, CAST(snapshot_date < {CHURN_DAY} AS BIGINT) AS is_churned
FROM {_SNAPSHOT_MAXIMA} JOIN (
    SELECT user_id, count(*) AS reports, avg(playtime_minutes) AS playtime, avg(session_count) AS sessions,
        max(consecutive_login_days) AS counter
    FROM game_events GROUP BY user_id
) USING (user_id)
"""

LTV_FEATURES = f"""
SELECT user_id, max_level, total_playtime, total_gacha, total_spent,
    days * coalesce(payments, 0) AS purchase_count, mean AS avg_purchase_amount, coalesce(peak, 0) AS ltv_30d
FROM {_SNAPSHOT_MAXIMA} LEFT JOIN (
    SELECT user_id, count(*) AS payments, avg(purchase_amount) AS mean, max(cumulative_amount) AS peak
    FROM ({PURCHASE_LEDGER}) GROUP BY user_id
) USING (user_id)
"""

PLAYER_FEATURES_AT_CUTOFF = f"""
WITH played AS (
    SELECT user_id, max(level) AS max_level, CAST(coalesce(sum(playtime_minutes), 0) AS BIGINT) AS total_playtime,
        CAST(coalesce(sum(gacha_try_count), 0) AS BIGINT) AS total_gacha,
        count(DISTINCT event_date) AS active_days, DATE '2026-04-13' - max(event_date) AS idle_days
    FROM game_events WHERE event_date < {CHURN_DAY} GROUP BY user_id
), paid AS (
    SELECT user_id, sum({AMOUNT}) AS spent, count(*) AS payments, avg(purchase_amount) AS avg_purchase_amount
    FROM purchases WHERE purchase_date < {CHURN_DAY} GROUP BY user_id
)
SELECT user_id, max_level, total_playtime, total_gacha, CAST(coalesce(spent, 0) AS DOUBLE) AS total_spent,
    active_days, idle_days, coalesce(payments, 0) AS purchase_count, avg_purchase_amount,
    CAST(user_id NOT IN (
        SELECT user_id FROM game_events WHERE event_date BETWEEN {CHURN_DAY} AND {LAST_DAY}
    ) AS BIGINT) AS is_churned,
    (SELECT CAST(coalesce(sum({AMOUNT}), 0) AS DOUBLE) FROM purchases p
     WHERE p.user_id = played.user_id AND purchase_date BETWEEN {CHURN_DAY} AND {LAST_DAY}) AS future_spend
FROM played LEFT JOIN paid USING (user_id)
"""

CHURN_SCORE_METRICS = f"""
WITH scored AS (
    SELECT churn_risk_score AS score, snapshot_date < {CHURN_DAY} AS churned, score > 0.5 AS flagged,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM ({LATEST_PLAYER_STATE}) WHERE churn_risk_score IS NOT NULL
), counts AS (
    SELECT {count_if("churned AND flagged")} AS tp, {count_if("flagged AND NOT churned")} AS fp,
        {count_if("churned")} AS p, {count_if("NOT churned")} AS n, sum(mid_rank) FILTER (WHERE churned) AS ranks
    FROM scored
)
SELECT p + n AS user_count, tp AS true_positives, fp AS false_positives, p - tp AS false_negatives,
    n - fp AS true_negatives, (ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS auc,
    coalesce(2 * tp / nullif(tp + fp + p, 0), 0) AS f1
FROM counts
"""

CHURN_SCORE_CALIBRATION = f"""
SELECT CAST(least(greatest(floor({to_decimal("churn_risk_score")} * 10) + 1, 1), 10) AS BIGINT) AS score_bin,
    count(*) AS user_count, avg(churn_risk_score) AS avg_score,
    avg(CAST(snapshot_date < {CHURN_DAY} AS INT)) AS churn_rate
FROM ({LATEST_PLAYER_STATE}) WHERE churn_risk_score IS NOT NULL GROUP BY 1
"""

LTV_BASELINES = f"""
WITH payers AS (SELECT * FROM ({LTV_FEATURES}) WHERE max_level IS NOT NULL AND ltv_30d > 0),
errors AS (
    SELECT 1 AS candidate, avg(ltv_30d) OVER () - ltv_30d AS error FROM payers
    UNION ALL SELECT 2, avg_purchase_amount - ltv_30d FROM payers
), runs AS (
    SELECT CAST(candidate AS BIGINT) AS candidate, count(*) AS user_count, sqrt(avg(error * error)) AS rmse,
        avg(abs(error)) AS mae
    FROM errors GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY rmse, candidate) = 1 AS is_champion FROM runs
"""
