"""The snapshot, payment and cohort queries in DuckDB SQL."""

from lootlens.queries.shared_sql import (
    AMOUNT,
    CHURN_DAY,
    LAST_DAY,
    count_if,
    label,
    to_decimal,
    rounded_ratio,
)

SNAPSHOT_CARRY_FORWARD = f"""
WITH days AS (
    SELECT user_id, event_date AS snapshot_date, max(level) AS level,
        sum(playtime_minutes) AS playtime, sum(gacha_try_count) AS draws
    FROM game_events GROUP BY 1, 2
)
SELECT user_id, snapshot_date, level,
    CAST(coalesce(sum(playtime) OVER so_far, 0) AS BIGINT) AS total_playtime,
    CAST(coalesce(sum(draws) OVER so_far, 0) AS BIGINT) AS total_gacha,
    (SELECT CAST(coalesce(sum({AMOUNT}), 0) AS DOUBLE) FROM purchases p
     WHERE p.user_id = days.user_id AND purchase_date <= snapshot_date) AS total_spent,
    (SELECT max(purchase_date) FROM purchases p
     WHERE p.user_id = days.user_id AND purchase_date <= snapshot_date) AS last_purchase_date
FROM days WINDOW so_far AS (PARTITION BY user_id ORDER BY snapshot_date)
"""

USER_DAILY_SNAPSHOT = f"""
SELECT user_id, snapshot_date, level, total_playtime, total_gacha,
    CASE WHEN last_purchase_date = snapshot_date THEN total_spent ELSE 0 END AS total_spent,
    snapshot_date AS last_login_date,
    (SELECT max(provisional_risk) FROM game_events e
     WHERE e.user_id = s.user_id AND event_date = snapshot_date) AS churn_risk_score
FROM ({SNAPSHOT_CARRY_FORWARD}) s
"""

PURCHASE_LEDGER = f"""
SELECT purchase_id, user_id, purchase_date, purchase_amount, item_category,
    row_number() OVER history = 1 AS is_first_purchase,
    row_number() OVER history AS payment_count,
    CAST(sum(coalesce({AMOUNT}, 0)) OVER that_day AS DOUBLE) AS cumulative_amount,
    CAST(sum(coalesce({AMOUNT}, 0)) OVER history AS DOUBLE) AS lifetime_amount
FROM purchases
WINDOW history AS (PARTITION BY user_id ORDER BY purchase_date, purchase_id),
    that_day AS (PARTITION BY user_id, purchase_date ORDER BY purchase_id)
"""

CUMULATIVE_SPEND = f"""
SELECT user_id, purchase_date, payments, CAST(spent AS DOUBLE) AS day_spent,
    CAST(sum(spent) OVER (PARTITION BY user_id ORDER BY purchase_date) AS DOUBLE) AS total_spent
FROM (
    SELECT user_id, purchase_date, count(*) AS payments, coalesce(sum({AMOUNT}), 0) AS spent
    FROM purchases GROUP BY 1, 2
)
"""

ELIGIBLE_PAYERS = f"""
SELECT user_id, signup_date, last_login_date, country, device_type, ab_group FROM users
WHERE {CHURN_DAY} BETWEEN signup_date AND last_login_date AND user_id IN (SELECT user_id FROM purchases)
"""

COHORT_RETENTION = f"""
WITH firsts AS (SELECT user_id, min(event_date) AS first_day FROM game_events GROUP BY user_id),
players AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, list(event_date - first_day) AS ages
    FROM firsts JOIN game_events USING (user_id) GROUP BY user_id, first_day
), cohorts AS (
    SELECT cohort, count(*) AS cohort_size,
        {count_if("list_has_any(ages, [1, 2])")} AS early,
        {count_if("list_has_any(ages, [6, 7, 8])")} AS middle,
        {count_if("list_has_any(ages, [28, 29, 30, 31, 32])")} AS late
    FROM players GROUP BY cohort
)
SELECT cohort, cohort_size, {rounded_ratio("100 * early", "cohort_size", 1)} AS day1_pct,
    {rounded_ratio("100 * middle", "cohort_size", 1)} AS day7_pct, {rounded_ratio("100 * late", "cohort_size", 1)} AS day30_pct
FROM cohorts
"""

SIGNUP_RETENTION_CURVE = f"""
WITH observed AS (
    SELECT user_id, signup_date, unnest(range(31)) AS day_number FROM users
), flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM game_events e WHERE e.user_id = o.user_id AND event_date - signup_date = day_number
    ) AS active
    FROM observed o WHERE day_number <= {LAST_DAY} - signup_date
)
SELECT strftime(signup_date, '%Y-%m') AS cohort, day_number, count(*) AS observable_users,
    {count_if("active")} AS retained_users, retained_users / observable_users AS retention_rate
FROM flagged GROUP BY 1, 2
"""

COHORT_PAYBACK = f"""
WITH players AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort, {to_decimal("acquisition_cost")} AS cost,
        {label("split_part(acquisition_channel, '?', 1)")} AS channel,
        user_id IN (SELECT user_id FROM purchases) AS pays,
        (SELECT sum({AMOUNT}) FROM purchases p
         WHERE p.user_id = u.user_id AND purchase_date - signup_date BETWEEN 0 AND 29) AS early,
        (SELECT sum({AMOUNT}) FROM purchases p WHERE p.user_id = u.user_id) AS overall
    FROM users u
)
SELECT cohort, channel, count(*) AS signups, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS acquisition_cost,
    {count_if("pays")} AS paying_users, CAST(coalesce(sum(early), 0) AS DOUBLE) AS revenue_30d,
    CAST(coalesce(sum(overall), 0) AS DOUBLE) AS revenue_total, revenue_30d / signups AS revenue_30d_per_signup
FROM players GROUP BY cohort, channel
"""

FIRST_PURCHASE_CONVERSION = f"""
WITH ledger AS ({PURCHASE_LEDGER})
SELECT strftime(signup_date, '%Y-%m') AS cohort, count(*) AS signups,
    count(one.purchase_id) AS first_payers, count(two.purchase_id) AS repeat_payers,
    median(CAST(one.purchase_date - signup_date AS DOUBLE)) AS median_days_to_first,
    avg(one.purchase_amount) AS avg_first_amount
FROM users u
LEFT JOIN ledger one ON one.user_id = u.user_id AND one.payment_count = 1
LEFT JOIN ledger two ON two.user_id = u.user_id AND two.payment_count = 2
GROUP BY 1
"""

WEEKLY_PLAYER_FLOW = f"""
WITH weeks AS (
    SELECT *, week = min(week) OVER (PARTITION BY user_id) AS is_first
    FROM (
        SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
        FROM game_events WHERE event_date <= {LAST_DAY}
    )
)
SELECT coalesce(now.week, prior.week + 7) AS week_start, count(now.week) AS active_users,
    {count_if("now.is_first")} AS new_users, count(now.week - prior.week) AS retained_users,
    {count_if("prior.week IS NULL AND NOT now.is_first")} AS returned_users,
    {count_if("now.week IS NULL")} AS lapsed_users
FROM weeks now FULL JOIN weeks prior ON prior.user_id = now.user_id AND prior.week + 7 = now.week
WHERE week_start <= {LAST_DAY} GROUP BY 1
"""

COHORT_SURVIVAL = f"""
WITH players AS (
    SELECT strftime(min(event_date), '%Y-%m') AS cohort, max(event_date) - min(event_date) AS lifetime_days,
        max(event_date) < {CHURN_DAY} AS churned
    FROM game_events GROUP BY user_id
), steps AS (
    SELECT cohort, lifetime_days, {count_if("churned")} AS churned_users, {count_if("NOT churned")} AS censored_users,
        (SELECT count(*) FROM players o WHERE o.cohort = p.cohort AND o.lifetime_days >= p.lifetime_days)
            AS users_at_risk
    FROM players p GROUP BY cohort, lifetime_days
)
SELECT *, product(1 - churned_users / users_at_risk) OVER (PARTITION BY cohort ORDER BY lifetime_days) AS survival_rate
FROM steps
"""

REVENUE_CONCENTRATION = f"""
WITH payers AS (
    SELECT spend, row_number() OVER (ORDER BY spend DESC) AS place, count(*) OVER () AS everyone,
        sum(spend) OVER () AS overall
    FROM (SELECT coalesce(sum({AMOUNT}), 0) AS spend FROM purchases GROUP BY user_id)
)
SELECT top_pct, count(*) AS payers, CAST(min(spend) AS DOUBLE) AS min_spend, CAST(sum(spend) AS DOUBLE) AS revenue,
    revenue / nullif(max(overall), 0) AS revenue_share
FROM (SELECT *, CAST(unnest([1, 5, 10, 25, 50, 100]) AS BIGINT) AS top_pct FROM payers)
WHERE (place - 1) * 100 < everyone * top_pct GROUP BY top_pct
"""
