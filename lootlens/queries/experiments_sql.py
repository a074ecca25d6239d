"""DuckDB reference SQL for the experiment queries."""

from lootlens.queries.shared_sql import AMOUNT, RANGE_START, count_if, label, to_decimal

IMPRESSIONS = (
    "(SELECT *, if(reward_amount = 1500, 'B', 'A') AS arm FROM marketing_events)"
)

_YATES_CHI_SQUARE = """CASE WHEN least(a, b, c, d) >= 0 THEN
    (a + b + c + d) * pow(greatest(0, abs(a * d - b * c) - (a + b + c + d) / 2), 2)
    / nullif(CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d), 0) END"""

# Integrate a probability density in x over [0, limit] using the midpoint rule.
_DENSITY_INTEGRAL = "{limit} * list_avg([{density} FOR x IN [(step + 0.5) / 50000 * {limit} FOR step IN range(50000)]])"

AB_SUMMARY = f"""
SELECT arm AS ab_group, count(*) AS impressions, {count_if("click_yn")} AS clicks,
    {count_if("conversion_yn")} AS conversions, CAST(sum({to_decimal("ad_revenue")}) AS DOUBLE) AS total_revenue
FROM {IMPRESSIONS} WHERE campaign_date >= {RANGE_START} GROUP BY arm
"""

_BOTH_ARMS = f"(SELECT * FROM ({AB_SUMMARY}) QUALIFY count(*) OVER () = 2)"

_TRIALS = f"""(
    SELECT ab_group, 'CTR' AS metric, clicks AS hits, impressions AS trials FROM {_BOTH_ARMS}
    UNION ALL SELECT ab_group, 'CVR', conversions, clicks FROM {_BOTH_ARMS}
)"""

AB_RATES_LIFT = f"""
SELECT ab_group, metric, rate, 100 * (rate - control) / nullif(control, 0) AS lift_pct
FROM (
    SELECT *, hits / nullif(trials, 0) AS rate, lag(rate) OVER (PARTITION BY metric ORDER BY ab_group) AS control
    FROM {_TRIALS}
)
"""

AB_CHI_SQUARE = f"""
WITH cells AS (
    SELECT metric, x.hits AS a, x.trials - x.hits AS b, y.hits AS c, y.trials - y.hits AS d
    FROM {_TRIALS} x JOIN {_TRIALS} y USING (metric) WHERE x.ab_group = 'A' AND y.ab_group = 'B'
), statistics AS (
    SELECT metric, {_YATES_CHI_SQUARE} AS statistic FROM cells
), tails AS (
    SELECT *, abs(1 - 2 * {_DENSITY_INTEGRAL.format(limit="sqrt(statistic)", density="exp(-x * x / 2) / sqrt(2 * pi())")}) AS p
    FROM statistics
)
SELECT metric, round(statistic, 4) AS chi_square, round(p, 4) AS p_value, p < 0.05 AS significant FROM tails
"""

AB_REVENUE_IMPACT = f"""
WITH arms AS (
    SELECT ab_group, CAST(sum(impressions) OVER () // 90 AS BIGINT) AS daily_impressions,
        daily_impressions * (clicks / impressions) * (conversions / nullif(clicks, 0))
            * total_revenue / greatest(conversions, 1) AS revenue
    FROM {_BOTH_ARMS}
)
SELECT daily_impressions, x.revenue AS daily_revenue_a, y.revenue AS daily_revenue_b,
    30 * (y.revenue - x.revenue) AS monthly_uplift,
    100 * (y.revenue - x.revenue) / greatest(x.revenue, 1) AS uplift_pct
FROM arms x JOIN arms y USING (daily_impressions) WHERE x.ab_group = 'A' AND y.ab_group = 'B'
"""

_T_DENSITY = "exp(lgamma((v + 1) / 2) - lgamma(v / 2)) / sqrt(v * pi()) * pow(1 + x * x / v, -(v + 1) / 2)"

AB_TREATMENT_EFFECT = f"""
WITH observations AS (
    SELECT CAST(arm = 'B' AS INT) AS treated, CAST(conversion_yn AS INT) AS outcome,
        outcome - avg(outcome) OVER (PARTITION BY arm) AS residual
    FROM {IMPRESSIONS} WHERE campaign_date >= {RANGE_START} AND conversion_yn IS NOT NULL
), fit AS (
    SELECT {count_if("treated = 1")} AS treated_rows, {count_if("treated = 0")} AS control_rows,
        regr_slope(outcome, treated) AS ate, nullif(count(*) - 2, 0) AS v,
        sqrt(sum(residual * residual) / v / regr_sxx(outcome, treated)) AS std_error,
        ate / nullif(std_error, 0) AS t_statistic
    FROM observations HAVING count(DISTINCT treated) = 2
)
SELECT treated_rows, control_rows, ate, std_error, t_statistic,
    abs(1 - 2 * {_DENSITY_INTEGRAL.format(limit="abs(t_statistic)", density=_T_DENSITY)}) AS p_value
FROM fit
"""

AB_EFFECT_BY_SEGMENT = f"""
SELECT {label("u.country")} AS country, {label("u.device_type")} AS device_type,
    {count_if("arm = 'A'")} AS impressions_a, {count_if("arm = 'A' AND conversion_yn")} AS conversions_a,
    {count_if("arm = 'B'")} AS impressions_b, {count_if("arm = 'B' AND conversion_yn")} AS conversions_b,
    conversions_b / nullif(impressions_b, 0) - conversions_a / nullif(impressions_a, 0) AS ate
FROM {IMPRESSIONS} LEFT JOIN users u USING (user_id)
WHERE campaign_date >= {RANGE_START} AND conversion_yn IS NOT NULL GROUP BY 1, 2
"""

AB_DAILY_SIGNIFICANCE = f"""
WITH so_far AS (
    SELECT day AS campaign_date,
        {count_if("arm = 'A' AND click_yn")} AS clicks_a, {count_if("arm = 'A' AND conversion_yn")} AS a,
        {count_if("arm = 'B' AND click_yn")} AS clicks_b, {count_if("arm = 'B' AND conversion_yn")} AS c,
        clicks_a - a AS b, clicks_b - c AS d
    FROM (SELECT DISTINCT campaign_date AS day FROM marketing_events)
    JOIN {IMPRESSIONS} shown ON shown.campaign_date <= day GROUP BY day
)
SELECT campaign_date, clicks_a, a AS conversions_a, clicks_b, c AS conversions_b,
    a / nullif(clicks_a, 0) AS cvr_a, c / nullif(clicks_b, 0) AS cvr_b,
    {_YATES_CHI_SQUARE} AS chi_square, chi_square > 3.841459 AS significant
FROM so_far
"""

AB_ASSIGNMENT_AUDIT = f"""
WITH shown AS (
    SELECT user_id, count(*) AS showings, if(min(arm) = max(arm), min(arm), 'both') AS seen
    FROM {IMPRESSIONS} WHERE user_id IS NOT NULL GROUP BY user_id
), cells AS (
    SELECT if(ab_group IN ('A', 'B'), ab_group, 'unassigned') AS assigned_group, coalesce(seen, 'none') AS exposure,
        count(*) AS user_count, CAST(coalesce(sum(showings), 0) AS BIGINT) AS impressions
    FROM users FULL JOIN shown USING (user_id) GROUP BY 1, 2
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY assigned_group) AS share_of_group FROM cells
"""

AB_PLAYER_OUTCOMES = f"""
WITH players AS (
    SELECT ab_group,
        user_id IN (SELECT user_id FROM game_events WHERE event_date >= {RANGE_START}) AS played,
        user_id IN (SELECT user_id FROM purchases WHERE purchase_date >= {RANGE_START}) AS paid,
        (SELECT coalesce(sum({AMOUNT}), 0) FROM purchases p
         WHERE p.user_id = u.user_id AND purchase_date >= {RANGE_START}) AS spend
    FROM users u WHERE ab_group IN ('A', 'B')
)
SELECT ab_group, count(*) AS user_count, {count_if("played")} AS active_users, {count_if("paid")} AS paying_users,
    CAST(sum(spend) AS DOUBLE) AS total_revenue, total_revenue / user_count AS revenue_per_user,
    stddev_samp(spend) / sqrt(count(*)) AS revenue_std_error
FROM players GROUP BY ab_group
"""

AB_PLAYER_LEVEL_EFFECT = f"""
WITH observations AS (
    SELECT user_id, arm, CAST(conversion_yn AS INT) AS outcome,
        if(arm = 'B', 1, -1) / count(*) OVER (PARTITION BY arm) AS leverage,
        outcome - avg(outcome) OVER (PARTITION BY arm) AS residual
    FROM {IMPRESSIONS} WHERE campaign_date >= {RANGE_START} AND conversion_yn IS NOT NULL AND user_id <> 'U000000'
)
SELECT count(*) AS players, sum(effect) AS ate, sqrt(sum(score * score)) AS std_error,
    ate - 1.959964 * std_error AS ci_low, ate + 1.959964 * std_error AS ci_high
FROM (SELECT sum(leverage * outcome) AS effect, sum(leverage * residual) AS score FROM observations GROUP BY user_id)
HAVING (SELECT count(DISTINCT arm) FROM observations) = 2
"""

AB_SEQUENTIAL_TEST = f"""
WITH counted AS (
    SELECT campaign_date, 'CTR' AS metric, arm, true AS trial, click_yn AS success FROM {IMPRESSIONS}
    UNION ALL SELECT campaign_date, 'CVR', arm, click_yn, conversion_yn FROM {IMPRESSIONS}
), looks AS (
    SELECT days.campaign_date, metric,
        {count_if("arm = 'A' AND trial")} AS trials_a, {count_if("arm = 'A' AND success")} AS successes_a,
        {count_if("arm = 'B' AND trial")} AS trials_b, {count_if("arm = 'B' AND success")} AS successes_b
    FROM (SELECT DISTINCT campaign_date FROM counted) days JOIN counted ON counted.campaign_date <= days.campaign_date
    GROUP BY 1, 2
), ratios AS (
    SELECT *, successes_a / trials_a AS a, successes_b / trials_b AS b, if(metric = 'CTR', 0.02, 0.015) ^ 2 AS t,
        a * (1 - a) / trials_a + b * (1 - b) / trials_b AS v,
        CASE WHEN least(successes_a, trials_a - successes_a, successes_b, trials_b - successes_b) >= 5
            THEN ln(v / (v + t)) / 2 + (b - a) ^ 2 * t / (2 * v * (v + t)) END AS log_ratio
    FROM looks
)
SELECT * EXCLUDE (a, b, t, v, p), round(p, 4) AS p_value, p < 0.05 AS significant FROM (
    SELECT *, exp(-greatest(0, max(log_ratio) OVER (PARTITION BY metric ORDER BY campaign_date))) AS p FROM ratios
)
"""

_REGRESSION_TERMS = ["intercept", "treatment", "active_days", "playtime", "spend"]

# One step of Gauss-Jordan elimination on the normal equations. Collinear terms (near-zero pivot) are skipped.
_ELIMINATION_STEP = """step{k} AS MATERIALIZED (
    SELECT m.i, m.j, m.n, p.value > 1e-10 * m.n AS keeps{k}, if(m.i = {k}, keeps{k}, m.kept) AS kept,
        CASE WHEN NOT keeps{k} THEN m.value WHEN m.i = {k} THEN m.value / p.value
            ELSE m.value - left_of.value * above.value / p.value END AS value
    FROM step{before} m JOIN step{before} p ON p.i = {k} AND p.j = {k}
    JOIN step{before} left_of ON left_of.i = m.i AND left_of.j = {k}
    JOIN step{before} above ON above.i = {k} AND above.j = m.j
)"""

AB_ADJUSTED_EFFECT = f"""
WITH design AS (
    SELECT [1, (arm = 'B')::INT]::DOUBLE[] || [ln(1 + greatest(x, 0)) FOR x IN [days, playtime, spend]::DOUBLE[]] AS x,
        conversion_yn::INT AS y
    FROM {IMPRESSIONS} LEFT JOIN (
        SELECT user_id, count(DISTINCT event_date) AS days, sum(playtime_minutes)::DOUBLE AS playtime
        FROM game_events WHERE event_date < {RANGE_START} GROUP BY 1
    ) USING (user_id) LEFT JOIN (
        SELECT user_id, sum({AMOUNT})::DOUBLE AS spend FROM purchases WHERE purchase_date < {RANGE_START} GROUP BY 1
    ) USING (user_id)
    WHERE campaign_date >= {RANGE_START} AND conversion_yn IS NOT NULL QUALIFY count(DISTINCT arm) OVER () = 2
), step0 AS MATERIALIZED (
    SELECT i, j, count(*) AS n, false AS kept,
        CASE WHEN j <= 5 THEN fsum(x[i] * x[j]) WHEN j = 11 THEN fsum(x[i] * y) ELSE (j = i + 5)::INT END AS value
    FROM design, range(1, 6) AS terms(i), range(1, 12) AS places(j) GROUP BY i, j
), {", ".join(_ELIMINATION_STEP.format(k=k + 1, before=k) for k in range(len(_REGRESSION_TERMS)))},
solution AS (SELECT list(if(kept, value, 0) ORDER BY i) AS b, count_if(kept) AS terms FROM step5 WHERE j = 11),
noise AS (
    SELECT round(fsum((y - list_dot_product(x, b)) ^ 2), 12) / nullif(count(*) - any_value(terms), 0) AS variance
    FROM design, solution
)
SELECT {_REGRESSION_TERMS}[i] AS term, fit.n AS row_count, fit.value AS coefficient, sqrt(variance * inverse.value) AS std_error,
    coefficient / nullif(std_error, 0) AS t_statistic
FROM step5 fit JOIN step5 inverse USING (i), noise WHERE fit.kept AND fit.j = 11 AND inverse.j = i + 5
"""
