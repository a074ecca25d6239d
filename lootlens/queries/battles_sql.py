"""DuckDB reference SQL for the battle, line-up and synergy queries."""

from lootlens.queries.shared_sql import count_if

_DISTINCT_SLOTS = (
    "(SELECT DISTINCT ON (battle_id, slot_position) * FROM stage_unit_log)"
)

DISTINCT_SYNERGIES = """
SELECT *, count(*) OVER (PARTITION BY pilot_id, unit_id) AS listed_rows FROM pilot_unit_synergy
QUALIFY row_number() OVER (
    PARTITION BY pilot_id, unit_id ORDER BY bonus_rate DESC NULLS LAST, synergy_grade DESC NULLS LAST
) = 1
"""

PARTY_SLOTS = """
WITH entries AS (
    SELECT *, trim(unnest(string_split(unit_ids, ',')), ' ') AS entry,
        generate_subscripts(string_split(unit_ids, ','), 1) AS slot_position
    FROM (SELECT DISTINCT ON (battle_id) * FROM party_composition_log)
)
SELECT battle_id, slot_position, CAST(entry AS BIGINT) AS unit_id, user_id, stage_id, clear_yn, event_date
FROM entries WHERE regexp_full_match(entry, '[0-9]{1,18}')
"""

PARTY_COMPOSITION = f"""
SELECT battle_id, min(user_id) AS user_id, min(stage_id) AS stage_id,
    coalesce(string_agg(unit_id, ',' ORDER BY slot_position), '') AS unit_ids, count(*) AS slot_count,
    bool_or(clear_yn) AS clear_yn, min(event_date) AS event_date
FROM {_DISTINCT_SLOTS} GROUP BY battle_id
"""

PARTY_PAIR_CLEAR_RATES = f"""
WITH members AS (SELECT DISTINCT battle_id, unit_id, clear_yn FROM ({PARTY_SLOTS}))
SELECT a.unit_id AS unit_a, b.unit_id AS unit_b, count(*) AS battles,
    {count_if("a.clear_yn")} AS wins, {count_if("NOT a.clear_yn")} AS losses,
    wins / nullif(wins + losses, 0) AS clear_rate
FROM members a JOIN members b ON a.battle_id = b.battle_id AND a.unit_id < b.unit_id GROUP BY 1, 2
"""

STAGE_DIFFICULTY = f"""
SELECT stage_id, count(*) AS battles, count(DISTINCT user_id) AS players,
    avg(CAST(clear_yn AS INT)) AS clear_rate, avg(attempt_count) AS avg_attempts,
    median(CAST(clear_time_sec AS DOUBLE)) FILTER (WHERE clear_yn AND clear_time_sec > 0) AS median_clear_sec,
    {count_if("used_item_yn")} AS item_battles,
    players - count(DISTINCT user_id) FILTER (WHERE clear_yn) AS players_without_clear
FROM (SELECT DISTINCT ON (battle_id) * FROM stage_clear_log) GROUP BY stage_id
"""

UNIT_USAGE_RATES = f"""
WITH slots AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS usage_month FROM {_DISTINCT_SLOTS}),
months AS (SELECT usage_month, count(DISTINCT battle_id) AS month_battles FROM slots GROUP BY 1)
SELECT usage_month, unit_id, unit_name, unit_grade, count(DISTINCT battle_id) AS battles,
    count(DISTINCT user_id) AS players, battles / month_battles AS pick_rate,
    avg(CAST(clear_yn AS INT)) AS clear_rate
FROM slots JOIN months USING (usage_month) LEFT JOIN unit_stats USING (unit_id)
WHERE unit_id IS NOT NULL GROUP BY 1, 2, 3, 4, month_battles
"""

SYNERGY_CLEAR_RATES = f"""
SELECT coalesce(u.unit_grade, 'unknown') AS unit_grade,
    if(listed_rows IS NULL, 'none', coalesce(s.synergy_grade, 'ungraded')) AS synergy_grade,
    count(*) AS slot_count, avg(CAST(clear_yn AS INT)) AS clear_rate, avg(bonus_rate) AS avg_bonus_rate
FROM {_DISTINCT_SLOTS} LEFT JOIN ({DISTINCT_SYNERGIES}) s USING (pilot_id, unit_id) LEFT JOIN unit_stats u USING (unit_id)
GROUP BY 1, 2
"""

PILOT_USAGE_RATES = f"""
WITH slots AS (SELECT * FROM {_DISTINCT_SLOTS} LEFT JOIN ({DISTINCT_SYNERGIES}) USING (pilot_id, unit_id))
SELECT pilot_id, printf('Pilot_%03d', pilot_id) AS pilot_name, count(*) AS slot_count,
    avg(CAST(clear_yn AS INT)) AS clear_rate, count(listed_rows) / count(*) AS synergy_rate,
    (SELECT unit_id FROM slots o WHERE o.pilot_id = s.pilot_id AND unit_id IS NOT NULL
     GROUP BY unit_id ORDER BY count(*) DESC, unit_id LIMIT 1) AS usual_unit_id
FROM slots s WHERE pilot_id IS NOT NULL GROUP BY pilot_id
"""
