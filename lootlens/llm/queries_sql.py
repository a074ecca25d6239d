"""DuckDB equivalents of the queries that can be expressed in SQL."""

# Assumes that URLs and patterns are already normalised and that capture ids are unique.
CAPTURE_VERDICTS = """
WITH latest AS (
    SELECT page_id, list_name, pattern AS rule, arg_max(action, effective_at) AS action
    FROM captures JOIN url_lists ON effective_at <= fetched_at AND pattern <> ''
        AND ends_with('.' || split_part(url, '/', 3), '.' || split_part(pattern, '/', 1))
        AND starts_with(regexp_extract(url, '//[^/]*([^?#]*)', 1) || '/', regexp_extract(pattern, '/.*') || '/')
    GROUP BY ALL
), deciding AS (
    SELECT * FROM latest WHERE action <> 'remove' QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY (length(split_part(rule, '/', 1)), length(rule), action, list_name) DESC) = 1
)
SELECT page_id, url, epoch(fetched_at)::BIGINT AS fetch_time, action IS DISTINCT FROM 'block' AS kept,
    action, list_name, rule
FROM captures LEFT JOIN deciding USING (page_id)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), windows AS MATERIALIZED (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces
), ones AS MATERIALIZED (SELECT lang, x, count(*) AS f FROM windows GROUP BY ALL),
twos AS MATERIALIZED (SELECT lang, x, y, count(y) AS f FROM windows GROUP BY ALL HAVING f >= 10),
threes AS MATERIALIZED (SELECT lang, x, y, z, count(z) AS f FROM windows GROUP BY ALL HAVING f >= 10),
inner_pairs AS (SELECT lang, x, y, f FROM threes UNION ALL SELECT lang, y, z, f FROM threes),
cuts AS (
    SELECT p.lang, p.x || ' ' || p.y AS phrase, p.f AS a, l.f AS l, r.f AS r, 1 AS k
    FROM twos p JOIN ones l USING (lang, x) JOIN ones r ON r.lang = p.lang AND r.x = p.y
    ANTI JOIN inner_pairs i ON i.lang = p.lang AND i.x = p.x AND i.y = p.y AND 100 * i.f >= 50 * p.f
    UNION ALL SELECT p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, l.f, r.f, 1
    FROM threes p JOIN ones l USING (lang, x) JOIN twos r ON r.lang = p.lang AND r.x = p.y AND r.y = p.z
    UNION ALL SELECT p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, l.f, r.f, 2
    FROM threes p JOIN twos l USING (lang, x, y) JOIN ones r ON r.lang = p.lang AND r.x = p.z
), scored AS (
    SELECT *, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang) QUALIFY rank <= 2000
"""

_ASSIGNMENT_CTE = """assigned{0} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN codebooks{0} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""

_UPDATE_CTE = """codebooks{1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, centre) AS centre FROM codebooks{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned{0} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""

PRODUCT_CODES = f"""
WITH kept AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place, place * 8 // size AS part, floor(4096 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) AS size, unnest(embedding) AS x, unnest(range(size)) AS place FROM kept)
), codebooks0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre FROM components QUALIFY entry < 16
), {", ".join(f"{_ASSIGNMENT_CTE}, {_UPDATE_CTE}".format(iteration, iteration + 1) for iteration in range(6))}, {_ASSIGNMENT_CTE.format(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks6) AS codebooks_sha256
FROM assigned6 JOIN kept USING (vec_id) GROUP BY vec_id, label
"""
