"""DuckDB reference queries that define the expected output of the quality jobs in tests."""

from rosterloom.functions.duckdb_sql import (
    RECORD_PARTS,
    infer_column_type,
    is_present,
    number_for_label,
    null_if_missing,
    to_number,
)
from rosterloom.history.duckdb_sql import VISIT_ATTRIBUTES

STAGE_VALIDATION = f"""
WITH roster AS (SELECT slug, name, {RECORD_PARTS} FROM stored_roster),
broken(slug, rule) AS (
    SELECT slug, 'empty_slug' FROM roster WHERE slug = ''
    UNION SELECT slug, 'empty_slug' FROM stored_stats WHERE slug = ''
    UNION SELECT slug, 'no_stats_row' FROM roster ANTI JOIN stored_stats USING (slug)
    UNION SELECT slug, 'no_roster_row' FROM stored_stats ANTI JOIN roster USING (slug)
    UNION SELECT slug, 'empty_stats' FROM stored_stats GROUP BY slug
          HAVING count(label) FILTER ({is_present("val")}) = 0
    UNION SELECT slug, 'unreadable_record' FROM roster WHERE wins IS NULL
    UNION SELECT slug, 'landed_over_attempted' FROM stored_stats GROUP BY slug
          HAVING {number_for_label("Sig. Strikes Landed")} > {number_for_label("Sig. Strikes Attempted")}
    UNION SELECT slug, 'methods_over_wins' FROM stored_stats JOIN roster USING (slug)
          GROUP BY slug, wins
          HAVING {number_for_label("KO/TKO")} + {number_for_label("SUB")} + {number_for_label("DEC")} > wins
)
SELECT slug, rule, name FROM broken LEFT JOIN roster USING (slug)
"""

COLUMN_PROFILE = f"""
WITH athletes AS (SELECT * FROM stored_roster SEMI JOIN stored_stats USING (slug)),
cells(origin, source_name, val) AS (
    SELECT 'roster', unnest(['slug', 'img', 'nick_name', 'name', 'weight_class', 'record']),
           unnest([slug, img, nick_name, name, weight_class, record])
    FROM (SELECT * FROM athletes UNION ALL BY NAME SELECT NULL AS slug)
    UNION ALL
    SELECT 'stats', label, val FROM stored_stats SEMI JOIN athletes USING (slug)
    WHERE label IS NOT NULL
)
SELECT origin, source_name,
       {infer_column_type("number", "if(number IS NULL, text, NULL)")} AS column_type,
       count(text) AS present, (SELECT count(*) FROM athletes) - count(text) AS missing,
       count(DISTINCT text) AS distinct_values, count(number) AS numbers,
       min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, {null_if_missing("val")} AS text, {to_number("val")} AS number FROM cells)
GROUP BY origin, source_name
"""

TYPE_BLOCKERS = f"""
WITH cells AS (
    SELECT *, {to_number("val")} AS number,
           avg((number IS NOT NULL)::INT) OVER (PARTITION BY label) AS number_share
    FROM stored_stats WHERE label IS NOT NULL AND {is_present("val")}
)
SELECT label, val, count(*) AS slugs, min(slug) AS first_slug, number_share
FROM cells WHERE number IS NULL AND number_share > 0.5 GROUP BY label, val, number_share
"""

LABEL_DRIFT = f"""
WITH daily AS (
    SELECT seen_at::DATE AS run_day, dense_rank() OVER (ORDER BY run_day) AS day_no, label,
           count(*) AS visits, {infer_column_type("number_value", null_if_missing("text_value"))} AS value_type
    FROM ({VISIT_ATTRIBUTES}) GROUP BY run_day, label
),
wanted AS (
    SELECT DISTINCT days.run_day, days.day_no, label
    FROM (SELECT DISTINCT run_day, day_no FROM daily) days
    JOIN daily ON days.day_no - daily.day_no IN (0, 1)
)
SELECT wanted.run_day, wanted.label, coalesce(b.visits, 0) AS visits, b.value_type,
       a.value_type AS previous_type,
       CASE WHEN a.value_type IS NULL THEN 'added' WHEN b.value_type IS NULL THEN 'removed'
            WHEN a.value_type != b.value_type THEN 'retyped' ELSE 'same' END AS change
FROM wanted
LEFT JOIN daily a ON a.label = wanted.label AND a.day_no = wanted.day_no - 1
LEFT JOIN daily b ON b.label = wanted.label AND b.day_no = wanted.day_no
"""
