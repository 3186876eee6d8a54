"""DuckDB reference queries used to test the exact (non-approximate) analytics jobs."""

from rosterloom.functions.duckdb_sql import (
    RECORD_PARTS,
    is_present,
    number_for_label,
    null_if_missing,
    to_number,
)

DIVISION_LEADERBOARD = f"""
SELECT weight_class,
       row_number() OVER (PARTITION BY weight_class ORDER BY wins DESC, losses, slug)::INT AS place,
       slug, name, wins, losses, draws, wins / (wins + losses + draws) AS win_rate
FROM (SELECT *, {RECORD_PARTS} FROM stored_roster)
WHERE slug != '' AND {is_present("weight_class")} AND wins + losses + draws > 0
QUALIFY place <= 10
"""

DIVISION_SUMMARY = f"""
WITH athletes AS (
    SELECT slug, coalesce({null_if_missing("weight_class")}, '-') AS division, {RECORD_PARTS}
    FROM stored_roster
),
numbers AS (
    SELECT slug, {number_for_label("KO/TKO")} AS ko, {number_for_label("SUB")} AS sub,
           {number_for_label("DEC")} AS decided, {number_for_label("Sig. Str. Landed")} AS per_minute,
           {number_for_label("Sig. Strikes Landed")} AS landed,
           {number_for_label("Sig. Strikes Attempted")} AS attempted
    FROM stored_stats GROUP BY slug
)
SELECT if(division IS NULL, 'all', 'class') AS level, coalesce(division, '*') AS weight_class,
       count(*) AS athletes, coalesce(sum(wins), 0)::BIGINT AS wins,
       coalesce(sum(losses), 0)::BIGINT AS losses, coalesce(sum(draws), 0)::BIGINT AS draws,
       coalesce(sum(ko), 0) AS knockouts, coalesce(sum(sub), 0) AS submissions,
       coalesce(sum(decided), 0) AS decisions, avg(per_minute) AS mean_landed_pm,
       sum(landed) FILTER (attempted IS NOT NULL)
           / nullif(sum(attempted) FILTER (landed IS NOT NULL), 0) AS accuracy
FROM athletes LEFT JOIN numbers USING (slug) GROUP BY ROLLUP (division)
"""

NUMERIC_STATS = f"""
SELECT slug, label, weight_class, {to_number("val")} AS stat_value
FROM stored_stats JOIN stored_roster USING (slug)
WHERE label IS NOT NULL AND stat_value IS NOT NULL
"""

STAT_PERCENTILES = f"""
SELECT *, count(*) OVER peers AS peers,
       percent_rank() OVER (peers ORDER BY stat_value) AS percentile,
       avg(stat_value) OVER peers AS peer_mean
FROM ({NUMERIC_STATS}) WHERE {is_present("weight_class")}
WINDOW peers AS (PARTITION BY weight_class, label)
"""

STAT_OUTLIERS = f"""
WITH measured AS (
    SELECT *, quantile_cont(stat_value, 0.25) OVER peers AS q1,
           quantile_cont(stat_value, 0.75) OVER peers AS q3
    FROM ({NUMERIC_STATS})
    WHERE {is_present("weight_class")} AND label IN ('Age', 'Height', 'Weight', 'Reach')
    WINDOW peers AS (PARTITION BY weight_class, label)
)
SELECT *, if(stat_value < q1, 'low', 'high') AS side FROM measured
WHERE stat_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""
