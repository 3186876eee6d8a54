"""DuckDB reference queries that give the expected output of the export jobs in tests."""

from rosterloom.functions.duckdb_sql import (
    RECORD_PARTS,
    is_present,
    is_safe_integer,
    null_if_missing,
    to_number,
)

ATTRIBUTES_WIDEN = f"""
WITH cells AS (
    SELECT slug, label, val, {to_number("val")} AS number,
           CASE WHEN {is_safe_integer("number")} THEN number::BIGINT END AS whole
    FROM stored_stats WHERE {is_present("val")}
)
SELECT slug,
       max(val) FILTER (label = 'Status') AS status,
       max(val) FILTER (label = 'Hometown') AS hometown,
       max(whole) FILTER (label = 'Age') AS age,
       max(whole) FILTER (label = 'KO/TKO') AS ko_tko,
       max(number) FILTER (label = 'Height') AS height,
       max(number) FILTER (label = 'Reach') AS reach,
       max(number) FILTER (label = 'Leg reach') AS leg_reach,
       max(number) FILTER (label = 'Sig. Str. Landed') AS sig_str_landed_pm,
       max(number) FILTER (label = 'Sig. Str. Absorbed') AS sig_str_absorbed_pm,
       max(number) FILTER (label = 'Sig. Str. Defense') AS sig_str_defense,
       count(*) FILTER (
           label IN ('Age', 'KO/TKO') AND whole IS NULL
           OR label IN ('Height', 'Reach', 'Leg reach', 'Sig. Str. Landed', 'Sig. Str. Absorbed',
                        'Sig. Str. Defense') AND number IS NULL
       )::INT AS rejected
FROM stored_roster LEFT JOIN cells USING (slug)
GROUP BY slug
"""

API_DOCUMENTS = f"""
SELECT slug, {null_if_missing("name")} AS name, {null_if_missing("nick_name")} AS nick_name,
       {null_if_missing("weight_class")} AS weight_class, {null_if_missing("img")} AS img, {RECORD_PARTS},
       coalesce(labels, []) AS stat_labels, coalesce(vals, []) AS stat_values
FROM stored_roster LEFT JOIN (
    SELECT slug, list(label ORDER BY label) AS labels, list(val ORDER BY label) AS vals
    FROM stored_stats WHERE label IS NOT NULL AND {is_present("val")} GROUP BY slug
) USING (slug)
WHERE slug != ''
"""

CARDS_CSV_EXPORT = """
SELECT row_number() OVER (ORDER BY run_date, listing_id, page_no, card_pos) - 1 AS row_index,
       listing_id, run_date, page_no, card_pos,
       coalesce(img, '') AS img, coalesce(nick_name, '') AS nick_name, coalesce(name, '') AS name,
       coalesce(weight_class, '') AS weight_class, coalesce(record, '') AS record
FROM (SELECT DISTINCT * FROM card_archive)
"""
