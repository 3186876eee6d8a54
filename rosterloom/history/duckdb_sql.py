"""DuckDB reference queries used by the tests to verify the history jobs."""

from rosterloom.functions.duckdb_sql import (
    RECORD_PARTS,
    clean_text,
    is_present,
    strip,
    to_number,
)

_SLUGGED_CARDS = f"""
WITH cleaned AS (
    SELECT DISTINCT run_date, listing_id, page_no, card_pos, coalesce(img, '') AS img,
           coalesce({clean_text("nick_name")}, '') AS nick_name,
           coalesce({clean_text("name")}, '') AS name,
           coalesce({clean_text("weight_class")}, '') AS weight_class,
           coalesce(record, '') AS record
    FROM card_archive
),
plain AS (SELECT *, replace(lower(name), ' ', '-') AS plain_slug FROM cleaned)
SELECT *, CASE WHEN (plain_slug, nick_name) IN (SELECT (slug, nick_name) FROM slug_rules)
               THEN plain_slug || '-' || lower(nick_name) ELSE plain_slug END AS slug
FROM plain
"""

_LATEST_CARD_WINDOW = (
    "PARTITION BY run_date, slug ORDER BY listing_id DESC, page_no DESC, card_pos DESC"
)

ROSTER_BACKFILL = f"""
SELECT run_date, slug,
       row_number() OVER (PARTITION BY run_date ORDER BY listing_id, page_no, card_pos) - 1
           AS row_no,
       img, nick_name, name, weight_class, record
FROM (SELECT * FROM ({_SLUGGED_CARDS}) QUALIFY row_number() OVER ({_LATEST_CARD_WINDOW}) = 1)
"""

_RUNS = """
SELECT run_date, row_number() OVER by_date AS run_no, lag(run_date) OVER by_date AS previous_run,
       lead(run_date) OVER by_date AS next_run
FROM (SELECT DISTINCT run_date FROM card_archive) WINDOW by_date AS (ORDER BY run_date)
"""

ROSTER_CHANGES = f"""
WITH snapshots AS (SELECT * FROM ({ROSTER_BACKFILL}) JOIN ({_RUNS}) USING (run_date)),
later AS (SELECT * FROM snapshots WHERE previous_run IS NOT NULL),
earlier AS (SELECT * FROM snapshots WHERE next_run IS NOT NULL),
compared AS (
    SELECT coalesce(b.run_date, a.next_run) AS run_date, coalesce(b.slug, a.slug) AS slug,
           coalesce(b.previous_run, a.run_date) AS previous_run,
           CASE WHEN a.slug IS NULL THEN 'added' WHEN b.slug IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           list_concat(if(a.img != b.img, ['img'], []), if(a.name != b.name, ['name'], []),
                       if(a.nick_name != b.nick_name, ['nick_name'], []),
                       if(a.record != b.record, ['record'], []),
                       if(a.weight_class != b.weight_class, ['weight_class'], [])) AS changed_fields
    FROM earlier a FULL JOIN later b ON a.slug = b.slug AND a.next_run = b.run_date
)
SELECT * FROM compared WHERE change != 'changed' OR len(changed_fields) > 0
"""

ROSTER_HISTORY = f"""
WITH islands AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY slug, img, nick_name, name, weight_class, record ORDER BY run_no) AS island
    FROM ({ROSTER_BACKFILL}) JOIN ({_RUNS}) USING (run_date)
)
SELECT slug, min(run_date) AS valid_from, last(next_run ORDER BY run_no) AS valid_to,
       row_number() OVER (PARTITION BY slug ORDER BY min(run_date))::INT AS version,
       img, nick_name, name, weight_class, record
FROM islands GROUP BY slug, img, nick_name, name, weight_class, record, island
"""

RECORD_PROGRESS = f"""
WITH records AS (
    SELECT * FROM (SELECT slug, run_date, {RECORD_PARTS} FROM ({ROSTER_BACKFILL}))
    WHERE slug != '' AND wins IS NOT NULL
)
SELECT b.slug, b.run_date, a.run_date AS previous_run,
       a.wins AS wins_before, a.losses AS losses_before, a.draws AS draws_before,
       b.wins - a.wins AS wins_added, b.losses - a.losses AS losses_added,
       b.draws - a.draws AS draws_added,
       if(wins_added < 0 OR losses_added < 0 OR draws_added < 0, 'correction', 'bouts') AS kind
FROM records b ASOF JOIN records a ON a.slug = b.slug AND b.run_date > a.run_date
WHERE wins_added != 0 OR losses_added != 0 OR draws_added != 0
"""

WIN_STREAKS = f"""
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY run_date DESC) AS back
    FROM ({RECORD_PROGRESS})
),
winning AS (
    SELECT *, back - row_number() OVER (PARTITION BY slug ORDER BY back) AS island
    FROM steps WHERE wins_added > 0 AND losses_added = 0 AND draws_added = 0
),
streaks AS (
    SELECT slug, island, sum(wins_added)::BIGINT AS wins, min(run_date) AS since,
           max(run_date) AS until
    FROM winning GROUP BY slug, island
)
SELECT slug, max(wins) AS longest_streak, first(since ORDER BY wins DESC, since) AS streak_from,
       first(until ORDER BY wins DESC, since) AS streak_to,
       coalesce(max(wins) FILTER (island = 0), 0) AS current_streak
FROM streaks GROUP BY slug
"""

DIVISION_MOVES = f"""
WITH classed AS (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY run_date)
              - row_number() OVER (PARTITION BY slug, weight_class ORDER BY run_date) AS island
    FROM ({ROSTER_BACKFILL}) WHERE slug != '' AND {is_present("weight_class")}
),
stays AS (
    SELECT slug, weight_class, min(run_date) AS since
    FROM classed GROUP BY slug, weight_class, island
)
SELECT a.weight_class AS from_class, b.weight_class AS to_class, count(*) AS moves,
       count(DISTINCT b.slug) AS athletes, avg(b.since - a.since) AS mean_stay_days
FROM stays b ASOF JOIN stays a ON a.slug = b.slug AND b.since > a.since
GROUP BY from_class, to_class
"""

NAMESAKE_LOSSES = f"""
SELECT slug, nick_name, count(*) AS cards_lost, count(DISTINCT run_date) AS runs_lost,
       min(run_date) AS first_run, max(run_date) AS last_run,
       slug || '-' || lower(nick_name) AS proposed_slug, arg_max(kept, run_date) AS kept_nick_name
FROM (SELECT *, first_value(nick_name) OVER ({_LATEST_CARD_WINDOW}) AS kept FROM ({_SLUGGED_CARDS}))
WHERE slug != '' AND nick_name != '' AND nick_name != kept
GROUP BY slug, nick_name
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE named AS (SELECT * FROM ({ROSTER_BACKFILL}) WHERE slug != ''),
shown AS (
    SELECT DISTINCT slug, img FROM named
    WHERE img != ''
      AND img NOT IN (SELECT img FROM named GROUP BY img, run_date HAVING count(*) > 1)
),
links AS (SELECT DISTINCT a.slug AS one, b.slug AS other FROM shown a JOIN shown b USING (img)),
reached(slug, member) AS (
    SELECT slug, slug FROM named
    UNION
    SELECT slug, other FROM reached JOIN links ON member = one
)
SELECT reached.slug, min(member) AS identity, count(DISTINCT member) AS cluster_size,
       first(member ORDER BY run_date DESC, member) AS current_slug
FROM reached JOIN named ON member = named.slug GROUP BY reached.slug
"""

PAIR_POSITIONS = f"""
SELECT slug, seen_at, section_no, block_pos, pair_pos::INT AS pair_pos, is_void,
       {strip("label_texts[pair_pos + 1]")} AS label,
       {strip("value_texts[pair_pos + 1]")} AS raw_value
FROM (
    SELECT *, unnest(range(greatest(len(label_texts), len(value_texts)))) AS pair_pos
    FROM (
        SELECT *, min(len(label_texts)) OVER (PARTITION BY slug, seen_at, section_no) = 0 AS is_void
        FROM (SELECT DISTINCT * FROM block_archive)
    )
)
"""

_VALIDATED_PAIRS = f"""
WITH converted AS (
    SELECT *, section_no = 2 AND contains(raw_value, '%') AS is_percent,
           CASE WHEN is_percent THEN split_part(raw_value, '%', 1)
                WHEN section_no = 3 THEN split_part(raw_value, ' ', 1) ELSE raw_value END AS text,
           {to_number("text")} / if(is_percent, 100, 1) AS number_value,
           CASE WHEN is_void THEN 'void_section' WHEN label IS NULL THEN 'no_label'
                WHEN raw_value IS NULL THEN 'no_value' WHEN label = '' THEN 'empty_label'
                WHEN is_percent AND number_value IS NULL THEN 'bad_percent' END AS fault
    FROM ({PAIR_POSITIONS})
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
    PARTITION BY slug, seen_at, label, fault
    ORDER BY section_no DESC, block_pos DESC, pair_pos DESC) > 1 THEN 'overwritten' END) AS reason
FROM converted
"""

VISIT_ATTRIBUTES = f"""
SELECT slug, seen_at, label, section_no, number_value,
       CASE WHEN number_value IS NULL THEN text END AS text_value
FROM ({_VALIDATED_PAIRS}) WHERE reason IS NULL
"""

PAIR_QUARANTINE = f"""
SELECT slug, seen_at, section_no, block_pos, pair_pos, label, raw_value, reason
FROM ({_VALIDATED_PAIRS}) WHERE reason IS NOT NULL
"""

STATS_AS_OF = f"""
WITH dated AS (
    SELECT run_date, slug,
           (SELECT max(seen_at) FROM block_archive b WHERE b.slug = r.slug AND seen_at < run_date)
               AS seen_at
    FROM ({ROSTER_BACKFILL}) r
)
SELECT run_date, slug, seen_at, max(number_value) FILTER (label = 'Age') AS age,
       max(number_value) FILTER (label = 'Sig. Str. Landed') AS landed_pm,
       max(number_value) FILTER (label = 'Sig. Str. Absorbed') AS absorbed_pm,
       max(number_value) FILTER (label = 'Sig. Str. Defense') AS strike_defense
FROM dated LEFT JOIN ({VISIT_ATTRIBUTES}) USING (slug, seen_at) GROUP BY run_date, slug, seen_at
"""
