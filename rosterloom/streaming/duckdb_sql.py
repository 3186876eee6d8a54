"""DuckDB reference queries for testing the final output of streams that do not parse HTML."""

from rosterloom.crawl.duckdb_sql import IS_FAILURE, REQUESTS
from rosterloom.functions.duckdb_sql import infer_column_type, null_if_missing
from rosterloom.history.duckdb_sql import VISIT_ATTRIBUTES

STREAM_FETCH_INGEST = """
WITH judged AS (
    SELECT *, CASE WHEN status IS NULL THEN 'transport_error'
                   WHEN status BETWEEN 300 AND 399 THEN 'redirect'
                   WHEN status != 200 THEN 'http_error'
                   WHEN html IS NULL OR html = '' THEN 'empty_body' END AS reason
    FROM profile_fetches
)
SELECT DISTINCT fetch_id, url, run_date, if(reason IS NULL, 'pages', 'quarantine') AS destination,
       reason, sha256(html) AS html_sha256
FROM judged
"""

STREAM_FETCH_HEALTH = f"""
SELECT kind, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries, count(*) - count(status) AS transport_errors,
       count(*) FILTER (status >= 400) AS http_errors, avg(elapsed_ms) AS mean_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM {REQUESTS} GROUP BY kind, window_start
"""

STREAM_OUTAGES = f"""
WITH flagged AS (
    SELECT *, fetched_at - INTERVAL 10 MINUTE
              >= lag(fetched_at) OVER (PARTITION BY listing_id ORDER BY fetched_at) AS opens
    FROM {REQUESTS} WHERE kind = 'profile' AND {IS_FAILURE}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listing_id ORDER BY fetched_at) AS burst
    FROM flagged
)
SELECT listing_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(DISTINCT url) AS urls, count(*) FILTER (status = 429) AS throttled
FROM numbered GROUP BY listing_id, burst HAVING failures >= 5
"""

STREAM_TYPE_INFERENCE = f"""
SELECT label, count(*) AS slugs, count(number_value) AS numbers,
       count({null_if_missing("text_value")}) AS words,
       {infer_column_type("number_value", null_if_missing("text_value"))} AS column_type
FROM ({VISIT_ATTRIBUTES})
SEMI JOIN (SELECT slug, max(seen_at) AS seen_at FROM block_archive GROUP BY slug)
    USING (slug, seen_at)
GROUP BY label
"""
