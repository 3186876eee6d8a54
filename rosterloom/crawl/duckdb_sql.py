"""DuckDB reference queries used to test the crawl jobs that do not parse HTML."""

REQUESTS = """(
    SELECT DISTINCT 'listing' AS kind, * EXCLUDE (page_no, html) FROM listing_fetches
    UNION ALL BY NAME
    SELECT DISTINCT 'profile' AS kind, * EXCLUDE (redirect_to, html) FROM profile_fetches
)"""

IS_FAILURE = "(status IS NULL OR status = 429 OR status >= 500)"

PROFILE_LOOKUP = """
WITH wanted AS (SELECT slug, 'https://ringside.example/athlete/' || slug AS url FROM stored_roster),
counted AS (SELECT url, count(DISTINCT fetch_id) AS n FROM profile_fetches GROUP BY url),
latest AS (
    SELECT * FROM profile_fetches WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT slug, url,
       CASE WHEN n IS NULL THEN 'unfetched' WHEN html IS NULL THEN 'failed' ELSE 'found' END
           AS outcome,
       coalesce(n, 0) AS fetches, fetch_id, status, fetched_at, sha256(html) AS html_sha256
FROM wanted LEFT JOIN counted USING (url) LEFT JOIN latest USING (url)
"""

REFETCH_WORKLIST = f"""
WITH backwards AS (
    SELECT *, {IS_FAILURE} AS failed, row_number() OVER newest_first AS back,
           bool_and({IS_FAILURE}) OVER newest_first AS at_end
    FROM {REQUESTS}
    WINDOW newest_first AS (PARTITION BY kind, url ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT kind, url, count(*) FILTER (at_end) AS failures,
       min(fetched_at) FILTER (at_end) AS failing_since,
       max(status) FILTER (back = 1) AS last_status, max(error) FILTER (back = 1) AS last_error,
       max(fetched_at) FILTER (NOT failed) AS last_answer_at,
       max(attempt) FILTER (back = 1) >= 4 AS exhausted
FROM backwards GROUP BY kind, url HAVING failures > 0
"""

CRAWL_CONCURRENCY = f"""
WITH requests AS (
    SELECT kind, listing_id, run_date, epoch_us(fetched_at) AS opened,
           greatest(coalesce(elapsed_ms, 0), 0)::BIGINT AS ms
    FROM {REQUESTS}
),
changes AS (
    SELECT kind, listing_id, run_date, unnest([opened, opened + ms * 1000]) AS instant,
           unnest([1, -1]) AS change, unnest([ms, 0]) AS busy
    FROM requests
),
timeline AS (
    SELECT *, sum(change) OVER by_time AS open, lead(instant) OVER by_time - instant AS lasts
    FROM changes WINDOW by_time AS (PARTITION BY kind, listing_id, run_date ORDER BY instant)
)
SELECT kind, listing_id, run_date, count(*) // 2 AS requests, sum(busy)::BIGINT AS busy_ms,
       (coalesce(sum(lasts) FILTER (open > 0), 0) // 1000)::BIGINT AS wall_ms,
       busy_ms / nullif(wall_ms, 0) AS speedup, max(open)::BIGINT AS peak_open,
       peak_open > CASE kind WHEN 'listing' THEN 10 ELSE 100 END AS over_cap
FROM timeline GROUP BY kind, listing_id, run_date
"""

PAGE_STORE_COMPACT = """
WITH pages AS (
    SELECT DISTINCT url, fetched_at, fetch_id, html FROM profile_fetches
    WHERE status = 200 AND html IS NOT NULL
),
flagged AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
        AS differs
    FROM pages
),
numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)::INT
        AS version
    FROM flagged
)
SELECT url, version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS fetches, sha256(any_value(html)) AS html_sha256,
       version = max(version) OVER (PARTITION BY url) AS is_current
FROM numbered GROUP BY url, version
"""

REDIRECT_RESOLVE = """
WITH RECURSIVE answers AS (
    SELECT url, status, redirect_to FROM profile_fetches WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
walks(origin, url, hops) AS (
    SELECT url, url, 0 FROM answers
    UNION ALL
    SELECT origin, redirect_to, hops + 1 FROM walks JOIN answers USING (url)
    WHERE redirect_to IS NOT NULL AND hops < 10
)
SELECT origin AS url,
       CASE WHEN status IS NULL THEN 'unfetched' WHEN redirect_to IS NULL THEN 'resolved'
            ELSE 'too_many' END AS outcome,
       hops, CASE WHEN outcome != 'too_many' THEN walks.url END AS final_url,
       CASE WHEN outcome = 'resolved' THEN status END AS final_status
FROM walks LEFT JOIN answers USING (url)
QUALIFY hops = max(hops) OVER (PARTITION BY origin)
"""
