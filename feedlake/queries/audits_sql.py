"""DuckDB reference SQL for the audit queries."""

from feedlake.queries.shared_sql import (
    FIRST_SEEN_ENTRIES,
    KEYED_ENTRIES,
    floored_seconds,
    local_date,
    with_pub_date,
)

_RUN_START_SQL = "to_timestamp(floor(epoch(fetched_at) / 1800) * 1800)"

FEED_HEALTH = f"""
WITH attempts AS (
    SELECT *, coalesce(status < 400, false) AS ok, min(fetched_at) OVER poll AS started_at,
           bool_or(coalesce(status < 400, false)) OVER poll AS poll_ok
    FROM feed_responses WINDOW poll AS (PARTITION BY source, poll_id)
)
SELECT source, {local_date("started_at")} AS poll_date, count(DISTINCT poll_id) AS polls,
       count(DISTINCT poll_id) FILTER (NOT poll_ok) AS failed_polls,
       count(DISTINCT poll_id) FILTER (poll_ok AND NOT ok) AS recovered_polls,
       count(*) AS attempts, avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms,
       coalesce(sum(octet_length(body)) FILTER (ok), 0)::BIGINT AS body_bytes
FROM attempts GROUP BY ALL
"""

MISSED_RUNS = """
WITH runs AS (
    SELECT source, time_bucket(INTERVAL 30 MINUTE, timezone('Asia/Kolkata', fetched_at)) AS run,
           bool_or(coalesce(status < 400, false)) AS answered
    FROM feed_responses WHERE fetched_at < TIMESTAMPTZ '2024-02-14 12:00:00+00' GROUP BY ALL
),
expected AS (
    SELECT source, DATE '2024-02-07' + unnest(range(8))::INTEGER AS poll_date FROM feed_registry
)
SELECT e.source, poll_date,
       count(*) FILTER (hour(run) BETWEEN 10 AND 22 AND answered) AS answered_runs,
       count(*) FILTER (hour(run) BETWEEN 10 AND 22 AND NOT answered) AS failed_runs,
       count(*) FILTER (hour(run) NOT BETWEEN 10 AND 22) AS unscheduled_runs,
       if(poll_date = DATE '2024-02-14', 15, 26) - answered_runs - failed_runs AS missed_runs
FROM expected e LEFT JOIN runs r ON r.source = e.source AND run::DATE = poll_date
GROUP BY e.source, poll_date
"""

SCHEDULED_LOAD_COUNTS = f"""
WITH offered AS (
    SELECT {_RUN_START_SQL} AS run_start, source, count(DISTINCT poll_id) AS polls,
           count(DISTINCT (poll_id, unique_id)) AS extracted
    FROM {KEYED_ENTRIES} GROUP BY ALL
),
kept AS (
    SELECT {_RUN_START_SQL} AS run_start, source, count(*) AS n FROM {FIRST_SEEN_ENTRIES} GROUP BY ALL
)
SELECT offered.*, coalesce(n, 0) AS appended, extracted - appended AS skipped
FROM offered LEFT JOIN kept USING (run_start, source)
"""

SOURCE_FRESHNESS = f"""
WITH loads AS (
    SELECT source, load_date_time,
           lag(load_date_time) OVER (PARTITION BY source ORDER BY load_date_time) AS load_before
    FROM (SELECT DISTINCT source, load_date_time FROM news_data)
),
sources AS (
    SELECT source, max(load_date_time) AS last_load,
           max({floored_seconds("load_before", "load_date_time")}) AS longest_gap_s
    FROM loads GROUP BY source
)
SELECT source, url IS NOT NULL AS registered, last_load, longest_gap_s,
       CASE WHEN last_load IS NULL THEN 'never'
            WHEN last_load < TIMESTAMPTZ '2024-01-29 18:00:00+00' THEN 'stale'
            ELSE 'fresh' END AS state
FROM feed_registry FULL JOIN sources USING (source)
"""

BRONZE_QUALITY = f"""
SELECT source, count(*) AS cnt, count(*) - count(DISTINCT unique_id) AS repeated_keys,
       count(*) FILTER (coalesce(title, '') IN ('', 'nan')) AS no_title,
       count(*) FILTER (coalesce(link, '') IN ('', 'nan')) AS no_link,
       count(*) FILTER (coalesce(tags, '') IN ('', 'nan')) AS no_tags,
       count(*) FILTER (coalesce(published, '') IN ('', 'nan')) AS no_date,
       count(*) FILTER (coalesce(summary, '') IN ('', 'nan') OR contains(summary, 'href'))
           AS title_fallback,
       count(*) FILTER (published NOT IN ('', 'nan') AND pub_date IS NULL) AS bad_date,
       count(*) FILTER (pub_date > load_date_time) AS future_date
FROM {with_pub_date("bronze_rows")} GROUP BY source
"""

LAYER_RECONCILIATION = f"""
WITH sightings AS (
    SELECT unique_id, source, 'feed' AS layer FROM {KEYED_ENTRIES}
    UNION ALL SELECT unique_id, source, 'bronze' FROM bronze_rows
    UNION ALL SELECT unique_id, source, 'serving' FROM news_data WHERE unique_id IS NOT NULL
),
flagged AS (
    SELECT min(source) AS source, bool_or(layer = 'feed') AS in_feed,
           bool_or(layer = 'bronze') AS in_bronze, bool_or(layer = 'serving') AS in_serving
    FROM sightings GROUP BY unique_id
)
SELECT *, count(*) AS articles FROM flagged GROUP BY ALL
"""

REUSED_TITLES = f"""
WITH spans AS (
    SELECT kept.unique_id, kept.source, kept.title, kept.link AS kept_link,
           count(DISTINCT nullif(seen.link, '')) AS links,
           count(DISTINCT nullif(seen.link, '')) FILTER (seen.link IS DISTINCT FROM kept.link)
               AS dropped_links,
           min(seen.fetched_at) AS first_seen, max(seen.fetched_at) AS last_seen
    FROM {FIRST_SEEN_ENTRIES} AS kept JOIN {KEYED_ENTRIES} AS seen USING (unique_id) GROUP BY ALL
)
SELECT * FROM spans WHERE links >= 2
"""

HEADLINE_EDITS = """
WITH sightings AS (
    SELECT * FROM feed_entries WHERE id NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY source, id, poll_id ORDER BY feed_pos) = 1
),
edits AS (
    SELECT source, id, poll_id, fetched_at, lag(title) OVER item AS old_title, title
    FROM sightings WINDOW item AS (PARTITION BY source, id ORDER BY fetched_at, poll_id)
    QUALIFY row_number() OVER item > 1 AND old_title IS DISTINCT FROM title
)
SELECT source, id,
       row_number() OVER (PARTITION BY source, id ORDER BY fetched_at, poll_id)::INTEGER AS edit_no,
       poll_id, fetched_at AS changed_at, old_title, title AS new_title
FROM edits
"""

ARTICLE_DWELL = f"""
WITH gaps AS (
    SELECT *, epoch_us(fetched_at)
              - lag(epoch_us(fetched_at)) OVER (PARTITION BY unique_id ORDER BY fetched_at) AS gap
    FROM {KEYED_ENTRIES}
),
stays AS (
    SELECT *, count(*) FILTER (gap > 43200000000)
              OVER (PARTITION BY unique_id ORDER BY fetched_at) AS stay
    FROM gaps
)
SELECT unique_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT poll_id) AS polls, min(feed_pos) AS best_pos
FROM stays GROUP BY unique_id, stay
"""
