"""DuckDB reference SQL for the expected output of the maintenance jobs."""

from feedlake.queries.shared_sql import KEYED_ENTRIES

LAST_WEEK_LOADS = """
SELECT load_date, source, count(*) AS cnt, count(DISTINCT load_date_time) AS loads,
       min(load_date_time) AS first_load, max(load_date_time) AS last_load
FROM news_data WHERE load_date BETWEEN DATE '2024-01-24' AND DATE '2024-01-30' GROUP BY ALL
"""

REPAIRED_ROWS = """
WITH keyed AS (
    SELECT * REPLACE (coalesce(unique_id, sha256(coalesce(title, 'nan') || source)) AS unique_id)
    FROM news_data
)
SELECT unique_id, source, title, link, pub_date, load_date_time, sentiment, score,
       count(*) OVER (PARTITION BY unique_id) AS copies
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY unique_id ORDER BY load_date_time, source, title, link, pub_date, sentiment, score
) = 1
"""

LATEST_VERSIONS = f"""
WITH versions AS (
    SELECT unique_id, source, title, link, summary, published, load_date_time AS seen,
           NULL AS poll_id, NULL AS feed_pos
    FROM bronze_rows
    UNION ALL
    SELECT unique_id, source, title, link, summary, published, fetched_at, poll_id, feed_pos
    FROM {KEYED_ENTRIES}
)
SELECT unique_id, source, title, link, summary, published,
       min(seen) OVER (PARTITION BY unique_id) AS first_seen, seen AS last_seen
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY unique_id ORDER BY seen DESC, poll_id DESC NULLS FIRST, feed_pos
) = 1
"""

DAILY_SUMMARY = """
SELECT pubdate, source, sentiment, count(*) AS cnt, avg(score) AS mean_score,
       max(load_date_time) AS last_load
FROM news_data GROUP BY ALL
"""

UNSEEN_ENTRIES = f"""
WITH batch AS (
    SELECT DISTINCT poll_id, feed_pos, source, unique_id,
           unique_id NOT IN (SELECT unique_id FROM news_data WHERE unique_id IS NOT NULL) AS unseen
    FROM {KEYED_ENTRIES}
)
SELECT source, count(*) AS entries, count(*) FILTER (unseen) AS unseen_entries,
       count(DISTINCT unique_id) FILTER (unseen) AS unseen_articles
FROM batch GROUP BY source
"""
