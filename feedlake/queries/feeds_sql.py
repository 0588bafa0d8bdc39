"""DuckDB reference SQL for the feed queries, except those that parse XML or Python literals."""

from feedlake.queries.shared_sql import local_date, with_pub_date

FETCH_OUTCOMES = """
WITH attempts AS (
    SELECT source, poll_id, status, body,
           row_number() OVER (PARTITION BY source, poll_id ORDER BY fetched_at, response_id) AS n
    FROM feed_responses
),
fetches AS (
    SELECT source, poll_id, least(min(n) FILTER (status < 400), 3) AS n FROM attempts GROUP BY ALL
)
SELECT source, poll_id, url, n::INTEGER AS attempts, [0, 1, 3][n] AS waited_s,
       coalesce(status < 400, false) AS ok, status, if(ok, sha256(body), NULL) AS body_sha256
FROM fetches JOIN feed_registry USING (source) LEFT JOIN attempts USING (source, poll_id, n)
"""

PUBLICATION_TIMES = f"""
SELECT *, {local_date("pub_date")} AS pubdate
FROM {with_pub_date("(SELECT DISTINCT poll_id, feed_pos, published FROM feed_entries)")}
"""

TAG_TERMS = """
SELECT DISTINCT poll_id, feed_pos, if(tags IS NULL, 'No Tag', NULL) AS tag_default,
       terms[1] AS term1, terms[2] AS term2, coalesce(len(terms), 0)::INTEGER AS term_count
FROM (SELECT *, [tag.term FOR tag IN tags IF tag.term IS NOT NULL] AS terms FROM feed_entries)
"""
