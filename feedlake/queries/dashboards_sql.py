"""DuckDB reference SQL for the dashboards. Estimates are checked against error bounds instead."""

from feedlake.queries.shared_sql import (
    FIRST_SEEN_ENTRIES,
    VALID_SENTIMENTS,
    floored_seconds,
    local_date,
    with_keyword_labels,
    with_pub_date,
)

_ROWS_BY_TOPIC = """
(SELECT * FROM (
    SELECT *, unnest(list_distinct([lower(trim(term1, ' ')), lower(trim(term2, ' '))])) AS topic
    FROM news_data
 ) WHERE topic <> '')
"""

SENTIMENT_DISTRIBUTION = """
SELECT sentiment, count(*) AS cnt FROM news_data WHERE pubdate = DATE '2024-01-30' GROUP BY ALL
"""

HEADLINES_PER_SOURCE = """
WITH passing AS (
    SELECT 'none' AS date_filter, * FROM news_data
    UNION ALL
    SELECT 'day', * FROM news_data WHERE pubdate = DATE '2024-01-30'
    UNION ALL
    SELECT 'range', * FROM news_data WHERE pubdate BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
)
SELECT date_filter, source, count(DISTINCT unique_id) AS headlines FROM passing GROUP BY ALL
"""

TOP_STORIES = """
SELECT sentiment,
       row_number() OVER (
           PARTITION BY sentiment ORDER BY score DESC, unique_id, source, title, link, pub_date
       )::INTEGER AS place,
       source, title, link, pub_date, score
FROM news_data WHERE pubdate >= DATE '2024-01-23' AND sentiment IN ('positive', 'negative')
QUALIFY place <= 50
"""

TOP_STORIES_PER_SOURCE = """
SELECT source, sentiment,
       row_number() OVER (
           PARTITION BY source, sentiment ORDER BY score DESC, unique_id, title, link, pub_date
       )::INTEGER AS place,
       title, link, pub_date, score
FROM news_data WHERE pubdate >= DATE '2024-01-23' AND sentiment IN ('positive', 'negative')
QUALIFY place <= 5
"""

DAILY_TREND = """
SELECT pubdate, count(*) AS headlines FROM news_data WHERE pubdate >= DATE '2023-12-31' GROUP BY ALL
"""

DAILY_SENTIMENT_FROM_ENTRIES = f"""
SELECT {local_date("pub_date")} AS pubdate, sentiment, count(*) AS cnt
FROM {with_keyword_labels(with_pub_date(FIRST_SEEN_ENTRIES))} GROUP BY ALL
"""

DASHBOARD_CUBE = """
SELECT ['pubdate+source+sentiment', 'pubdate+source', 'pubdate+sentiment', 'pubdate',
        'source+sentiment', 'source', 'sentiment', 'total'
       ][1 + grouping(pubdate, source, sentiment)] AS grain,
       pubdate, source, sentiment, count(*) AS cnt, count(DISTINCT unique_id) AS headlines,
       avg(score) AS mean_score
FROM news_data GROUP BY CUBE (pubdate, source, sentiment) HAVING cnt > 0
"""

SENTIMENT_TREND = f"""
WITH daily AS (
    SELECT source, pubdate, count(*) AS cnt,
           count_if(lower(sentiment) = 'positive') - count_if(lower(sentiment) = 'negative') AS net
    FROM news_data WHERE pubdate IS NOT NULL AND lower(sentiment) IN {VALID_SENTIMENTS} GROUP BY ALL
)
SELECT d.source, d.pubdate, d.cnt, d.net / d.cnt AS net_tone,
       sum(w.cnt)::BIGINT AS cnt_7d, sum(w.net) / sum(w.cnt) AS net_tone_7d
FROM daily d JOIN daily w ON w.source = d.source AND w.pubdate BETWEEN d.pubdate - 6 AND d.pubdate
GROUP BY ALL
"""

NEGATIVE_SPIKES = """
WITH daily AS (
    SELECT source, pubdate, count(*) AS cnt,
           count(*) FILTER (lower(sentiment) = 'negative') AS negatives
    FROM news_data WHERE pubdate IS NOT NULL AND sentiment IS NOT NULL
    GROUP BY GROUPING SETS ((source, pubdate), (pubdate))
),
compared AS (
    SELECT d.*, sum(b.cnt)::BIGINT AS base_cnt, sum(b.negatives)::BIGINT AS base_negatives
    FROM daily d JOIN daily b
      ON b.source IS NOT DISTINCT FROM d.source AND d.pubdate - b.pubdate BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT * FROM compared
WHERE negatives >= 3 AND base_cnt >= 10 AND 2 * negatives * base_cnt >= 3 * base_negatives * cnt
"""

HEADLINE_WORDS = f"""
WITH titles AS (
    SELECT lower(sentiment) AS tone, title, count(*) OVER (PARTITION BY lower(sentiment)) AS total
    FROM news_data WHERE title IS NOT NULL AND lower(sentiment) IN {VALID_SENTIMENTS}
),
words AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(title), '[a-z]+'))) AS word FROM titles
)
SELECT tone AS sentiment, word, count(*) AS headlines FROM words WHERE length(word) >= 4
GROUP BY tone, word, total HAVING 50 * headlines >= total
"""

TOPIC_SENTIMENT = f"""
WITH counts AS (
    SELECT topic, source, count(*) FILTER (lower(sentiment) = 'positive') AS positives,
           count(*) FILTER (lower(sentiment) = 'negative') AS negatives,
           count(*) FILTER (lower(sentiment) = 'neutral') AS neutrals
    FROM {_ROWS_BY_TOPIC} WHERE lower(sentiment) IN {VALID_SENTIMENTS} GROUP BY ALL
)
SELECT *, (positives - negatives) / (positives + negatives + neutrals) AS net_tone,
       (SELECT sum(o.positives - o.negatives) / sum(o.positives + o.negatives + o.neutrals)
        FROM counts o WHERE o.topic = c.topic AND o.source <> c.source) AS others_net_tone
FROM counts c
"""

TRENDING_TOPICS = f"""
WITH weekly AS (
    SELECT date_trunc('week', pubdate)::DATE AS week_start, topic,
           count(DISTINCT unique_id) AS headlines
    FROM {_ROWS_BY_TOPIC} WHERE pubdate IS NOT NULL AND unique_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT w.*, coalesce(p.headlines, 0) AS previous
    FROM weekly w LEFT JOIN weekly p ON p.topic = w.topic AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY headlines - previous DESC, topic
       )::INTEGER AS place,
       topic, headlines, previous
FROM compared WHERE headlines > previous QUALIFY place <= 10
"""

TAG_PAIRS = f"""
WITH tagged AS (
    SELECT DISTINCT unique_id, lower(trim(tag.term, ' ')) AS term
    FROM (SELECT unique_id, unnest(tags) AS tag FROM {FIRST_SEEN_ENTRIES}) WHERE term <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM tagged)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS articles,
       a.n AS articles_a, b.n AS articles_b,
       count(*) * (SELECT count(DISTINCT unique_id) FROM tagged) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.unique_id = b.unique_id AND a.term < b.term
GROUP BY a.term, b.term, a.n, b.n HAVING count(*) >= 2
"""

TOP_AUTHORS = """
WITH bylines AS (
    SELECT source, lower(trim(author, ' ')) AS byline, count(DISTINCT unique_id) AS headlines,
           count(DISTINCT unique_id) FILTER (lower(sentiment) = 'positive') AS positives,
           count(DISTINCT unique_id) FILTER (lower(sentiment) = 'negative') AS negatives
    FROM news_data WHERE unique_id IS NOT NULL AND byline <> '' GROUP BY ALL
)
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY headlines DESC, byline)::INTEGER AS place,
       byline, headlines, positives, negatives
FROM bylines QUALIFY place <= 10
"""

PUBLISHING_HOURS = f"""
WITH hours AS (
    SELECT source, hour(timezone('Asia/Kolkata', pub_date))::INTEGER AS local_hour, count(*) AS cnt,
           list_sort(list({floored_seconds("pub_date", "load_date_time")})) AS waits
    FROM news_data WHERE pub_date IS NOT NULL GROUP BY ALL
)
SELECT source, local_hour, cnt, cnt / sum(cnt) OVER (PARTITION BY source) AS share,
       waits[(cnt + 1) // 2] AS median_wait_s
FROM hours
"""

SYNDICATED_HEADLINES = r"""
SELECT trim(regexp_replace(lower(title), '[ \t\n\x0b\f\r]+', ' ', 'g'), ' ') AS headline,
       count(DISTINCT source) AS sources, first(source ORDER BY pub_date, source) AS first_source,
       min(pub_date) AS first_pub, max(pub_date) AS last_pub,
       count(DISTINCT lower(sentiment)) AS labels
FROM news_data WHERE headline <> '' GROUP BY headline HAVING sources >= 2
"""
