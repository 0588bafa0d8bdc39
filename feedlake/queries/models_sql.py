"""DuckDB reference SQL for token-weight queries. Trained models use holdout evaluation instead."""

from feedlake.queries.shared_sql import (
    ANALYSIS_TEXT,
    FIRST_SEEN_ENTRIES,
    VALID_SENTIMENTS,
    with_weighted_labels,
)

ARTICLE_LABELS = f"""
WITH articles AS (SELECT unique_id, source, {ANALYSIS_TEXT} AS text FROM {FIRST_SEEN_ENTRIES})
SELECT unique_id, source, sentiment, score FROM {with_weighted_labels("articles")}
"""

RESCORED_HISTORY = f"""
WITH history AS (
    SELECT unique_id, source, load_date_time, lower(sentiment) AS old_sentiment,
           {ANALYSIS_TEXT} AS text
    FROM news_data
)
SELECT * EXCLUDE (text), old_sentiment IS DISTINCT FROM sentiment AS changed
FROM {with_weighted_labels("history")}
"""

PRECISION_AND_RECALL = f"""
WITH passages AS (
    SELECT passage AS text, lower(trim(label, ' ')) AS actual FROM sentiment_labels
    WHERE passage <> '' AND actual IN {VALID_SENTIMENTS}
),
judged AS (SELECT * FROM {with_weighted_labels("passages")}),
tallies AS (
    SELECT label,
           (SELECT count(*) FROM judged WHERE actual = label) AS support,
           (SELECT count(*) FROM judged WHERE sentiment = label) AS predicted,
           (SELECT count(*) FROM judged WHERE actual = label AND sentiment = label) AS correct
    FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS label)
)
SELECT *, correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall,
       2 * correct / nullif(support + predicted, 0) AS f1
FROM tallies
"""
