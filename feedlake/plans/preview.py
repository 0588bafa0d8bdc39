"""Preview a load by running ad hoc SQL over a fetched batch and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlake.functions.keys import with_article_key

# Aggregate both sides by key before the join, so a hot key joins as a single row.
NEW_ARTICLES_PER_SOURCE_SQL = """
WITH articles AS (SELECT source, unique_id, count(*) AS entries FROM batch GROUP BY ALL),
     published AS (SELECT unique_id, true AS seen FROM news_data GROUP BY unique_id)
SELECT source,
       sum(entries) AS entries,
       sum(CASE WHEN seen THEN 0 ELSE entries END) AS unseen_entries,
       count_if(seen IS NULL) AS unseen_articles
FROM articles LEFT JOIN published USING (unique_id)
GROUP BY source
"""


def preview(
    entries: DataFrame, news: DataFrame, query: str = NEW_ARTICLES_PER_SOURCE_SQL
) -> DataFrame:
    """Run a read-only query against the ``batch`` and ``news_data`` tables.

    ``batch`` contains the deduplicated ``entries`` with their ``unique_id``. The query runs as a
    subquery, so it cannot write, and it neither reads nor replaces session views with those names.
    """
    batch = with_article_key(entries.dropDuplicates(["poll_id", "feed_pos"]))
    subquery = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    ctes = "WITH batch AS (SELECT * FROM {batch}), news_data AS (SELECT * FROM {news})"
    return entries.sparkSession.sql(
        f"{ctes} SELECT * FROM (\n{subquery}\n)", batch=batch, news=news
    )
