"""Dashboard tables updated incrementally from the stream of published articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.ranking import top_k
from feedlake.reports.dashboards import POLAR_SENTIMENTS, score_desc_order
from feedlake.schemas import (
    DATE,
    DOUBLE,
    INT,
    KEY,
    LONG,
    STRING,
    extend_schema,
    build_schema,
)
from feedlake.session import cached
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.runner import Runner

DAILY_SENTIMENT_KEY_SCHEMA = build_schema(pubdate=DATE, sentiment=STRING)

STORY_COLUMNS = (KEY, "source", "title", "link")


def daily_sentiment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`stream_daily_sentiment`."""
    schema = extend_schema(DAILY_SENTIMENT_KEY_SCHEMA, cnt=LONG, mean_score=DOUBLE)
    return VersionedTable(
        spark, path, schema, key=tuple(DAILY_SENTIMENT_KEY_SCHEMA.names)
    )


def stream_daily_sentiment(
    news_df: DataFrame, table: VersionedTable, runner: Runner
) -> StreamingQuery:
    """Maintain the article count and mean score per publication date and sentiment.

    No watermark is set, since articles can arrive months late and the state is only a few rows
    per day. Batches upsert totals rather than deltas, so replaying a batch is idempotent.
    """
    totals_df = news_df.groupBy(*DAILY_SENTIMENT_KEY_SCHEMA.names).agg(
        F.count("*").alias("cnt"), F.avg("score").alias("mean_score")
    )
    return runner.maintain(
        table, totals_df, lambda batch_df, _: table.commit(batch_df), mode="update"
    )


def daily_top_stories_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`stream_top_stories`."""
    schema = extend_schema(
        extend_schema(DAILY_SENTIMENT_KEY_SCHEMA, place=INT),
        *STORY_COLUMNS,
        score=DOUBLE,
    )
    return VersionedTable(
        spark, path, schema, key=(*DAILY_SENTIMENT_KEY_SCHEMA.names, "place")
    )


def stream_top_stories(
    news_df: DataFrame, table: VersionedTable, runner: Runner, k: int = 50
) -> StreamingQuery:
    """Maintain each day's top ``k`` positive and negative stories by confidence score.

    The top stories of any period are a subset of its daily top stories, so this table can serve
    any date range. Each batch is ranked only against the stored rankings of the days it affects.
    """
    group_cols = DAILY_SENTIMENT_KEY_SCHEMA.names
    sort_order = score_desc_order(*STORY_COLUMNS)
    polar_df = news_df.filter(
        F.isnotnull("pubdate") & F.col("sentiment").isin(*POLAR_SENTIMENTS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(top_k(batch_df, group_cols, sort_order, k)) as candidates_df:
            existing_df = table.lookup(
                candidates_df.filter(F.col("place") == 1).select(*group_cols)
            )
            ranked_df = top_k(
                candidates_df.unionByName(existing_df), group_cols, sort_order, k
            )
            table.commit(ranked_df, f"batch-{batch_id}")

    return runner.maintain(
        table, polar_df.select(*group_cols, *STORY_COLUMNS, "score"), process_batch
    )
