"""Dashboard queries over the serving table.

"Today" defaults to the current local date. Date filters are pushed down to the scan, so only the
requested days are read from a table that is partitioned or sorted by date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import (
    ALL_DATES,
    DEFAULT_ZONE,
    DateRange,
    date_in_zone,
    local_date,
    publication_time,
)
from feedlake.models.base import SentimentModel, label_entries
from feedlake.operators.ranking import top_k
from feedlake.schemas import KEY

POLAR_SENTIMENTS = ("positive", "negative")

TOP_STORY_DAYS = 7
TREND_DAYS = 30

CUBE_DIMENSIONS = ("pubdate", "source", "sentiment")


def sentiment_distribution(news: DataFrame, today: date | None = None) -> DataFrame:
    """Count today's articles by sentiment, most frequent first."""
    return (
        news.filter(F.col("pubdate") == F.lit(today or date_in_zone()))
        .groupBy("sentiment")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), "sentiment")
    )


def count_headlines_per_source(
    news: DataFrame, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Count distinct headlines published within ``dates`` per source, highest count first."""
    return _count_headlines(news.filter(dates.contains(F.col("pubdate"))))


def count_headlines_per_source_by_period(
    news: DataFrame, periods: Mapping[str, DateRange]
) -> DataFrame:
    """Compute :func:`count_headlines_per_source` for several named date ranges in one scan."""
    return _count_headlines(explode_periods(news, periods), "period")


def _count_headlines(news: DataFrame, *group_cols: str) -> DataFrame:
    counts = news.groupBy(*group_cols, "source").agg(
        F.count_distinct(KEY).alias("headlines")
    )
    return counts.orderBy(*group_cols, F.desc("headlines"), "source")


def explode_periods(df: DataFrame, periods: Mapping[str, DateRange]) -> DataFrame:
    """Emit each row once for every ``period`` that contains its publication date."""
    names = [
        F.when(dates.contains(F.col("pubdate")), name)
        for name, dates in periods.items()
    ]
    return df.withColumn("period", F.explode(F.array(*names))).filter(
        F.isnotnull("period")
    )


def score_desc_order(*tie_breakers: str) -> list[Column]:
    """Return a descending score ordering, with tie-breakers to make the ranking deterministic."""
    return [F.desc_nulls_last("score"), *map(F.asc_nulls_last, tie_breakers)]


def top_stories(
    news: DataFrame,
    sentiments: Sequence[str] = POLAR_SENTIMENTS,
    today: date | None = None,
    days: int = TOP_STORY_DAYS,
    k: int = 50,
    per_source: bool = False,
) -> DataFrame:
    """Return the ``k`` highest-confidence recent stories per sentiment, overall or per source."""
    recent = news.filter(
        DateRange.since(days, today).contains(F.col("pubdate"))
        & F.col("sentiment").isin(*sentiments)
    )
    group_cols = ["source", "sentiment"] if per_source else ["sentiment"]
    detail_cols = [
        c for c in ("source", "title", "link", "pub_date") if c not in group_cols
    ]
    ranked = top_k(recent, group_cols, score_desc_order(KEY, *detail_cols), k)
    return ranked.select(*group_cols, "place", *detail_cols, "score").orderBy(
        *group_cols, "place"
    )


def daily_trend(
    news: DataFrame, today: date | None = None, days: int = TREND_DAYS
) -> DataFrame:
    """Count recent headlines per publication date, oldest first. Empty days are omitted."""
    return (
        news.filter(DateRange.since(days, today).contains(F.col("pubdate")))
        .groupBy("pubdate")
        .agg(F.count("*").alias("headlines"))
        .orderBy("pubdate")
    )


def daily_sentiment_counts(
    entries: DataFrame, model: SentimentModel, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count articles by publication date and sentiment from raw entries, writing no layers."""
    pubdate = local_date(publication_time(F.col("published"), zone), zone).alias(
        "pubdate"
    )
    articles = label_entries(entries, model, "published")
    return articles.groupBy(pubdate, "sentiment").agg(F.count("*").alias("cnt"))


def dashboard_cube(news: DataFrame) -> DataFrame:
    """Build a cube of row count, distinct headlines and mean score over :data:`CUBE_DIMENSIONS`.

    ``grain`` names the grouping set, which distinguishes a subtotal from a null dimension value.

    A naive distinct count would shuffle every key eight times. Nearly all keys occur in a single
    cell, so their counts are additive and only multi-cell keys are carried through the cube.
    """
    measures = [F.sum(name).alias(name) for name in ("cnt", "scored", "score_sum")]
    per_key = news.groupBy(*CUBE_DIMENSIONS, KEY).agg(
        F.count("*").alias("cnt"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
    )
    per_key = per_key.withColumn("cells", F.count(KEY).over(Window.partitionBy(KEY)))
    shared_key = F.when(F.col("cells") > 1, F.col(KEY)).alias("shared_key")
    per_cell = per_key.groupBy(*CUBE_DIMENSIONS, shared_key).agg(
        *measures, F.count_if(F.col("cells") == 1).alias("own_keys")
    )
    grain = F.concat_ws(
        "+", *[F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS]
    )
    cube = per_cell.cube(*CUBE_DIMENSIONS).agg(
        grain.alias("grain"),
        *measures,
        (F.sum("own_keys") + F.count_distinct("shared_key")).alias("headlines"),
    )
    return cube.select(
        F.when(F.col("grain") == "", "total").otherwise(F.col("grain")).alias("grain"),
        *CUBE_DIMENSIONS,
        "cnt",
        "headlines",
        F.try_divide("score_sum", "scored").alias("mean_score"),
    )
