"""Publisher reports: top authors, publishing hours and syndicated headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import DEFAULT_ZONE, local_hour, seconds_between
from feedlake.functions.text import folded
from feedlake.operators.dedupe import nulls_last
from feedlake.operators.median import lower_median
from feedlake.operators.ranking import top_k
from feedlake.schemas import KEY


def top_authors(news: DataFrame, k: int = 10) -> DataFrame:
    """Return each source's top ``k`` bylines by distinct headlines, with sentiment counts."""
    sentiment = F.lower("sentiment")
    articles = (
        news.withColumn("byline", folded(F.col("author")))
        .filter(F.isnotnull(KEY) & (F.col("byline") != ""))
        .groupBy("source", "byline", KEY)
        .agg(
            *[
                F.bool_or(sentiment == name).alias(name)
                for name in ("positive", "negative")
            ]
        )
    )
    bylines = articles.groupBy("source", "byline").agg(
        F.count("*").alias("headlines"),
        F.count_if("positive").alias("positives"),
        F.count_if("negative").alias("negatives"),
    )
    ranked = top_k(bylines, ["source"], [F.desc("headlines"), F.col("byline")], k)
    return ranked.select(
        "source", "place", "byline", "headlines", "positives", "negatives"
    )


def with_load_lag(news: DataFrame) -> DataFrame:
    """Drop undated rows and add ``lag_s``: seconds from publication to load (may be negative)."""
    lag = seconds_between(F.col("pub_date"), F.col("load_date_time"))
    return news.filter(F.isnotnull("pub_date")).withColumn("lag_s", lag)


def publishing_hours(news: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute article volume and exact median load lag per source and local publication hour.

    Hours with high volume and high lag would benefit most from an extra poll.
    """
    lags = with_load_lag(news).withColumn(
        "local_hour", local_hour(F.col("pub_date"), zone)
    )
    hourly = lower_median(lags, ["source", "local_hour"], "lag_s")
    share = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("source"))
    return hourly.select(
        "source",
        "local_hour",
        "cnt",
        share.alias("share"),
        F.col("median").alias("median_wait_s"),
    )


def syndicated_headlines(news: DataFrame) -> DataFrame:
    """Find headlines shared by multiple sources, with the first source and distinct label count.

    Headlines are compared after normalising case and ASCII whitespace.
    """
    headline = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))
    versions = (
        news.filter(F.col("title").rlike(r"\S"))
        .groupBy(
            headline.alias("headline"), "source", F.lower("sentiment").alias("label")
        )
        .agg(F.min("pub_date").alias("first_pub"), F.max("pub_date").alias("last_pub"))
    )

    # Each headline now has one row per source and label. The maximum dense ranks give both
    # distinct counts in one shuffle, whereas two distinct aggregates would triple every row.
    def dense_rank_by(name: str) -> Column:
        window = Window.partitionBy("headline").orderBy(F.asc_nulls_last(name))
        return (
            F.when(F.isnotnull(name), F.dense_rank().over(window))
            .otherwise(0)
            .cast("long")
        )

    return (
        versions.withColumns(
            {"sources": dense_rank_by("source"), "labels": dense_rank_by("label")}
        )
        .groupBy("headline")
        .agg(
            F.max("sources").alias("sources"),
            F.min(F.struct(*nulls_last("first_pub"), "source"))["source"].alias(
                "first_source"
            ),
            F.min("first_pub").alias("first_pub"),
            F.max("last_pub").alias("last_pub"),
            F.max("labels").alias("labels"),
        )
        .filter(F.col("sources") >= 2)
    )
