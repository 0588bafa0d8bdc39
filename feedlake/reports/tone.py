"""Sentiment reports: trends, negative spikes and frequent headline words.

Windows run over daily aggregates rather than articles, so each partition has one row per day.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlake.functions.sentiment import filter_valid_sentiments, sentiment_counts
from feedlake.functions.text import words


def sentiment_trend(news: DataFrame) -> DataFrame:
    """Compute each source's daily and rolling 7-day net tone (positive minus negative share)."""
    daily = (
        filter_valid_sentiments(news.filter(F.isnotnull("pubdate")))
        .groupBy("source", "pubdate")
        .agg(F.count("*").alias("cnt"), *sentiment_counts())
    )
    net_count = F.col("positives") - F.col("negatives")
    window_7d = _source_day_window(-6, 0)
    return daily.select(
        "source",
        "pubdate",
        "cnt",
        (net_count / F.col("cnt")).alias("net_tone"),
        F.sum("cnt").over(window_7d).alias("cnt_7d"),
        (F.sum(net_count).over(window_7d) / F.sum("cnt").over(window_7d)).alias(
            "net_tone_7d"
        ),
    )


def negative_spikes(
    news: DataFrame,
    baseline_days: int = 14,
    factor: Fraction = Fraction(3, 2),
    min_negatives: int = 3,
    min_baseline: int = 10,
) -> DataFrame:
    """Find days whose negative share is at least ``factor`` times the trailing baseline.

    Sources are evaluated individually and in total, with a null source marking the total. The
    minimum counts suppress alerts caused by small samples.
    """
    daily = (
        news.filter(F.isnotnull("pubdate") & F.isnotnull("sentiment"))
        .groupingSets([["source", "pubdate"], ["pubdate"]], "source", "pubdate")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(F.lower("sentiment") == "negative").alias("negatives"),
        )
    )
    window = _source_day_window(-baseline_days, -1)
    with_baseline = daily.withColumns(
        {
            "base_cnt": F.sum("cnt").over(window),
            "base_negatives": F.sum("negatives").over(window),
        }
    )
    # Cross-multiply to avoid floating-point error for days exactly on the threshold.
    is_spike = factor.denominator * F.col("negatives").cast("decimal(19)") * F.col(
        "base_cnt"
    ) >= factor.numerator * F.col("base_negatives").cast("decimal(19)") * F.col("cnt")
    has_min_volume = (F.col("negatives") >= min_negatives) & (
        F.col("base_cnt") >= min_baseline
    )
    return with_baseline.filter(has_min_volume & is_spike)


def headline_words(news: DataFrame, min_share: Fraction = Fraction(1, 50)) -> DataFrame:
    """Find words of four or more letters in at least ``min_share`` of a sentiment's headlines.

    Counts are exact. Words are partially aggregated before the shuffle, which is distributed
    across the vocabulary, whereas frequent-item sketches would all be merged by just three tasks.
    """
    # Append a null sentinel to each headline to compute the totals in the same pass.
    tokens = F.array_append(
        F.array_distinct(words(F.col("title"), min_length=4)), F.lit(None)
    )
    counts = (
        filter_valid_sentiments(news.filter(F.isnotnull("title")))
        .select("sentiment", F.explode(tokens).alias("word"))
        .groupBy("sentiment", "word")
        .agg(F.count("*").alias("headlines"))
    )
    # The total is a sentiment's largest count. There are at most three rows to broadcast.
    totals = counts.groupBy("sentiment").agg(F.max("headlines").alias("total"))
    is_frequent = (
        F.col("headlines") * min_share.denominator
        >= F.col("total") * min_share.numerator
    )
    # A single predicate is not pushed below the join, so both join sides share one scan.
    is_frequent_word = F.when(F.isnotnull("word"), is_frequent)
    return (
        counts.join(F.broadcast(totals), "sentiment")
        .filter(is_frequent_word)
        .drop("total")
    )


def _source_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("source")
        .orderBy(F.unix_date("pubdate"))
        .rangeBetween(start, end)
    )
