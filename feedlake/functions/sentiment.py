"""Filter and aggregate stored sentiment labels for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.schemas import SENTIMENTS


def filter_valid_sentiments(news_df: DataFrame) -> DataFrame:
    """Lowercase ``sentiment``, which some models capitalise, and keep rows with a valid label."""
    normalised_df = news_df.withColumn("sentiment", F.lower("sentiment"))
    return normalised_df.filter(F.col("sentiment").isin(*SENTIMENTS))


def sentiment_counts() -> list[Column]:
    """Return the ``positives``, ``negatives`` and ``neutrals`` count aggregates."""
    return [
        F.count_if(F.col("sentiment") == label).alias(f"{label}s")
        for label in SENTIMENTS
    ]
