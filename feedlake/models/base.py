"""The sentiment model interface used by the load jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import analysis_text
from feedlake.operators.dedupe import deduplicate_entries


class SentimentModel(Protocol):
    """Protocol for models that predict sentiment from a text column."""

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``sentiment`` (lowercase) and ``score`` (confidence) predicted from ``text_col``.

        Implementations must not add or drop rows. Each result must depend only on that row's text,
        and both columns must be null for null text.
        """


def label_articles(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Derive each article's ``text_for_analysis`` and label its sentiment."""
    text = analysis_text(F.col("summary"), F.col("title"))
    return model.label(
        articles.withColumn("text_for_analysis", text), "text_for_analysis"
    )


def label_entries(entries: DataFrame, model: SentimentModel, *fields: str) -> DataFrame:
    """Deduplicate polled ``entries`` and label each article's first version, keeping ``fields``."""
    text = analysis_text(F.col("summary"), F.col("title")).alias("_text")
    return model.label(deduplicate_entries(entries, *fields, text), "_text").drop(
        "_text"
    )
