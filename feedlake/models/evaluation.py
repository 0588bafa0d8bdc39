"""Evaluate a sentiment model against hand-labelled passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import folded, is_blank
from feedlake.models.base import SentimentModel
from feedlake.schemas import SENTIMENTS


def clean_labelled_rows(labelled: DataFrame) -> DataFrame:
    """Normalize labels and keep rows with a valid sentiment label and a non-blank passage."""
    normalized = labelled.withColumn("label", folded(F.col("label")))
    return normalized.filter(
        F.col("label").isin(*SENTIMENTS) & ~is_blank(F.col("passage"))
    )


def evaluate(model: SentimentModel, labelled: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each sentiment label. Undefined metrics are null."""
    predictions = model.label(clean_labelled_rows(labelled), "passage")

    def count_outcomes(label: str) -> Column:
        actual = F.col("label") == label
        predicted = F.col("sentiment") == label
        return F.struct(
            F.lit(label).alias("label"),
            F.count_if(actual).alias("support"),
            F.count_if(predicted).alias("predicted"),
            F.count_if(actual & predicted).alias("correct"),
        )

    label_counts = predictions.agg(
        F.array(*map(count_outcomes, SENTIMENTS)).alias("tallies")
    )
    support = F.col("support")
    predicted = F.col("predicted")
    correct = F.col("correct")
    return label_counts.select(F.inline("tallies")).withColumns(
        {
            "precision": F.try_divide(correct, predicted),
            "recall": F.try_divide(correct, support),
            "f1": F.try_divide(2 * correct, support + predicted),
        }
    )
