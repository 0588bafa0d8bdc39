"""Predict a section for articles whose feed provides no tags."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import folded, is_blank
from feedlake.models.classifier import TextClassifier, accuracy
from feedlake.operators.columns import conform_to_schema
from feedlake.schemas import DOUBLE, KEY, build_schema

log = logging.getLogger(__name__)

# Keys are hashes, so this holds out 3 in 16 articles and keeps duplicate rows in the same split.
HOLDOUT_KEY_PATTERN = "^[012]"

PREDICTION_SCHEMA = build_schema(
    KEY, "title", "known_section", "section", confidence=DOUBLE
)


def find_frequent_tags(articles: DataFrame, min_share: Fraction) -> list[str]:
    """Return the tags on at least ``min_share`` of tagged rows (at most 1 / min_share tags)."""
    tag_counts = articles.filter(~is_blank(F.col("tag"))).groupBy("tag").count()
    total_tagged = tag_counts.agg(F.sum("count")).scalar()
    frequent_tags = tag_counts.filter(
        F.col("count") * min_share.denominator >= total_tagged * min_share.numerator
    )
    return sorted(row.tag for row in frequent_tags.collect())


def predict_sections(
    news: DataFrame, model_path: str, min_share: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Train a section classifier on titles and summaries, and save it to ``model_path``.

    Frequent first tags are the labels. Returns predictions for all untagged articles, and for
    held-out tagged articles along with their ``known_section``. Naive Bayes trains in a single
    pass, so it scales to the full archive.
    """
    articles = news.filter(F.isnotnull(KEY) & ~is_blank(F.col("title"))).select(
        KEY,
        "title",
        F.concat_ws(" ", "title", "summary").alias("text"),
        folded(F.col("term1")).alias("tag"),
    )
    has_section = F.col("tag").isin(find_frequent_tags(articles, min_share))
    is_holdout = F.col(KEY).rlike(HOLDOUT_KEY_PATTERN)
    articles = articles.withColumn("known_section", F.when(has_section, F.col("tag")))
    training_df = articles.filter(has_section & ~is_holdout)
    inference_df = articles.filter(is_blank(F.col("tag")) | (has_section & is_holdout))
    if training_df.isEmpty():
        log.warning("section model: no tagged articles to learn from")
        return conform_to_schema(inference_df, PREDICTION_SCHEMA)

    classifier = TextClassifier.train(
        training_df, "text", "tag", NaiveBayes(smoothing=0.1)
    )
    classifier.save(model_path)
    predictions = classifier.predict(inference_df, "text", "section", "confidence")
    holdout_df = predictions.filter(has_section)
    log.info(
        "section model: held-out accuracy %s",
        accuracy(holdout_df, "known_section", "section"),
    )
    return predictions.select(*PREDICTION_SCHEMA.names)
