"""Model inference, evaluation and training queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.models.base import label_entries
from feedlake.models.evaluation import evaluate
from feedlake.models.sections import predict_sections
from feedlake.models.themes import discover_themes
from feedlake.models.token_weights import TokenWeightModel
from feedlake.models.trained import train_and_test
from feedlake.plans.rescore import rescore_history
from feedlake.schemas import KEY
from feedlake.session import new_scratch_path, spread
from feedlake.sources.tables import read_table


def sentiment_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for each distinct polled article using the token-weight model."""
    entries = read_table(spark, data_dir, "feed_entries")
    return label_entries(entries, _load_token_weight_model(spark, data_dir), "source")


def sentiment_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sentiment for published articles into a new table using the token-weight model."""
    news = read_table(spark, data_dir, "news_data")
    model = _load_token_weight_model(spark, data_dir)
    return rescore_history(news, model, new_scratch_path(spark, "rescored")).select(
        KEY,
        "source",
        "load_date_time",
        "old_sentiment",
        "sentiment",
        "score",
        "changed",
    )


def sentiment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token-weight model's precision and recall on the hand-labelled passages."""
    labelled = read_table(spark, data_dir, "sentiment_labels")
    return evaluate(_load_token_weight_model(spark, data_dir), labelled)


def sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model and return its predictions for the held-out passages."""
    labelled = read_table(spark, data_dir, "sentiment_labels")
    predictions = train_and_test(labelled, new_scratch_path(spark, "sentiment-model"))
    return predictions.select("label_id", "label", "sentiment", "score")


def tag_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a section for each untagged or held-out article."""
    news = read_table(spark, data_dir, "news_data")
    return predict_sections(news, new_scratch_path(spark, "section-model"))


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in published articles, with top terms, volume and sentiment distribution."""
    news = read_table(spark, data_dir, "news_data").select(
        "title", "summary", "sentiment"
    )
    return discover_themes(spread(news))


def _load_token_weight_model(spark: SparkSession, data_dir: str) -> TokenWeightModel:
    return TokenWeightModel(read_table(spark, data_dir, "tone_weights"))
