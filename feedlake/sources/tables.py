"""Read and write plain Parquet tables, such as ``<name>.parquet`` exports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas

TABLES = {
    "feed_registry": schemas.FEED_REGISTRY,
    "feed_responses": schemas.FEED_RESPONSES,
    "untidy_responses": schemas.FEED_RESPONSES,
    "feed_entries": schemas.FEED_ENTRIES,
    "bronze_rows": schemas.TEXT_BRONZE,
    "news_data": schemas.NEWS_DATA,
    "sentiment_labels": schemas.SENTIMENT_LABELS,
    "tone_weights": schemas.TONE_WEIGHTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_text_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read legacy all-string bronze files under ``path``, matching columns by name.

    The files contain ``source`` and ``load_date`` columns. Directory names use a different date
    format, so partition discovery is disabled.
    """
    return (
        spark.read.schema(schemas.TEXT_BRONZE)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a new ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
