"""Backfill published history with a new sentiment model."""

from __future__ import annotations

import logging
import math
import uuid
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.models.base import SentimentModel, label_articles
from feedlake.schemas import BOOLEAN, extend_schema, build_schema
from feedlake.sources.layer import empty_dataframe
from feedlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# One checkpoint per load month: the input fingerprint (row count and checksum) and output folder.
_MONTH_CHECKPOINT_SCHEMA = build_schema("month", "fingerprint", "folder")


def rescore(news: DataFrame, model: SentimentModel) -> DataFrame:
    """Relabel serving rows, adding ``old_sentiment`` and a ``changed`` flag."""
    rescored_df = label_articles(
        news.withColumn("old_sentiment", F.lower("sentiment")), model
    )
    return rescored_df.withColumn(
        "changed", ~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))
    )


def rescore_history(
    news: DataFrame, model: SentimentModel, path: str, num_batches: int = 1
) -> DataFrame:
    """Rescore all of ``news``, write it as a new table at ``path`` and return it.

    Serving rows have no reliable key, so progress is checkpointed by load month. A month is skipped
    if its row count and checksum match its checkpoint, and rewritten otherwise. By default one job
    writes all pending months; increase ``num_batches`` to lose less work if a run is interrupted.
    """
    spark = news.sparkSession
    news = news.drop("old_sentiment", "changed")
    schema = extend_schema(news.schema, "old_sentiment", changed=BOOLEAN)
    checkpoints = VersionedTable(
        spark, f"{path}/_months", _MONTH_CHECKPOINT_SCHEMA, key=("month",)
    )
    fingerprints = _compute_monthly_fingerprints(news)
    folders_by_month = {
        checkpoint.month: checkpoint.folder
        for checkpoint in checkpoints.read().collect()
        if fingerprints.get(checkpoint.month) == checkpoint.fingerprint
    }
    pending_months = sorted(fingerprints.keys() - folders_by_month.keys())
    for months in batched(
        pending_months, max(1, math.ceil(len(pending_months) / num_batches))
    ):
        folder = uuid.uuid4().hex
        rescored_df = rescore(news.filter(_load_month().isin(*months)), model)
        rescored_df = rescored_df.select(
            *schema.names, _load_month().alias("load_month")
        )
        rescored_df.write.partitionBy("load_month").parquet(f"{path}/{folder}")
        updates = F.lit([[month, fingerprints[month], folder] for month in months])
        updates = spark.range(1, numPartitions=1).select(
            F.explode(updates).alias("done")
        )
        checkpoints.commit(
            updates.select(*(updates.done[i] for i in range(3))).toDF(
                *_MONTH_CHECKPOINT_SCHEMA.names
            )
        )
        folders_by_month |= dict.fromkeys(months, folder)
        log.info("rescored the articles loaded in %s", ", ".join(months))
    paths = [
        f"{path}/{folder}/load_month={month}"
        for month, folder in folders_by_month.items()
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def _compute_monthly_fingerprints(news: DataFrame) -> dict[str, str]:
    """Return each load month's row count and order-independent checksum over all columns."""
    row_hash = F.xxhash64(*(F.xxhash64(name) for name in news.columns)).cast(
        "decimal(28)"
    )
    fingerprints = news.groupBy(_load_month()).agg(
        F.concat_ws(":", F.count("*"), F.sum(row_hash))
    )
    return dict(fingerprints.collect())


def _load_month() -> Column:
    return F.coalesce(F.trunc("load_date", "month").cast("string"), F.lit("undated"))
