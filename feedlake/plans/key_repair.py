"""Backfill keys and deduplicate a serving table so ``unique_id`` can become its primary key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.keys import article_key
from feedlake.operators.broadcast import fits_broadcast
from feedlake.operators.dedupe import first_per_key, nulls_last
from feedlake.schemas import KEY
from feedlake.sources.tables import write_table

log = logging.getLogger(__name__)

# Keep the earliest loaded row. The other columns are only deterministic tie-breakers.
WRITE_ORDER = (
    "load_date_time",
    "source",
    "title",
    "link",
    "pub_date",
    "sentiment",
    "score",
)


def repair_keys(news: DataFrame, repaired_path: str, dropped_path: str) -> DataFrame:
    """Backfill null keys and deduplicate by key, then write and return the repaired table.

    Its ``copies`` column holds each key's original row count. Distinct dropped rows are written to
    ``dropped_path``, with the number dropped in ``copies``. Neither path may already exist.
    """
    key = F.coalesce(KEY, article_key(F.col("title"), F.col("source")))
    keyed_df = news.withColumn(KEY, key)
    order_by = nulls_last(*WRITE_ORDER)
    repaired_df = write_table(
        first_per_key(keyed_df, [KEY], order_by, copies=F.count("*")), repaired_path
    )
    _find_dropped_rows(keyed_df, repaired_df).write.parquet(dropped_path)
    log.info(
        "serving: %d keys repaired into %s",
        check_primary_key(repaired_df),
        repaired_path,
    )
    return repaired_df


def check_primary_key(df: DataFrame) -> int:
    """Validate that all keys are unique and non-null, and return the row count."""
    row_count, key_count = df.agg(F.count("*"), F.count_distinct(KEY)).first()
    if row_count != key_count:
        raise ValueError(
            f"{KEY} is not a primary key: {row_count} rows have {key_count} distinct keys"
        )
    return row_count


def _find_dropped_rows(keyed_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Return the multiset difference of input and output, aggregating to avoid join skew."""
    duplicates_df = repaired_df.filter(F.col("copies") > 1)
    if fits_broadcast(duplicates_df.count()):
        keyed_df = keyed_df.join(
            F.broadcast(duplicates_df.select(KEY)), KEY, "left_semi"
        )
        repaired_df = duplicates_df
    signed_counts = keyed_df.withColumn("copies", F.lit(1)).unionByName(
        repaired_df.withColumn("copies", F.lit(-1))
    )
    net_counts = signed_counts.groupBy(*keyed_df.columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_counts.filter(F.col("copies") > 0)
