"""A materialized sentiment summary by day and source, updated incrementally by each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from feedlake.session import cached
from feedlake.sources.versioned import VersionedTable

GROUP = ("pubdate", "source", "sentiment")

# Sums and counts are stored instead of means, because means cannot be merged.
SUMMARY_SCHEMA = build_schema(
    pubdate=DATE,
    source=STRING,
    sentiment=STRING,
    cnt=LONG,
    scored=LONG,
    score_sum=DOUBLE,
    last_load=TIMESTAMP,
)


def summary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned summary table at ``path``."""
    return VersionedTable(spark, path, SUMMARY_SCHEMA, key=GROUP)


def merge_increment(
    increment: DataFrame, commit_name: str, summary: VersionedTable
) -> bool:
    """Merge newly published rows into the summary, including late-arriving data.

    ``commit_name`` identifies the increment and is committed atomically with its counts, so a
    replayed increment is skipped. Returns whether the increment was applied.
    """
    if summary.has_commit(commit_name):
        return False
    totals = increment.groupBy(*GROUP).agg(
        F.count("*").alias("cnt"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
        F.max("load_date_time").alias("last_load"),
    )
    with cached(totals) as new_totals:
        combined_df = new_totals.unionByName(summary.lookup(new_totals.select(*GROUP)))
        merged_df = combined_df.groupBy(*GROUP).agg(
            *[F.sum(name).alias(name) for name in ("cnt", "scored", "score_sum")],
            F.max("last_load").alias("last_load"),
        )
        return summary.commit(merged_df, commit_name)


def read_summary(summary: VersionedTable) -> DataFrame:
    """Return article count, mean score and latest load time by pubdate, source and sentiment."""
    mean_score = F.try_divide("score_sum", "scored").alias("mean_score")
    return summary.read().select(*GROUP, "cnt", mean_score, "last_load")
