"""Data quality reports: field completeness, schema drift and layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import DEFAULT_ZONE, publication_time
from feedlake.functions.json_fields import leaf_paths
from feedlake.functions.text import is_blank, is_unusable_summary, missing_as_null
from feedlake.operators.columns import union_by_name
from feedlake.schemas import ENTRY_FIELDS, KEY
from feedlake.sources.layer import Layer


def bronze_quality(text_bronze: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count bronze rows with duplicate keys, missing fields or invalid dates per source."""

    def is_missing(name: str) -> Column:
        return is_blank(missing_as_null(F.col(name)))

    checks = {
        "no_title": is_missing("title"),
        "no_link": is_missing("link"),
        "no_tags": is_missing("tags"),
        "no_date": is_missing("published"),
        "title_fallback": is_unusable_summary(missing_as_null(F.col("summary"))),
        "bad_date": ~is_missing("published") & F.isnull("pub_date"),
        "future_date": F.col("pub_date") > F.col("load_date_time"),
    }
    return (
        text_bronze.withColumn("pub_date", publication_time(F.col("published"), zone))
        .groupBy("source")
        .agg(
            F.count("*").alias("cnt"),
            (F.count("*") - F.count_distinct(KEY)).alias("repeated_keys"),
            *[F.count_if(failed).alias(name) for name, failed in checks.items()],
        )
    )


def field_drift(entries: DataFrame) -> DataFrame:
    """Report field frequency and first/last seen times per source, including nested extras.

    Entries are pre-aggregated by shape, so each distinct ``extras`` string is parsed once.
    """
    fields = (*ENTRY_FIELDS, "tags", "media_content")
    flags = [F.isnotnull(name).alias(name) for name in fields]
    shapes = (
        entries.select("poll_id", "feed_pos", "source", "fetched_at", "extras", *flags)
        .distinct()
        .groupBy("source", "extras", *fields)
        .agg(
            F.count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    standard_fields = F.array_compact(
        F.array(*[F.when(F.col(name), name) for name in fields])
    )
    extra_fields = F.transform("paths", lambda path: F.concat(F.lit("extras."), path))
    # Add an empty field name to every entry as a sentinel; its count is the source's total.
    field = F.explode(F.concat(F.array(F.lit("")), standard_fields, extra_fields))
    counts = (
        shapes.withColumn("paths", leaf_paths(F.col("extras")))
        .withColumn("field", field)
        .groupBy("source", "field")
        .agg(
            F.sum("entries").alias("entries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    share = F.col("entries") / F.max("entries").over(Window.partitionBy("source"))
    report = counts.select(
        "source", "field", "entries", share.alias("share"), "first_seen", "last_seen"
    )
    return report.filter(F.col("field") != "")


def reconcile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count each source's keys by layer membership, flagged as ``in_<name>``.

    Keys found only in upstream layers are backlog; keys found only downstream are orphans.
    The layers are unioned and aggregated together to avoid a chain of joins.
    """
    layer_keys = union_by_name(
        df.select(KEY, "source", F.lit(index).alias("layer"))
        for index, df in enumerate(layers.values())
    )
    flags = [f"in_{name}" for name in layers]
    membership = (
        layer_keys.filter(F.isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            F.min("source").alias("source"),
            *[
                F.bool_or(F.col("layer") == index).alias(flag)
                for index, flag in enumerate(flags)
            ],
        )
    )
    return membership.groupBy("source", *flags).agg(F.count("*").alias("articles"))


def layer_sizes(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Report row count, distinct keys and latest load per layer. The two counts should match."""
    combined = union_by_name(
        layer.select(
            F.lit(name).alias("layer"), KEY, "load_date_time", F.lit(1).alias("row")
        )
        for name, layer in layers.items()
    )
    # Add an uncounted placeholder row per layer so that empty layers report zeros.
    placeholders = combined.sparkSession.tvf.explode(F.lit(list(layers))).toDF("layer")
    return (
        union_by_name([combined, placeholders])
        .groupBy("layer")
        .agg(
            F.count("row").alias("cnt"),
            F.count_distinct(KEY).alias("distinct_keys"),
            F.max("load_date_time").alias("last_load"),
        )
    )


def partition_sizes(layer: Layer) -> DataFrame:
    """Count the rows, distinct keys and data files in each partition of a layer."""
    return (
        layer.read_with_files()
        .groupBy(*layer.partition_by)
        .agg(
            F.count("*").alias("cnt"),
            F.count_distinct(KEY).alias("distinct_keys"),
            F.count_if(F.col("_file.row_index") == 0).alias("files"),
        )
    )
