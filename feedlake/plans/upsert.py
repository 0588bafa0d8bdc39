"""Upsert the latest version of each article. The layers, by contrast, keep the first version."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.keys import with_article_key
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.operators.dedupe import POLL_ORDER, last_per_key
from feedlake.schemas import KEY, TIMESTAMP, build_schema
from feedlake.session import cached
from feedlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CONTENT_COLUMNS = ("source", "title", "link", "summary", "published")

ARTICLE_SCHEMA = build_schema(
    KEY, *CONTENT_COLUMNS, first_seen=TIMESTAMP, last_seen=TIMESTAMP
)


class UpsertResult(NamedTuple):
    """Number of rows inserted and updated by one batch."""

    inserted: int
    updated: int


def article_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned article table at ``path``."""
    return VersionedTable(spark, path, ARTICLE_SCHEMA, key=(KEY,))


def get_latest_from_entries(entries: DataFrame) -> DataFrame:
    """Return each article's row from its latest poll, breaking ties by lowest ``feed_pos``."""
    keyed_entries = with_article_key(entries).select(KEY, *CONTENT_COLUMNS, *POLL_ORDER)
    order_by = ["fetched_at", "poll_id", F.bitwise_not("feed_pos")]
    versions = last_per_key(
        keyed_entries, [KEY], order_by, first_seen=F.min("fetched_at")
    )
    return versions.withColumnRenamed("fetched_at", "last_seen").select(
        *ARTICLE_SCHEMA.names
    )


def get_latest_from_bronze(bronze: DataFrame) -> DataFrame:
    """Return the most recently loaded bronze row for each article."""
    rows = bronze.select(
        KEY, *CONTENT_COLUMNS, F.col("load_date_time").alias("last_seen")
    )
    versions = last_per_key(rows, [KEY], ["last_seen"], first_seen=F.min("last_seen"))
    return versions.select(*ARTICLE_SCHEMA.names)


def upsert_articles(versions: DataFrame, target: VersionedTable) -> UpsertResult:
    """Upsert one batch of ``versions`` into ``target`` in a single atomic commit.

    Content is replaced only by strictly newer content, and ``first_seen`` can only decrease, so
    late batches and replays are safe. Change detection uses only keys and timestamps. Existing
    content is read only for articles whose sole change is an earlier ``first_seen``.
    """
    with cached(versions) as staged:
        keys = broadcast_if_small(staged.select(KEY), staged.count())
        existing_timestamps = target.narrowed("first_seen", "last_seen").lookup(keys)
        with cached(_detect_changes(staged, existing_timestamps)) as changes:
            count_exprs = (
                F.count("*"),
                F.count_if("is_new"),
                F.count_if(~F.col("is_newer")),
            )
            num_changed, num_inserted, num_backdated = changes.agg(*count_exprs).first()
            rows = changes.filter("is_newer").select(*ARTICLE_SCHEMA.names)
            if num_backdated:
                backdated = changes.filter("NOT is_newer").select(KEY, "first_seen")
                existing = target.lookup(
                    broadcast_if_small(backdated.select(KEY), num_backdated)
                )
                rows = rows.unionByName(
                    existing.drop("first_seen").join(backdated, KEY)
                )
            if num_changed:
                target.commit(rows)
    result = UpsertResult(num_inserted, num_changed - num_inserted)
    log.info("articles: %d inserted, %d updated", *result)
    return result


def _detect_changes(staged: DataFrame, existing_timestamps: DataFrame) -> DataFrame:
    """Return staged rows with a new key, a later ``last_seen`` or an earlier ``first_seen``."""
    old = F.col("old")
    is_newer = old.isNull() | (F.col("last_seen") > old["last_seen"])
    existing = existing_timestamps.select(
        KEY, F.struct("first_seen", "last_seen").alias("old")
    )
    return (
        staged.join(existing, KEY, "left")
        .filter(is_newer | (F.col("first_seen") < old["first_seen"]))
        .withColumn("first_seen", F.least("first_seen", old["first_seen"]))
        .select(
            *ARTICLE_SCHEMA.names,
            old.isNull().alias("is_new"),
            is_newer.alias("is_newer"),
        )
    )
