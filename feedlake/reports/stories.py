"""Story edits, versions and dwell time, derived from feed entries before deduplication.

A live story or a recurring headline can appear in a large share of all polls. To avoid skew, no
report here sorts or collects all observations of one story in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import DAY_S, time_bucket
from feedlake.functions.keys import (
    with_binary_article_key,
    with_article_key,
    with_key_as_text,
)
from feedlake.operators.components import connected_components
from feedlake.operators.dedupe import POLL_ORDER, first_per_key
from feedlake.operators.slices import with_range_slices
from feedlake.operators.totals import with_group_aggregates
from feedlake.schemas import KEY
from feedlake.session import cut_lineage

# Placeholders that feeds emit for a missing id or link. They cannot be used as identifiers.
PLACEHOLDER_IDS = ("", "0")
PLACEHOLDER_LINK = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/?)?\z"

_ITEM = ("source", "id")
_ITEM_SLICE = (*_ITEM, "slice")


def reused_titles(entries: DataFrame) -> DataFrame:
    """Find keys with multiple links, where deduplication drops stories that reuse a headline."""
    entry_struct = F.struct(*POLL_ORDER, "source", "title", "link")
    per_link = (
        with_binary_article_key(entries)
        .groupBy(KEY, "link")
        .agg(F.min(entry_struct).alias("first"), F.max("fetched_at").alias("last_seen"))
    )
    per_key = per_link.groupBy(KEY).agg(
        F.min("first").alias("kept"),
        F.count_if(F.col("link") != "").alias("links"),
        F.max("last_seen").alias("last_seen"),
    )
    retained_link_count = F.when(F.col("kept.link") != "", 1).otherwise(0)
    return with_key_as_text(per_key.filter(F.col("links") >= 2)).select(
        KEY,
        "kept.source",
        "kept.title",
        F.col("kept.link").alias("kept_link"),
        "links",
        (F.col("links") - retained_link_count).alias("dropped_links"),
        F.col("kept.fetched_at").alias("first_seen"),
        "last_seen",
    )


def headline_edits(entries: DataFrame) -> DataFrame:
    """Return every title change between consecutive polls of an item, numbered per item.

    An item is identified by source and publisher id. Edits are detected within range slices of its
    observations; per-slice summaries then supply edits at slice boundaries and the running count.
    """
    entries_with_id = entries.filter(~F.col("id").isin(*PLACEHOLDER_IDS))
    observations = first_per_key(
        entries_with_id.select(*_ITEM, *POLL_ORDER, "title"),
        [*_ITEM, "poll_id"],
        ["feed_pos"],
    )
    titles = cut_lineage(_find_title_changes_per_slice(observations))
    is_slice_start = F.col("step") == 0
    old_title = F.when(is_slice_start, F.col("title_before_slice")).otherwise(
        F.col("title_before")
    )
    return (
        titles.join(_get_slice_start_state(titles), list(_ITEM_SLICE))
        .filter(~is_slice_start | F.col("opens_with_edit"))
        .select(
            *_ITEM,
            (F.col("edits_at_opening") + F.col("step")).cast("int").alias("edit_no"),
            "poll_id",
            F.col("fetched_at").alias("changed_at"),
            old_title.alias("old_title"),
            F.col("title").alias("new_title"),
        )
    )


def _find_title_changes_per_slice(observations: DataFrame) -> DataFrame:
    """Return each slice's first observation as ``step`` 0, followed by its title changes."""
    order_cols = ("fetched_at", "poll_id")
    slice_window = Window.partitionBy(*_ITEM_SLICE).orderBy(*order_cols)
    step = F.row_number().over(slice_window) - 1
    return (
        with_range_slices(observations, _ITEM, order_cols)
        .withColumns({"step": step, "title_before": F.lag("title").over(slice_window)})
        .filter((F.col("step") == 0) | ~F.equal_null("title", "title_before"))
        .withColumn("step", step)
    )


def _get_slice_start_state(titles: DataFrame) -> DataFrame:
    """Return the previous title and running edit count at the start of each slice with edits."""
    slices = titles.groupBy(*_ITEM_SLICE).agg(
        F.min_by("title", "step").alias("first_title"),
        F.max_by("title", "step").alias("last_title"),
        F.max("step").alias("later_edits"),
    )
    item_window = Window.partitionBy(*_ITEM).orderBy("slice")
    title_changed = ~F.equal_null("first_title", "title_before_slice")
    edit_count = F.col("opens_with_edit").cast("int") + F.col("later_edits")
    return (
        slices.withColumn("title_before_slice", F.lag("last_title").over(item_window))
        .withColumn(
            "opens_with_edit", (F.row_number().over(item_window) > 1) & title_changed
        )
        .filter(edit_count > 0)
        .withColumn(
            "edits_at_opening",
            F.sum(edit_count).over(item_window) - F.col("later_edits"),
        )
    )


def article_dwell(
    entries: DataFrame, max_gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Sessionise each article's feed appearances, with time range, poll count and best position.

    A gap longer than ``max_gap`` ends a session; the default exceeds the nightly polling pause.
    Observations are pre-aggregated into time buckets of that length, which cannot span sessions.
    The session id (``stay``) is the number of the session's first bucket.
    """
    key_window = Window.partitionBy(KEY).orderBy("first_seen", "earlier_bucket")
    prev_last_seen = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = F.unix_micros("first_seen") - F.unix_micros(prev_last_seen)
    is_session_start = F.coalesce(
        gap_us > max_gap // timedelta(microseconds=1), F.lit(True)
    )
    is_new_poll = F.isnull("earlier_bucket") | (F.col("earlier_bucket") < F.col("stay"))
    return (
        _count_polls_per_bucket(
            with_binary_article_key(entries), int(max_gap.total_seconds())
        )
        .withColumn("opens_stay", is_session_start)
        .withColumn(
            "stay", F.max(F.when(F.col("opens_stay"), F.col("bucket"))).over(key_window)
        )
        .groupBy(KEY, "stay")
        .agg(
            *_dwell_aggregates(),
            F.sum(F.when(is_new_poll, F.col("polls"))).alias("polls"),
        )
        .select(KEY, "first_seen", "last_seen", "polls", "best_pos")
        .transform(with_key_as_text)
    )


def _count_polls_per_bucket(keyed_entries: DataFrame, bucket_s: int) -> DataFrame:
    """Count each article's polls per time bucket.

    A poll whose rows have different timestamps can span two buckets but must count only once per
    session. Counts are therefore also grouped by ``earlier_bucket``, the poll's previous bucket.
    """
    observations = keyed_entries.select(
        KEY,
        "poll_id",
        time_bucket(F.col("fetched_at"), bucket_s).alias("bucket"),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.col("feed_pos").alias("best_pos"),
    )
    poll_window = Window.partitionBy(KEY, "poll_id").orderBy("bucket")
    return (
        observations.groupBy(KEY, "poll_id", "bucket")
        .agg(*_dwell_aggregates())
        .withColumn("earlier_bucket", F.lag("bucket").over(poll_window))
        .groupBy(KEY, "bucket", "earlier_bucket")
        .agg(*_dwell_aggregates(), F.count("*").alias("polls"))
    )


def _dwell_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("best_pos").alias("best_pos"),
    ]


def story_versions(entries: DataFrame) -> DataFrame:
    """Group article keys into stories: connected components over ids and links shared in a source.

    A story's id is its minimum key. Keys that share an id or link are each connected to the
    minimum key of that group, so the edge count is linear rather than quadratic.
    """
    observations = cut_lineage(
        with_article_key(entries)
        .groupBy(KEY, "source", "id", "link")
        .agg(time_bucket(F.min("fetched_at"), 7 * DAY_S).alias("week"))
    )
    identifier_cols = {
        "id": F.when(~F.col("id").isin(*PLACEHOLDER_IDS), F.col("id")),
        "link": F.when(~F.col("link").rlike(PLACEHOLDER_LINK), F.col("link")),
    }
    identifiers = (
        observations.withColumns(identifier_cols)
        .unpivot([KEY, "source", "week"], list(identifier_cols), "kind", "marker")
        .filter(F.isnotnull("marker"))
    )
    edges = (
        with_group_aggregates(
            identifiers, ["source", "kind", "marker"], spread_by=KEY, b=F.min(KEY)
        )
        .withColumnRenamed(KEY, "a")
        .filter(F.col("a") != F.col("b"))
    )
    components = connected_components(edges, locality=["source", "week"]).toDF(
        KEY, "story_id"
    )
    stories = with_group_aggregates(
        components, ["story_id"], spread_by=KEY, versions=F.count(KEY)
    )
    return (
        observations.select(KEY)
        .distinct()
        .join(stories, KEY, "left")
        .select(
            KEY,
            F.coalesce("story_id", KEY).alias("story_id"),
            F.coalesce("versions", F.lit(1)).alias("versions"),
        )
    )
