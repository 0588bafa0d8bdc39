"""Deduplicate rows by key and filter out keys that already exist in a table."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.keys import with_binary_article_key, with_key_as_text
from feedlake.operators.broadcast import fits_broadcast
from feedlake.operators.columns import named
from feedlake.schemas import KEY

# Sort orders for feed entries across polls. Loads keep the first entry when deduplicating.
POLL_ORDER = ("fetched_at", "poll_id", "feed_pos")
DOCUMENT_ORDER = ("fetched_at", "response_id", "feed_pos")
FETCH_ORDER = ("fetched_at", "poll_id", "source", "feed_pos")


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, with optional aggregates over all its rows.

    Uses an aggregation instead of a window, so each task reduces even a hot key to one row
    before the shuffle. Ties are broken by row content, which keeps the result deterministic
    across task retries, unless the schema contains maps or variants.
    """
    return _deduplicate_by_key(F.min, F.min_by, df, key_cols, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the last row per key."""
    return _deduplicate_by_key(F.max, F.max_by, df, key_cols, order_by, aggregates)


def _deduplicate_by_key(
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order_by)
    row = F.struct(*[named(name) for name in df.columns if name not in key_cols])
    if re.search(r":(array<)*(map<|variant)", df.schema.simpleString()):
        # Maps and variants are not orderable, so ties are broken arbitrarily.
        selected_row = agg_by_fn(row, sort_key)
    else:
        selected_row = agg_fn(F.struct(sort_key, row.alias("row")))["row"]
    deduplicated_df = df.groupBy(*key_cols).agg(
        selected_row.alias("_chosen"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return deduplicated_df.select(*key_cols, "_chosen.*", *aggregates)


def deduplicate_entries(entries: DataFrame, *cols: str | Column) -> DataFrame:
    """Return the key and ``cols`` of the first polled entry for each article."""
    # Project early, because the optimizer cannot prune columns inside the aggregate.
    keyed_df = with_binary_article_key(entries).select(
        KEY, F.struct(*POLL_ORDER).alias("_seen"), *cols
    )
    return with_key_as_text(first_per_key(keyed_df, [KEY], ["_seen"]).drop("_seen"))


def nulls_last(*col_names: str) -> list[Column]:
    """Build ascending, nulls-last sort expressions for :func:`first_per_key`."""
    return [expr for name in col_names for expr in (F.col(name).isNull(), F.col(name))]


def unseen(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a left anti join.

    Only the keys of ``existing_df`` are read, and they are deduplicated before the shuffle. Null
    keys match nothing, unlike with ``NOT IN``, where a single null would filter out every row.
    """
    return df.join(
        existing_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )


def get_existing_keys(batch: DataFrame, history: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``history`` keys needed to deduplicate a ``batch`` of at most ``max_rows`` rows.

    For a small batch, its keys are broadcast so that history is scanned but never shuffled. For
    a large backlog, all history keys are returned. The ``known`` flag lets callers use a single
    aggregation over both sides instead of an aggregation and a join.
    """
    if fits_broadcast(max_rows):
        history = history.join(F.broadcast(batch.select(KEY)), KEY, "left_semi")
    return history.select(KEY, F.lit(True).alias("known"))


def filter_new_against_history(
    articles: DataFrame, history: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``articles`` whose key is not in ``history``.

    ``max_rows`` is an upper bound on the number of articles; see :func:`get_existing_keys`.
    """
    return unseen(articles, get_existing_keys(articles, history, max_rows))
