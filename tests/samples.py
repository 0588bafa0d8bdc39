"""Builders for sample feed entries and responses used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from feedlake.schemas import FEED_ENTRIES
from tests.support import create_df, utc

MORNING = utc(2024, 2, 7, 4, 30)


def make_poll_rows(*titles: str | None, poll_id: int = 1, **overrides) -> list[dict]:
    """Build one entry row per title for a single poll. The source defaults to "alpha"."""
    base_row = {
        "poll_id": poll_id,
        "source": "alpha",
        "fetched_at": MORNING,
    } | overrides
    return [
        base_row | {"feed_pos": i, "title": title} for i, title in enumerate(titles)
    ]


def create_poll_df(spark: SparkSession, *titles: str | None, **overrides) -> DataFrame:
    return create_df(spark, FEED_ENTRIES, make_poll_rows(*titles, **overrides))


def rss(*titles: str) -> bytes:
    items = "".join(f"<item><title>{title}</title></item>" for title in titles)
    return f"<rss><channel>{items}</channel></rss>".encode()


def response(response_id: int, body: bytes | None = None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "poll_id": response_id,
        "source": "alpha",
        "url": "https://alpha.example/feed",
        "fetched_at": MORNING,
        "status": 200,
        "body": body,
    } | overrides
