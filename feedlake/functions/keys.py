"""Content-based article keys that make every load idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import MISSING_TEXT
from feedlake.schemas import KEY


def fill_missing_title(title: Column) -> Column:
    """Replace a null title with "nan" so that it does not produce a null key."""
    return F.coalesce(title, F.lit(MISSING_TEXT))


def article_key(title: Column, source: Column) -> Column:
    """Return the hex SHA-256 of the concatenated title and source.

    No normalisation or separator is used, for compatibility with existing keys. An edited
    headline therefore counts as a new article, while a reused one counts as a duplicate.
    """
    return F.sha2(F.concat(fill_missing_title(title), source), 256)


def with_article_key(entries_df: DataFrame) -> DataFrame:
    """Add ``unique_id``, derived from the ``title`` and ``source`` columns."""
    return entries_df.withColumn(KEY, article_key(F.col("title"), F.col("source")))


def with_binary_article_key(entries_df: DataFrame) -> DataFrame:
    """Add ``unique_id`` as 32 bytes. Hashes do not compress, so this halves their shuffle cost."""
    return entries_df.withColumn(
        KEY, F.unhex(article_key(F.col("title"), F.col("source")))
    )


def with_key_as_text(rows: DataFrame) -> DataFrame:
    """Convert the key from :func:`with_binary_article_key` back to its stored hex format."""
    return rows.withColumn(KEY, F.lower(F.hex(KEY)))
