"""Queries that fetch and parse feeds and normalise their entry fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import __version__
from feedlake.functions.dates import local_date, publication_time
from feedlake.functions.tags import (
    NO_TAG,
    first_two_terms,
    extract_tag_terms,
    terms_of_literal,
)
from feedlake.functions.text import missing_as_null
from feedlake.operators.columns import flatten, serialize_collections_to_json
from feedlake.plans.bronze import check_documents, extract_articles
from feedlake.plans.recovery import recovered_entries
from feedlake.schemas import ENTRY_FIELDS, KEY
from feedlake.session import new_scratch_path, spread
from feedlake.sources import polling
from feedlake.sources.documents import read_entries
from feedlake.sources.layer import quarantine_layer
from feedlake.sources.tables import read_table


def fetch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged polls of registered feeds with the retry policy; return one row per fetch."""
    fetcher = polling.Fetcher(
        polling.ReplayTransport(), user_agent=f"feedlake/{__version__}"
    )
    polls = polling.logged_polls(
        read_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "feed_registry"),
        fetcher.attempts,
    )
    responses = polling.poll_feeds(polls, fetcher, new_scratch_path(spark, "landing"))
    return polling.fetch_outcomes(responses)


def feed_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's outcome and entry count, and quarantine corrupt documents."""
    output_dir = new_scratch_path(spark, "documents")
    quarantine = quarantine_layer(spark, f"{output_dir}/quarantine")
    responses = read_table(spark, data_dir, "feed_responses")
    return check_documents(responses, quarantine, f"{output_dir}/report")


def recover_corrupt_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and repair corrupt feed documents; return one row per recovered entry."""
    output_dir = new_scratch_path(spark, "documents")
    quarantine = quarantine_layer(spark, f"{output_dir}/quarantine")
    check_documents(
        read_table(spark, data_dir, "untidy_responses"),
        quarantine,
        f"{output_dir}/report",
    )
    return _select_entry_columns(recovered_entries(spread(quarantine.read())))


def parse_rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid RSS documents into one row per item."""
    responses = spread(read_table(spark, data_dir, "feed_responses"))
    return _select_entry_columns(read_entries(responses, root="rss"))


def parse_atom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid Atom documents into one row per entry."""
    responses = spread(read_table(spark, data_dir, "feed_responses"))
    return _select_entry_columns(read_entries(responses, root="feed"))


def extract_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's distinct articles with their key and fetch timestamp."""
    articles = extract_articles(spread(read_table(spark, data_dir, "feed_responses")))
    return articles.select(
        "response_id",
        KEY,
        "feed_pos",
        "source",
        *ENTRY_FIELDS,
        "load_date_time",
        "load_date",
    )


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the struct columns of polled entries and serialise arrays to JSON."""
    nested_columns = ("title_detail", "author_detail", "tags", "media_content")
    entries = read_table(spark, data_dir, "feed_entries")
    entries = entries.select(
        "poll_id", "feed_pos", "source", *ENTRY_FIELDS, *nested_columns
    )
    return serialize_collections_to_json(flatten(entries))


def parse_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each polled entry's ``published`` string into a timestamp and a local date."""
    entries = read_table(spark, data_dir, "feed_entries").select(
        "poll_id", "feed_pos", "published"
    )
    parsed = entries.distinct().withColumn(
        "pub_date", publication_time(F.col("published"))
    )
    return parsed.withColumn("pubdate", local_date(F.col("pub_date")))


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled entry's first two tag terms, term count and a default for null tags."""
    entries = read_table(spark, data_dir, "feed_entries")
    entries = entries.select(
        "poll_id", "feed_pos", extract_tag_terms(F.col("tags")).alias("terms")
    )
    derived_columns = {
        "tag_default": F.when(F.isnull("terms"), NO_TAG),
        **first_two_terms(F.col("terms")),
        "term_count": F.coalesce(F.array_size("terms"), F.lit(0)),
    }
    return entries.withColumns(derived_columns).drop("terms").distinct()


def tag_terms_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two terms from tag lists stored in bronze as Python literal strings."""
    rows = read_table(spark, data_dir, "bronze_rows")
    rows = rows.select(
        KEY, "load_date_time", missing_as_null(F.col("tags")).alias("tags")
    )
    rows = rows.distinct().withColumn("terms", terms_of_literal(F.col("tags")))
    return (
        rows.withColumns(first_two_terms(F.col("terms")))
        .fillna({"tags": NO_TAG})
        .drop("terms")
    )


def _select_entry_columns(entries: DataFrame) -> DataFrame:
    def compact(field_path: str) -> Column:
        return F.coalesce(F.array_compact(field_path), F.array())

    arrays = [
        compact("tags.term").alias("terms"),
        compact("media_content.url").alias("media_urls"),
    ]
    return entries.select("response_id", "feed_pos", "source", *ENTRY_FIELDS, *arrays)
