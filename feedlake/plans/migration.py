"""Migrate string-typed bronze history to the typed bronze layer."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.literals import literal_records
from feedlake.operators.dedupe import unseen
from feedlake.plans.silver import restore_types
from feedlake.schemas import BRONZE, KEY, MEDIA, STRING, TAG, TIMESTAMP, build_schema
from feedlake.sources.layer import Layer

log = logging.getLogger(__name__)

# Keys are not unique in text bronze. Rows are duplicates only if their load times also match.
ROW_KEY = (KEY, "load_date_time")

LIST_ELEMENT_SCHEMAS = {"tags": TAG, "media_content": MEDIA}

LIST_QUARANTINE_SCHEMA = build_schema(
    KEY, "source", load_date_time=TIMESTAMP, tags_text=STRING, media_content_text=STRING
)


class MigrationResult(NamedTuple):
    """Number of rows that a migration appended to typed bronze and to the quarantine."""

    migrated: int
    quarantined: int


def list_quarantine_layer(spark: SparkSession, path: str) -> Layer:
    """Return the quarantine layer that stores the raw text of lists that failed to parse."""
    return Layer(spark, path, LIST_QUARANTINE_SCHEMA)


def parse_text_bronze(text_bronze: DataFrame) -> DataFrame:
    """Parse the string-encoded nulls, dates and lists in text bronze.

    A malformed list becomes null and sets ``unreadable``; its raw text is preserved in
    ``tags_text`` or ``media_content_text``.
    """
    df = restore_types(text_bronze).withColumnsRenamed(
        {name: f"{name}_text" for name in LIST_ELEMENT_SCHEMAS}
    )
    parsed_cols = {
        name: literal_records(F.col(f"{name}_text"), schema)
        for name, schema in LIST_ELEMENT_SCHEMAS.items()
    }
    unparsed_cols = {
        f"{name}_text": F.when(F.isnull(name), F.col(f"{name}_text"))
        for name in LIST_ELEMENT_SCHEMAS
    }
    df = df.withColumns(parsed_cols).withColumns(unparsed_cols)
    return df.withColumn("unreadable", F.coalesce(*unparsed_cols).isNotNull())


def migrate_text_bronze(
    text_bronze: DataFrame, bronze: Layer, quarantine: Layer
) -> MigrationResult:
    """Append distinct rows to typed ``bronze``, flagging and quarantining malformed lists.

    Both writes skip existing rows, so the migration is idempotent and safe to rerun if interrupted.
    """
    distinct_df = text_bronze.distinct()
    malformed_df = (
        parse_text_bronze(text_bronze)
        .filter("unreadable")
        .select(*LIST_QUARANTINE_SCHEMA.names)
    )
    num_quarantined = quarantine.append(
        unseen(malformed_df.distinct(), quarantine.read(), ROW_KEY)
    )
    typed_df = parse_text_bronze(unseen(distinct_df, bronze.read(), ROW_KEY)).select(
        *BRONZE.names, "unreadable"
    )
    result = MigrationResult(
        bronze.append_clustered(typed_df, at_most=text_bronze.count()), num_quarantined
    )
    log.info("bronze: %d text rows migrated, %d with unreadable lists", *result)
    return result
