"""Schema definitions for the input tables and every stored layer."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# The content key that identifies an article in every layer.
KEY = "unique_id"

# The scalar fields that RSS items and Atom entries have in common.
ENTRY_FIELDS = ("title", "link", "id", "summary", "published", "author")

SENTIMENTS = ("positive", "negative", "neutral")


def build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema of nullable columns: ``string_columns`` followed by ``typed_columns``."""
    columns = dict.fromkeys(string_columns, STRING) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(
    schema: StructType, *string_columns: str, **typed_columns: DataType
) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(
        schema.fields + build_schema(*string_columns, **typed_columns).fields
    )


TAG = build_schema("term", "scheme", "label")
MEDIA = build_schema("url", "medium", "type", "width", "height")

# The columns that an incremental load compares to find unprocessed rows.
TIMESTAMPED_KEYS = build_schema(KEY, load_date_time=TIMESTAMP)

FEED_REGISTRY = build_schema("source", "url")

FEED_RESPONSES = build_schema(
    response_id=LONG,
    poll_id=LONG,
    source=STRING,
    url=STRING,
    fetched_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
    error=STRING,
    body=BINARY,
)

FEED_ENTRIES = build_schema(
    "source",
    *ENTRY_FIELDS,
    poll_id=LONG,
    feed_pos=LONG,
    fetched_at=TIMESTAMP,
    tags=ArrayType(TAG),
    media_content=ArrayType(MEDIA),
    title_detail=build_schema("type", "language", "base"),
    author_detail=build_schema("name", "email"),
    extras=STRING,
)

# Legacy bronze schema, with every feed field stored as a string: lists are Python literals,
# missing values are "nan" and the load date format is dd-MM_yyyy.
TEXT_BRONZE = build_schema(
    KEY,
    "source",
    *ENTRY_FIELDS,
    "tags",
    "media_content",
    load_date_time=TIMESTAMP,
    load_date=STRING,
)

BRONZE = build_schema(
    KEY,
    "source",
    *ENTRY_FIELDS,
    tags=ArrayType(TAG),
    media_content=ArrayType(MEDIA),
    load_date_time=TIMESTAMP,
    load_date=DATE,
)

SILVER = build_schema(
    KEY,
    "source",
    *ENTRY_FIELDS,
    "tags",
    "media_content",
    load_date_time=TIMESTAMP,
    load_date=DATE,
    pub_date=TIMESTAMP,
    term1=STRING,
    term2=STRING,
    transform_date=DATE,
)

GOLD = extend_schema(SILVER, "text_for_analysis", "sentiment", score=DOUBLE)

_PUBLISHED = build_schema(
    KEY,
    "source",
    "title",
    "link",
    "summary",
    "author",
    "media_content",
    pub_date=TIMESTAMP,
    pubdate=DATE,
    load_date_time=TIMESTAMP,
    load_date=DATE,
    term1=STRING,
    term2=STRING,
)

# The serving table schema, as created by the initial publish.
SERVING = extend_schema(
    _PUBLISHED,
    transform_date=DATE,
    text_for_analysis=STRING,
    sentiment=STRING,
    score=DOUBLE,
)

# The serving columns that dashboards and reports read.
NEWS_DATA = extend_schema(_PUBLISHED, "sentiment", score=DOUBLE)

SENTIMENT_LABELS = build_schema(
    label_id=LONG, source=STRING, passage=STRING, label=STRING
)

TONE_WEIGHTS = build_schema("token", w_positive=INT, w_negative=INT, w_neutral=INT)
