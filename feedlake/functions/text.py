"""Text expressions shared by the loads, the models and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing fields in all-text bronze.
MISSING_TEXT = "nan"

# Summaries containing this substring are treated as link markup rather than prose.
LINK_MARKER = "href"


def missing_as_null(text: Column) -> Column:
    """Replace the missing-value placeholder with null."""
    return F.when(text != MISSING_TEXT, text)


def is_blank(text: Column) -> Column:
    """Check whether text is null or empty. Whitespace-only text is not considered blank."""
    return text.isNull() | (text == "")


def is_unusable_summary(summary: Column) -> Column:
    """Check whether a summary is blank or contains link markup, making it unfit for analysis."""
    return is_blank(summary) | summary.contains(LINK_MARKER)


def analysis_text(summary: Column, title: Column) -> Column:
    """Return the sentiment model's input: the summary if usable, otherwise the title."""
    return F.when(is_unusable_summary(summary), title).otherwise(summary)


def folded(text: Column) -> Column:
    """Trim and lowercase text for comparing tags, bylines and labels."""
    return F.lower(F.trim(text))


def words(text: Column, min_length: int = 1) -> Column:
    """Extract a-z tokens from the lowercased text, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[a-z]{{{min_length},}}"), 0)


def extract_unicode_words(text: Column) -> Column:
    """Extract lowercased tokens of Unicode letters and marks, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
