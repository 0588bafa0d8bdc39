"""Expressions for tag terms in typed arrays, stored literals and serving columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.literals import literal_dicts
from feedlake.functions.text import folded
from feedlake.schemas import TAG

# Placeholder used in silver for articles without a tag list.
NO_TAG = "No Tag"


def extract_tag_terms(tags: Column) -> Column:
    """Return the non-null terms of a typed tag array, unchanged and in order."""
    return F.array_compact(tags["term"])


def terms_of_literal(tags: Column) -> Column:
    """Extract terms from a stringified tag list. ``None`` terms are kept in position as nulls."""
    tags_with_term = F.filter(
        literal_dicts(tags, TAG), lambda tag: F.map_contains_key(tag, "term")
    )
    return F.transform(tags_with_term, lambda tag: tag["term"])


def first_two_terms(terms: Column) -> dict[str, Column]:
    """Return the ``term1`` and ``term2`` columns, null where there are too few terms."""
    return {"term1": F.get(terms, 0), "term2": F.get(terms, 1)}


def normalise_topics(terms: Column) -> Column:
    """Trim, lowercase and deduplicate terms, dropping null and empty values."""
    return F.array_except(F.transform(terms, folded), F.array(F.lit(""), F.lit(None)))
