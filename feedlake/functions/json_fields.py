"""Extract field paths from free-form JSON, whose arbitrary nesting rules out a fixed schema."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake.schemas import STRING


def leaf_paths(json_text: Column) -> Column:
    """Return the distinct dotted paths of a JSON object's non-null leaves.

    Arrays count as leaves, and empty objects have none. Null, invalid or non-object JSON yields
    an empty array.
    """
    return F.pandas_udf(_extract_leaf_paths_batch, ArrayType(STRING))(json_text)


def _extract_leaf_paths_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_extract_leaf_paths)


def _extract_leaf_paths(text: str | None) -> list[str]:
    try:
        document = json.loads(text, parse_int=str, parse_constant=_reject_constant)
    except (TypeError, ValueError, RecursionError):
        return []
    paths = set()
    stack = [("", document)] if isinstance(document, dict) else []
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
            elif value is not None:
                # JSON allows lone surrogates, which cannot be encoded as UTF-8.
                paths.add(f"{prefix}{name}".encode(errors="replace").decode())
    return sorted(paths)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
