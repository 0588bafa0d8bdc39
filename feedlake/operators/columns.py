"""Align and flatten DataFrames whose schemas vary between feeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Feed parsers add this parsed copy of the publication time, but the silver layer derives its own.
REDUNDANT_FIELDS = ("published_parsed",)


def named(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, ignoring name case. Missing columns are null."""
    column_lookup = {name.lower(): name for name in df.columns}

    def resolve_column(name: str) -> Column:
        return (
            named(column_lookup[name.lower()])
            if name.lower() in column_lookup
            else F.lit(None)
        )

    return df.select(
        *[resolve_column(f.name).cast(f.dataType).alias(f.name) for f in schema]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns named by joining each field path with "_".

    Arrays are not exploded. Name collisions are resolved by appending underscores.
    """
    df = df.drop(*REDUNDANT_FIELDS)
    used_names = {
        f.name.lower() for f in df.schema if not isinstance(f.dataType, StructType)
    }
    columns = []
    for field in df.schema:
        for name, column in _flatten_struct(
            field.name, named(field.name), field.dataType
        ):
            while name != field.name and name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(column.alias(name))
    return df.select(*columns)


def _flatten_struct(
    name: str, column: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_struct(
                f"{name}_{field.name}", column[field.name], field.dataType
            )
    else:
        yield name, column


def serialize_collections_to_json(df: DataFrame) -> DataFrame:
    """Serialize array and map columns to JSON strings so any relational table can store them."""
    collection_cols = [
        f.name for f in df.schema if isinstance(f.dataType, ArrayType | MapType)
    ]
    return df.withColumns({name: F.to_json(named(name)) for name in collection_cols})
