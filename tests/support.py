"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_rows(df)]


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(query)).to_pylist()


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return Parquet paths relative to ``table_dir``, skipping hidden paths that readers ignore."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {path for path in files if not any(part[0] in "._" for part in path.parts)}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match as multisets on ``actual``'s columns, with a tolerance for floats."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    for left, right in zip(_sort_rows(actual, columns), _sort_rows(expected, columns)):
        mismatches = {
            column: (a, b)
            for column, a, b in zip(columns, left, right)
            if not _values_equal(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches!r:.600} in {left!r:.600}"


def _sort_rows(rows: list[dict], columns: list[str]) -> list[list]:
    def sort_key(values: list) -> tuple:
        non_float_keys = [
            repr(value) for value in values if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in values if isinstance(value, float)]

    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted(
        ([normalize(row[column]) for column in columns] for row in rows), key=sort_key
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
