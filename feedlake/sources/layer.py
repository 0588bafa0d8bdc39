"""Data lake layers, stored as append-only, partitioned Parquet tables."""

from __future__ import annotations

import re
import secrets
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from feedlake import schemas
from feedlake.functions.dates import ALL_DATES, DateRange
from feedlake.operators.columns import conform_to_schema, named
from feedlake.sources.folder import Folder

# Small enough for a single task to write quickly, even if all rows fall in one partition.
SMALL_APPEND_ROWS = 50_000

_FILE_METADATA = schemas.build_schema(
    "file_path", "file_name", file_size=schemas.LONG, row_index=schemas.LONG
)


class AppendOnlyTable(Protocol):
    """Interface for a load target, either a Parquet layer or a database table."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read all stored rows."""

    def append(self, df: DataFrame) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""

    def stamped_keys(self) -> AbstractContextManager[DataFrame]:
        """Provide the stored keys with their ``load_date_time``, for reuse across actions."""

    def notes(self) -> Folder:
        """Return the directory where loads can store optional metadata about the table."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


@dataclass(frozen=True)
class Layer:
    """A Parquet table with Hive-style partitioning. Assumes a single writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the layer's directory exists."""
        return Folder(self.spark, self.path).exists()

    def read(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read all committed rows, or an empty DataFrame if the layer does not exist yet.

        Files are matched to the declared schema by column name, so they may have reordered,
        missing (read as null) or extra columns. A bounded ``dates`` range prunes on the leading
        partition column, so files in other date partitions are never listed.
        """
        return self.read_with_files(dates).drop("_file")

    def stamped_keys(self) -> AbstractContextManager[DataFrame]:
        """Provide the stored keys with their ``load_date_time``.

        The result is not cached, since two Parquet columns are cheap to reread.
        """
        return nullcontext(conform_to_schema(self.read(), schemas.TIMESTAMPED_KEYS))

    def notes(self) -> Folder:
        """Return the auxiliary metadata directory inside the layer, which readers ignore."""
        return Folder(self.spark, f"{self.path}/_notes")

    def read_with_files(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Like :meth:`read`, but add a ``_file`` struct with each row's source file metadata."""
        paths = self._folders(dates)
        if not paths:
            return empty_dataframe(
                self.spark, schemas.extend_schema(self.schema, _file=_FILE_METADATA)
            )
        options = {"basePath": self.path} if self.partition_by else {}
        df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
        df = df.select(
            *map(named, self.schema.names), F.col("_metadata").alias("_file")
        )
        if "source" in self.partition_by:
            # Empty partition values are read back as null, and a source is never null.
            df = df.fillna({"source": ""})
        return df

    def with_fields(self, **columns: DataType) -> Layer:
        """Return a copy with extra schema columns, read as null from files that lack them."""
        return replace(self, schema=schemas.extend_schema(self.schema, **columns))

    def with_all_fields(self, dates: DateRange = ALL_DATES) -> Layer:
        """Return this layer with all undeclared columns in the Parquet footers for ``dates``."""
        paths = self._folders(dates)
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        try:
            merged_schema = reader.parquet(*paths).schema if paths else []
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return self
            raise
        extra_fields = [
            field for field in merged_schema if field.name not in self.schema.names
        ]
        return replace(self, schema=StructType(self.schema.fields + extra_fields))

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files and return the number of rows written."""
        observation = Observation()
        (
            df.observe(observation, F.count("*").alias("rows"))
            .write.mode("append")
            .partitionBy(*self.partition_by)
            # By default all writes share one staging directory, so this commit would pick up
            # files left behind by a crashed write.
            .option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
            )
            .parquet(self.path)
        )
        return observation.get["rows"]

    def append_clustered(self, df: DataFrame, at_most: int) -> int:
        """Append rows that span many partitions, writing few files per partition.

        ``at_most`` is an upper bound on the row count of ``df``. Rebalancing sends each small
        partition to one task and splits the large ones. Small appends are repartitioned instead,
        since rebalancing would leave a single task bottlenecked on file creation.
        """
        if at_most > SMALL_APPEND_ROWS:
            return self.append(df.hint("rebalance", *self.partition_by))
        parallelism = self.spark.sparkContext.defaultParallelism
        return self.append(df.repartition(parallelism, *self.partition_by))

    def _folders(self, dates: DateRange) -> list[str]:
        if dates == ALL_DATES:
            return [self.path] if self.exists() else []
        pattern = re.compile(rf"{self.partition_by[0]}=(\d{{4}}-\d\d-\d\d)")
        matches = filter(
            None, map(pattern.fullmatch, Folder(self.spark, self.path).names())
        )
        return [
            f"{self.path}/{m[0]}" for m in matches if date.fromisoformat(m[1]) in dates
        ]


def bronze_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of raw feed entries, partitioned by load date and source."""
    return Layer(spark, path, schemas.BRONZE, ("load_date", "source"))


def silver_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of articles with a fixed, typed schema, partitioned by processing date."""
    return Layer(spark, path, schemas.SILVER, ("transform_date",))


def gold_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of articles enriched with sentiment, partitioned by processing date."""
    return Layer(spark, path, schemas.GOLD, ("transform_date",))


def serving_layer(spark: SparkSession, path: str) -> Layer:
    """Return the Parquet serving table, for dashboards that query Spark instead of a database."""
    return Layer(spark, path, schemas.SERVING, ("transform_date",))


def quarantine_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of unparseable responses, stored byte for byte for replay."""
    return Layer(spark, path, schemas.FEED_RESPONSES)


@dataclass(frozen=True)
class Lake:
    """The storage layers of one deployment. Each may use its own root path or bucket."""

    bronze: Layer
    silver: Layer
    gold: Layer
    quarantine: Layer

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake with one directory per layer under ``root``."""
        return cls(
            bronze_layer(spark, f"{root}/bronze"),
            silver_layer(spark, f"{root}/silver"),
            gold_layer(spark, f"{root}/gold"),
            quarantine_layer(spark, f"{root}/quarantine"),
        )
