"""JDBC access to the relational serving table."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators.columns import conform_to_schema
from feedlake.schemas import KEY, TIMESTAMPED_KEYS, extend_schema
from feedlake.session import cached, is_local_mode, get_shared_dir
from feedlake.sources.folder import Folder
from feedlake.sources.layer import empty_dataframe

SETTING_PREFIX = "spark.feedlake.jdbc."

# Use a bounded type so the database can compare and index the key.
KEY_TYPE = "VARCHAR(255)"

_TABLE_NAME = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)
_WRITE_TOKEN = "write_token"

# Also compare lengths, because some databases ignore trailing spaces when comparing strings.
_DELETE_DUPLICATE_WRITES = f"""
DELETE FROM {{staging}} AS later WHERE EXISTS (
    SELECT 1 FROM {{staging}} AS kept
    WHERE kept."{KEY}" = later."{KEY}"
      AND LENGTH(kept."{KEY}") = LENGTH(later."{KEY}")
      AND CAST(kept."{_WRITE_TOKEN}" AS CHAR(36)) < CAST(later."{_WRITE_TOKEN}" AS CHAR(36))
)"""


@dataclass(frozen=True)
class DatabaseTable:
    """A table with a ``unique_id`` column in a standard SQL database, such as PostgreSQL.

    ``properties`` holds the JDBC connection properties, including credentials. ``connections``
    limits how many tasks access the database concurrently. Assumes a single writer at a time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = "news_data"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = 1_000_000

    def __post_init__(self):
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"Not a plain table name: {self.name!r}")

    @classmethod
    def from_session(
        cls, spark: SparkSession, name: str = "news_data"
    ) -> DatabaseTable | None:
        """The table at ``spark.feedlake.jdbc.url``, if set. Sibling settings are its properties."""
        properties = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(spark, url, name, properties) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "news_data") -> DatabaseTable:
        """Return a table in a Derby database embedded in the Spark JVM, for local testing."""
        if not is_local_mode(spark):
            raise ValueError(
                "Only its own process can see an embedded database; "
                f"set {SETTING_PREFIX}url to one that all executors can reach"
            )
        shared_dir = urlsplit(get_shared_dir(spark))
        db_path = (
            f"{shared_dir.path}/feedlake-database-{spark.sparkContext.applicationId}"
        )
        if shared_dir.scheme in ("", "file"):
            spark._jvm.System.getProperties().putIfAbsent(
                "derby.stream.error.file", f"{db_path}.log"
            )
        else:
            db_path = f"memory:{db_path}"
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        properties = {"pushDownPredicate": "false"}
        return cls(
            spark, f"jdbc:derby:{db_path};create=true", name, properties, connections=4
        )

    def exists(self) -> bool:
        """Return whether the table is in the catalog. Raises if the database is unreachable."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            schema, _, table = name.rpartition(".")
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), table, None
            )
            # getTables treats "_" as a wildcard, so check for an exact match.
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False

    def create(self, schema: StructType) -> None:
        """Create an empty table with an index on its key. Raises if it already exists."""
        self._create_unindexed(schema)
        self._index_key()

    @contextmanager
    def stamped_keys(self) -> Iterator[DataFrame]:
        """Yield the stored keys with their ``load_date_time``, cached to avoid repeated reads."""
        if not self.exists():
            yield empty_dataframe(self.spark, TIMESTAMPED_KEYS)
            return
        with cached(conform_to_schema(self.read(), TIMESTAMPED_KEYS)) as keys_df:
            yield keys_df

    def notes(self) -> Folder:
        """Return this table's auxiliary metadata directory, under the shared directory."""
        table_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.url} {self.name}").hex
        return Folder(
            self.spark, f"{get_shared_dir(self.spark)}/feedlake-notes-{table_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel by key range. Failures raise rather than return no rows."""
        return self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=_key_range_predicates(self.connections),
            properties={"fetchsize": "10000", **self.properties},
        )

    def append(self, df: DataFrame) -> int:
        """Append rows with unique, non-null keys, conforming them to the table's schema.

        Spark commits each task separately and retries a task whose executor is lost just after
        the commit. Tasks therefore write to a staging table, which is deduplicated and then
        copied to the target. Routine appends use one transaction; backfills use one per key range.
        """
        if not self.exists():
            self.create(df.schema)
        schema = self.read().schema
        staging = replace(self, name=f"{self.name}_{uuid.uuid4().hex[:12]}")
        staging._create_unindexed(extend_schema(schema, _WRITE_TOKEN))
        try:
            # Unlike Spark's seeded uuid(), this differs between attempts of the same task.
            token = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
            staging._insert(conform_to_schema(df, schema), token.alias(_WRITE_TOKEN))
            columns = ", ".join(f'"{name}"' for name in schema.names)
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging.name}"
            return sum(
                self._execute(f"{insert_sql} WHERE {predicate}")
                for predicate in staging._ready_to_move()
            )
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def restore(self, df: DataFrame) -> int:
        """Create the table from an export, preserving duplicate and null keys."""
        self._create_unindexed(df.schema)
        self._insert(df.filter(F.col(KEY).isNotNull()))
        # Spark would bind a null key as the dialect's long-text type, which some databases reject.
        self._insert(df.filter(F.col(KEY).isNull()).drop(KEY))
        stored_count = self._count("COUNT(*)")
        expected_count = df.count()
        if stored_count != expected_count:
            raise RuntimeError(
                f"{self.name} has {stored_count} rows after restoring {expected_count}"
            )
        self._index_key()
        return stored_count

    def _create_unindexed(self, schema: StructType) -> None:
        writer = empty_dataframe(self.spark, schema).write
        writer.option("createTableColumnTypes", f"{KEY} {KEY_TYPE}").jdbc(
            self.url, self.name, "errorifexists", dict(self.properties)
        )

    def _index_key(self) -> None:
        """Create a non-unique index on the key, since restored history contains duplicates."""
        self._execute(f'CREATE INDEX key_{uuid.uuid4().hex} ON {self.name} ("{KEY}")')

    def _insert(self, df: DataFrame, *extra_columns: Column) -> None:
        # Repartition rather than coalesce, so the connection limit doesn't cap upstream parallelism.
        df = df.repartition(self.connections).select("*", *extra_columns)
        df.write.jdbc(
            self.url, self.name, "append", {"batchsize": "5000", **self.properties}
        )

    def _ready_to_move(self) -> list[str]:
        """Deduplicate a staging table and return one key range predicate per transaction."""
        row_count = self._count("COUNT(*)")
        key_count = self._count(f'COUNT(DISTINCT "{KEY}")')
        if row_count > min(key_count, self.rows_per_transaction):
            self._index_key()
        if row_count > key_count:
            self._execute(_DELETE_DUPLICATE_WRITES.format(staging=self.name))
        return _key_range_predicates(math.ceil(key_count / self.rows_per_transaction))

    def _count(self, expression: str) -> int:
        with self._connect() as connection:
            statement = connection.createStatement()
            result_set = statement.executeQuery(f"SELECT {expression} FROM {self.name}")
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, statement: str) -> int:
        with self._connect() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Connect through Spark's connection factory, so drivers passed with --jars are found."""
        jvm = self.spark._jvm
        params = {**self.properties, "url": self.url, "dbtable": self.name}
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(params)
        )
        factory = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection:
            yield connection


def new_scratch_table(spark: SparkSession) -> DatabaseTable:
    """Return a uniquely named table in the configured database, falling back to embedded Derby."""
    name = f"news_data_{uuid.uuid4().hex[:12]}"
    return DatabaseTable.from_session(spark, name) or DatabaseTable.embedded(
        spark, name
    )


def _key_range_predicates(num_ranges: int) -> list[str]:
    """Build predicates that split hexadecimal keys into even ranges and cover every row."""
    key = f'"{KEY}"'
    bounds = [f"'{i * 0x10000 // num_ranges:04x}'" for i in range(1, num_ranges)]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} IS NULL OR {key} < {bounds[0]}",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]
