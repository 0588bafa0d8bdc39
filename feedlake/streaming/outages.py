"""Detect feed outages and recoveries from the stream of fetch attempts.

A *run* is a sequence of consecutive failures for one source, plus the success that ends it, if
any. Merging adjacent runs is associative, so attempts are first merged within range slices, and
only the runs at slice boundaries are merged per source. This avoids sorting all attempts of a
high-volume source in one task, as per-source streaming state would require.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.slices import with_range_slices
from feedlake.schemas import LONG, STRING, TIMESTAMP, build_schema
from feedlake.sources.documents import is_http_success
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.runner import Runner

_FAILURE_RUN_SCHEMA = build_schema(
    first_response_id=LONG,
    source=STRING,
    started_at=TIMESTAMP,
    last_failure_at=TIMESTAMP,
    failures=LONG,
    recovered_at=TIMESTAMP,
)

_ORDER_COLUMNS = ("started_at", "first_response_id")


@dataclass(frozen=True)
class FeedOutages:
    """Tracks runs of at least ``min_failures`` consecutive failed attempts, stored at ``path``.

    Batches must arrive in ``fetched_at`` order. Shorter runs that are still open are also stored,
    because the next batch may extend them, but are filtered out by :meth:`read`.
    """

    spark: SparkSession
    path: str
    min_failures: int = 3

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, _FAILURE_RUN_SCHEMA, key=("first_response_id",)
        )

    def start(self, responses_df: DataFrame, runner: Runner) -> StreamingQuery:
        """Start the streaming query over fetch attempts. Response bodies are not read."""
        attempts_df = responses_df.select(
            "response_id", "source", "fetched_at", "status"
        )
        return runner.maintain(self._table, attempts_df, self.apply_batch)

    def read(self) -> DataFrame:
        """Return one row per outage. ``recovered_at`` is null for ongoing outages."""
        return self._table.read().filter(F.col("failures") >= self.min_failures)

    def apply_batch(self, attempts_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of attempts into the stored runs, unless it was already applied."""
        is_success = is_http_success(F.col("status"))
        fetched_at = F.col("fetched_at")
        attempt_runs_df = attempts_df.select(
            F.col("response_id").alias("first_response_id"),
            "source",
            fetched_at.alias("started_at"),
            F.when(~is_success, fetched_at).alias("last_failure_at"),
            (~is_success).cast("long").alias("failures"),
            F.when(is_success, fetched_at).alias("recovered_at"),
        )
        # A run bounded by successes on both sides within its slice cannot be extended.
        is_complete = (F.col("run") > 0) & F.isnotnull("recovered_at")
        slice_runs_df = (
            _merge_consecutive_runs(
                with_range_slices(attempt_runs_df, ["source"], _ORDER_COLUMNS),
                ["source", "slice"],
            )
            .filter(~is_complete | (F.col("failures") >= self.min_failures))
            .select(
                *_FAILURE_RUN_SCHEMA.names,
                F.when(is_complete, F.col("first_response_id")).alias("apart"),
            )
        )
        open_runs_df = self._table.read().filter(F.isnull("recovered_at"))
        combined_df = slice_runs_df.unionByName(open_runs_df, allowMissingColumns=True)
        runs_df = _merge_consecutive_runs(combined_df, ["source", "apart"]).filter(
            F.col("failures") > 0
        )
        self._table.commit(runs_df, f"batch-{batch_id}")


def _merge_consecutive_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive runs up to each success, numbering the results in ``run``."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(*_ORDER_COLUMNS)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs_df.withColumn("run", F.count("recovered_at").over(preceding_window))
        .groupBy(*group_cols, "run")
        .agg(
            F.min(F.struct(*_ORDER_COLUMNS)).alias("first"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .select("*", "first.*")
        .drop("first")
    )
