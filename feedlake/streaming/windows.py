"""Sliding-window counts of polled entries and distinct headlines per source."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import DAY_S, HOUR_S, time_bucket
from feedlake.functions.keys import fill_missing_title
from feedlake.schemas import LONG, TIMESTAMP, build_schema
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.runner import Runner

_COUNTS_SCHEMA = build_schema(
    "source", window_end=TIMESTAMP, last_slide_entries=LONG, headlines=LONG
)


@dataclass(frozen=True)
class SourceWindowCounts:
    """Exact counts in windows of ``slides`` steps of ``slide_s`` seconds, stored at ``path``.

    Structured Streaming does not support distinct aggregations, so each entry and each headline
    in a window becomes a small marker row, and the markers are deduplicated and counted. Rows up
    to ``lateness_s`` behind the latest event time are fully counted, and older state is evicted.
    """

    spark: SparkSession
    path: str
    slide_s: int = HOUR_S // 2
    slides: int = 4
    lateness_s: int = 3 * DAY_S

    @property
    def _length_s(self) -> int:
        return self.slides * self.slide_s

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, _COUNTS_SCHEMA, key=("source", "window_end")
        )

    def start(self, entries: DataFrame, runner: Runner) -> StreamingQuery:
        """Start a query over polled entries that commits updated counts after each micro-batch."""
        markers = self._marks(entries)
        counts = (
            markers.mapInArrow(_deduplicate_per_batch, markers.schema)
            .withWatermark("window_end", f"{self.lateness_s + self._length_s} seconds")
            .dropDuplicates()
            .groupBy("source", "window_end")
            .agg(
                F.count("poll_id").alias("last_slide_entries"),
                F.count("headline").alias("headlines"),
            )
        )
        table = self._table
        return runner.maintain(
            table, counts, lambda updates, _: table.commit(updates), "update"
        )

    def read(self) -> DataFrame:
        """Return distinct entry and headline counts per window and source, including open windows."""
        end_s = F.unix_seconds("window_end")
        window_spec = (
            Window.partitionBy("source")
            .orderBy(end_s)
            .rangeBetween(1 - self._length_s, 0)
        )
        return self._table.read().select(
            F.timestamp_seconds(end_s - self._length_s).alias("window_start"),
            "window_end",
            "source",
            F.sum("last_slide_entries").over(window_spec).alias("entries"),
            "headlines",
        )

    def _marks(self, entries: DataFrame) -> DataFrame:
        """Explode entries into markers: 0 for the entry, 1 and up for its headline in each window.

        Entry counts are additive across slides, so an entry only needs a marker in its earliest
        window. Distinct headline counts are not additive.
        """
        is_entry = F.col("mark") == 0
        headline_hash = F.unhex(F.sha2(fill_missing_title(F.col("title")), 256))
        slide_index = time_bucket(F.col("fetched_at"), self.slide_s)
        end_s = (slide_index + F.greatest("mark", F.lit(1))) * self.slide_s
        return (
            entries.withColumn("headline", headline_hash)
            .withColumn("mark", F.explode(F.lit(list(range(self.slides + 1)))))
            .select(
                "source",
                F.timestamp_seconds(end_s).alias("window_end"),
                F.when(is_entry, F.col("poll_id")).alias("poll_id"),
                F.when(is_entry, F.col("feed_pos")).alias("feed_pos"),
                F.when(~is_entry, F.col("headline")).alias("headline"),
            )
        )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which streaming deduplication does not do."""
    for batch in batches:
        markers = pa.Table.from_batches([batch])
        distinct = markers.group_by(markers.column_names, use_threads=False).aggregate(
            []
        )
        yield from distinct.cast(markers.schema).to_batches()
