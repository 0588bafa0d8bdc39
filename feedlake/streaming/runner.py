"""Read a landing directory as a stream and run streaming jobs over it."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlake.sources.folder import Folder
from feedlake.sources.versioned import VersionedTable

HALF_HOURLY = "30 minutes"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir`` or its subdirectories.

    ``max_batch_bytes`` splits a backlog into multiple micro-batches, oldest files first.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class Runner:
    """Runs a job at the trigger interval ``every`` or, if unset, once over the available data.

    The checkpoint and the job's tables are coupled: to start from scratch, reset both.
    ``partitions`` sets the number of state partitions for the checkpoint's lifetime. It defaults
    to the session's shuffle partitions, which are sized for backfills, not half-hourly batches.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. A crash may replay a batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # The query copies the session config on start, so the override can be reverted afterwards.
        conf = stream_df.sparkSession.conf
        original_partitions = conf.get(_PARTITIONS_SETTING)
        conf.set(_PARTITIONS_SETTING, self.partitions or original_partitions)
        try:
            return writer.start(checkpointLocation=self.checkpoint)
        finally:
            conf.set(_PARTITIONS_SETTING, original_partitions)

    def maintain(
        self,
        table: VersionedTable,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Like :meth:`start`, but fail if ``table`` was filled under another checkpoint.

        A new checkpoint counts batches and state from zero, and would corrupt the table silently.
        """

        def claim_table_and_process(batch_df: DataFrame, batch_id: int) -> None:
            metadata = Folder(batch_df.sparkSession, self.checkpoint).read_text(
                "metadata"
            )
            table.claim(json.loads(metadata)["id"])
            process_batch(batch_df, batch_id)

        return self.start(stream_df, claim_table_and_process, mode)
