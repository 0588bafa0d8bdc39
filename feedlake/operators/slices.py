"""Range partitioning for ordered processing of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each group by ``order_by``, adding an increasing ``slice`` ID.

    A window partitioned by group and slice processes at most about one partition of rows. A second
    window, over one summary row per slice, can then handle slice boundaries. Small groups are
    rarely split. Unlike fixed time buckets, the boundaries adapt to the data, so they can also
    split a burst of rows with the same timestamp.

    Boundaries are sampled and vary between evaluations. Truncate the lineage before reusing
    anything derived from them.
    """
    sliced_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    # This replaces the window's own shuffle, which could hash several slices to one partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced_df.repartitionById(num_partitions, "slice")
