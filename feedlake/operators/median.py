"""Exact integer medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import join_null_safe

# Each bin spans 2**16 consecutive values, or about 18 hours if the values are seconds.
BIN_BITS = 16


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null count ``cnt`` and the ``median`` at position ceil(cnt / 2).

    A coarse histogram locates the bin containing the median, and only that bin's distinct values
    are sorted. No task sorts or buffers a group's rows.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("weight"))
        .withColumn("bin", F.shiftright(value_col, BIN_BITS))
    )
    histogram = (
        value_counts.groupBy(*group_cols, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("cnt", F.sum("weight").over(Window.partitionBy(*group_cols)))
        .withColumn("position", F.shiftright(F.col("cnt") + 1, 1))
    )
    median_bin = _find_row_at_position(histogram, group_cols, F.col("bin")).drop(
        "weight"
    )
    median_bin_values = join_null_safe(value_counts, median_bin, [*group_cols, "bin"])
    medians = _find_row_at_position(median_bin_values, group_cols, F.col(value_col))
    return medians.select(*group_cols, "cnt", F.col(value_col).alias("median"))


def _find_row_at_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the first row in each group whose cumulative ``weight`` reaches ``position``.

    The returned ``position`` is relative to the start of that row.
    """
    offset = F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    ) - F.col("weight")
    return df.withColumn("position", F.col("position") - offset).filter(
        F.col("position").between(1, F.col("weight"))
    )
