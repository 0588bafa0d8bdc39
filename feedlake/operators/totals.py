"""Add group aggregates to every row, using a salted join to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's (non-null) group, like ``OVER (PARTITION BY group_cols)``.

    A window sends a whole group to one task. So does joining back to an aggregate, a plan that
    AQE skew join handling does not optimize. This join is salted with a hash of ``spread_by``.
    Aggregates are replicated only to the salts a group uses, so small groups add no overhead.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_aggregates = (
        salted_df.groupBy(*group_cols)
        .agg(
            F.collect_set("_salt").alias("_salts"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(*group_cols, *aggregates, F.explode("_salts").alias("_salt"))
    )
    return salted_df.join(salted_aggregates, [*group_cols, "_salt"]).drop("_salt")
