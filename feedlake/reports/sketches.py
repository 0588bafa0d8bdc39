"""Approximate distinct counts and quantiles using compact, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import DateRange
from feedlake.reports.dashboards import explode_periods
from feedlake.reports.publishers import with_load_lag
from feedlake.schemas import KEY

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

LAG_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def daily_headline_sketches(news: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog sketch of article keys per source and publication date.

    Sketches merge without double counting, so sketches from later loads can be appended.
    """
    keyed = news.filter(F.isnotnull(KEY))
    # Hash the key first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(KEY), SKETCH_BITS)
    return keyed.groupBy("source", "pubdate").agg(sketch.alias("sketch"))


def estimate_headlines(
    sketches: DataFrame, periods: Mapping[str, DateRange]
) -> DataFrame:
    """Estimate distinct headlines per period and source. A null source marks the period total."""
    return (
        explode_periods(sketches, periods)
        .groupingSets([["period", "source"], ["period"]], "period", "source")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("headlines"))
    )


def lag_quantiles(news: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 load lag in seconds per source. A null source marks the total.

    Each estimate is an observed lag within ``rank_error`` of the target rank.
    """
    quantiles = F.percentile_approx(
        "lag_s", list(LAG_QUANTILES.values()), int(1 / rank_error)
    )
    lags = (
        with_load_lag(news)
        .rollup("source")
        .agg(F.count("*").alias("cnt"), quantiles.alias("q"))
    )
    columns = [
        F.col("q")[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    return lags.select("source", "cnt", *columns)
