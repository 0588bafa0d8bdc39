"""Monitoring reports for feed availability, load activity and data freshness."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import (
    DAY_S,
    DEFAULT_ZONE,
    HOUR_S,
    DateRange,
    local_date,
    seconds_between,
    time_bucket,
)
from feedlake.functions.keys import with_binary_article_key
from feedlake.operators.dedupe import deduplicate_entries
from feedlake.operators.slices import with_range_slices
from feedlake.schemas import KEY
from feedlake.sources.documents import is_http_success

# The polling schedule: every half hour from 10:00 to 22:30, local time.
RUN_INTERVAL_S = 1800
FIRST_RUN = time(10, 0)
LAST_RUN = time(22, 30)


def feed_health(responses: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Summarise poll failures, retry recoveries, latency and volume per feed and local date."""
    is_success = is_http_success(F.col("status"))
    polls = responses.groupBy("source", "poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count("*").alias("attempts"),
        F.count_if(is_success).alias("successes"),
        F.count("elapsed_ms").alias("timed"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
        F.sum(F.when(is_success, F.length("body"))).alias("body_bytes"),
    )
    successes = F.col("successes")
    return polls.groupBy(
        "source", local_date(F.col("started_at"), zone).alias("poll_date")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(successes == 0).alias("failed_polls"),
        F.count_if((successes > 0) & (successes < F.col("attempts"))).alias(
            "recovered_polls"
        ),
        F.sum("attempts").alias("attempts"),
        F.try_divide(F.sum("elapsed_ms"), F.sum("timed")).alias("mean_elapsed_ms"),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).alias("body_bytes"),
    )


def scheduled_load_counts(
    entries: DataFrame, interval_s: int = RUN_INTERVAL_S
) -> DataFrame:
    """Count the articles extracted, appended and skipped per scheduled run and feed.

    Assumes bronze starts empty. Articles are attributed to their first run, avoiding a replay.
    """
    run_cols = ("run_start", "source")
    run_start = F.timestamp_seconds(
        time_bucket(F.col("fetched_at"), interval_s) * interval_s
    )
    entries = entries.withColumn("run_start", run_start)
    extracted = (
        with_binary_article_key(entries)
        .groupBy(*run_cols, "poll_id")
        .agg(F.count_distinct(KEY).alias("extracted"))
        .groupBy(*run_cols)
        .agg(F.count("*").alias("polls"), F.sum("extracted").alias("extracted"))
    )
    appended = (
        deduplicate_entries(entries, *run_cols)
        .groupBy(*run_cols)
        .agg(F.count("*").alias("appended"))
    )
    counts = extracted.join(appended, list(run_cols), "left").fillna({"appended": 0})
    return counts.withColumn("skipped", F.col("extracted") - F.col("appended"))


def loads_per_day(layer_df: DataFrame) -> DataFrame:
    """Count a stored layer's rows and loads per load date and source."""
    return layer_df.groupBy("load_date", "source").agg(
        F.count("*").alias("cnt"),
        F.count_distinct("load_date_time").alias("loads"),
        F.min("load_date_time").alias("first_load"),
        F.max("load_date_time").alias("last_load"),
    )


def missed_runs(
    registry: DataFrame,
    responses: DataFrame,
    now: datetime | None = None,
    days: int = 8,
    first_run: time = FIRST_RUN,
    last_run: time = LAST_RUN,
    interval_s: int = RUN_INTERVAL_S,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count missed and failed scheduled runs per registered feed and day.

    Feeds retain only their latest items, so stories may have been lost during these gaps.
    Every feed has a row for each of the last ``days`` local days, including today. A run is
    counted only if its interval has ended by ``now``.
    """
    now = (now or datetime.now(UTC)).astimezone(ZoneInfo(zone))
    first, last, current = (
        (t.hour * HOUR_S + t.minute * 60) // interval_s
        for t in (first_run, last_run, now)
    )
    dates = [now.date() - timedelta(days_ago) for days_ago in range(days)]
    in_period = DateRange(dates[-1], dates[0]).contains_instant(
        F.col("fetched_at"), zone
    )
    is_today = F.col("poll_date") == now.date()
    local_s = F.unix_seconds(F.from_utc_timestamp("fetched_at", zone))
    runs = (
        responses.filter(in_period)
        .groupBy(
            "source",
            local_date(F.col("fetched_at"), zone).alias("poll_date"),
            F.floor(F.pmod(local_s, F.lit(DAY_S)) / interval_s).alias("run"),
        )
        .agg(F.bool_or(is_http_success(F.col("status"))).alias("answered"))
        .filter(~is_today | (F.col("run") < current))
    )
    is_scheduled = F.col("run").between(first, last)
    actual = runs.groupBy("source", "poll_date").agg(
        F.count_if(is_scheduled & F.col("answered")).alias("answered_runs"),
        F.count_if(is_scheduled & ~F.col("answered")).alias("failed_runs"),
        F.count_if(~is_scheduled).alias("unscheduled_runs"),
    )
    expected = registry.select("source", F.explode(F.lit(dates)).alias("poll_date"))
    runs_due = F.when(is_today, len(range(first, min(current, last + 1)))).otherwise(
        last - first + 1
    )
    counts = expected.join(actual, ["source", "poll_date"], "left").fillna(0)
    return counts.withColumn(
        "missed_runs", runs_due - F.col("answered_runs") - F.col("failed_runs")
    )


def source_freshness(
    registry: DataFrame,
    news: DataFrame,
    now: datetime | None = None,
    stale_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Report each source's registration, freshness (fresh, stale or never) and longest load gap."""
    state = (
        F.when(F.isnull("last_load"), "never")
        .when(
            F.col("last_load") < F.lit((now or datetime.now(UTC)) - stale_after),
            "stale",
        )
        .otherwise("fresh")
    )
    registered = registry.select("source", F.lit(True).alias("registered"))
    joined = registered.join(_compute_load_gaps(news), "source", "full").fillna(
        {"registered": False}
    )
    return joined.withColumn("state", state)


def _compute_load_gaps(news: DataFrame) -> DataFrame:
    """Compute each source's last load and longest gap, within range slices and then across them."""
    loaded_at = F.col("load_date_time")
    loads = with_range_slices(
        news.select("source", loaded_at).distinct(), ["source"], ["load_date_time"]
    )
    prev_load = F.lag(loaded_at).over(
        Window.partitionBy("source", "slice").orderBy(loaded_at)
    )
    slices = (
        loads.withColumn("gap", seconds_between(prev_load, loaded_at))
        .groupBy("source", "slice")
        .agg(
            F.min(loaded_at).alias("first"),
            F.max(loaded_at).alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    prev_slice_end = F.lag("last").over(Window.partitionBy("source").orderBy("slice"))
    return (
        slices.withColumn(
            "gap", F.greatest("gap", seconds_between(prev_slice_end, F.col("first")))
        )
        .groupBy("source")
        .agg(F.max("last").alias("last_load"), F.max("gap").alias("longest_gap_s"))
    )
