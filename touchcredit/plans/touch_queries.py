"""Queries over channelled touches (``channel_touches``) and the shared event log.

Journey queries share one plan shape: stored touch rows are numbered per user
by the skew-safe ordered scan, which drops copies inside its one shuffle of
touch rows (on user and time block), and credit and journey facts are then
aggregates per journey. See :mod:`touchcredit.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.timefmt import MS_PER_DAY, format_all_buckets, local_date_ms, window_bounds
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators.intervals import credit_intervals as intervals
from touchcredit.operators.removal import removal_credit
from touchcredit.operators.sequence import number_touches
from touchcredit.sources.tables import (
    EVENT_ORDER,
    channel_touch_rows,
    channel_touch_times,
    channel_touches,
    event_touches,
    read_table,
)

# The standard reporting window: lookback floor, period start, period end, as
# local dates at +03:00.
STANDARD_WINDOW = ("2024-01-20", "2024-02-01", "2024-03-01")
STANDARD_TZ = "+03:00"

# Size parameter of the HyperLogLog sketches of distinct users: 2^14 slots,
# about 0.8% relative standard error; small sets are counted exactly while the
# sketch still lists its entries.
REACH_LG_K = 14
# Accuracy parameter of the approximate percentiles: rank error <= 1/accuracy.
QUANTILE_ACCURACY = 10_000


def _numbered(spark: SparkSession, tables_dir: str, start_ms: int | None = None, window: tuple[int, int] | None = None) -> DataFrame:
    """Channelled touches numbered per user; copies are dropped inside the
    numbering's own shuffle."""
    lo, hi = window if window else (None, None)
    return number_touches(
        channel_touch_rows(spark, tables_dir, lo, hi),
        start_ms=start_ms,
        stats=channel_touch_times(spark, tables_dir, lo, hi),
        dedupe_by="event_id",
    )


def _marked(spark: SparkSession, tables_dir: str, keep_open_last: bool = False) -> DataFrame:
    return J.mark_paths(_numbered(spark, tables_dir), keep_open_last)


def order_user_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each touch's position from 1 in its user's (time, event id) order."""
    return _numbered(spark, tables_dir).select("user_id", "event_id", "seq_no")


def segment_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per journey with its outcome, conversion time, size and touches."""
    return J.journey_table(_numbered(spark, tables_dir))


def converted_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path rows of converted journeys, without the converting touch."""
    return J.path_strings(J.select_journeys(_marked(spark, tables_dir), True))


def open_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path rows of users' open journeys, without their last touch."""
    return J.path_strings(J.select_journeys(_marked(spark, tables_dir), False))


def open_paths_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path rows of users' open journeys with all their touches."""
    return J.path_strings(J.select_journeys(_marked(spark, tables_dir, keep_open_last=True), False))


def trim_lookback(spark: SparkSession, tables_dir: str, start: str = STANDARD_WINDOW[1], tz: str = STANDARD_TZ) -> DataFrame:
    """Touches of the period from ``start`` plus the non-converting run leading
    into it."""
    start_ms = local_date_ms(start, tz)
    return J.trim_lookback(_numbered(spark, tables_dir, start_ms=start_ms)).select("user_id", "event_id", "ts_ms")


def journey_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted journeys' touch counts and time from first touch to conversion."""
    stats = J.journey_stats(_numbered(spark, tables_dir)).where("converted")
    return stats.select(
        "user_id",
        "journey_no",
        "touches",
        "first_ms",
        "conversion_ms",
        (F.col("conversion_ms") - F.col("first_ms")).alias("duration_ms"),
    )


def journey_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted journeys and their touches per UTC day of conversion."""
    stats = J.journey_stats(_numbered(spark, tables_dir)).where("converted")
    day = F.date_from_unix_date(F.floor(F.col("conversion_ms") / F.lit(MS_PER_DAY)).cast("int"))
    return stats.groupBy(day.alias("conversion_day")).agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("touches").cast("long").alias("touches")
    )


def user_journey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: touches, conversions, touches after the last conversion, span."""
    n = _numbered(spark, tables_dir)
    return n.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("is_conversion")).alias("conversions"),
        F.count_if(F.col("journey_no") == F.col("user_conversions")).alias("open_touches"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )


def channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: distinct users, distinct touches, conversions."""
    t = channel_touches(spark, tables_dir)
    return t.groupBy("channel").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("is_conversion")).alias("conversions"),
    )


def approx_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: exact stored rows and an approximate distinct-user count.

    One pass with no deduplication: HyperLogLog sketches merge map-side, so
    the shuffle carries one small sketch per channel and partition. The
    sketches are mergeable, so per-day or per-partition sketches could be
    stored and combined later without rescanning touches.
    """
    raw = read_table(spark, tables_dir, "channel_touches")
    return raw.groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", REACH_LG_K)).cast("long").alias("users_est"),
    )


def approx_path_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of journey length, converted and open."""
    stats = J.journey_stats(_numbered(spark, tables_dir))
    q = F.percentile_approx("touches", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = stats.groupBy("converted").agg(F.count(F.lit(1)).alias("journeys"), q.alias("_q"))
    return out.select(
        "converted",
        "journeys",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def open_journey_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit per channel over open journeys, each without its last touch."""
    rows = J.credit_rows(J.select_journeys(_marked(spark, tables_dir), False), grain=None)
    return R.credit_by_channel(rows)


def converted_credit_rows(spark: SparkSession, tables_dir: str, grain: str | None = "day") -> DataFrame:
    """Credit rows of converted journeys (see :func:`journeys.credit_rows`)."""
    return J.credit_rows(J.select_journeys(_marked(spark, tables_dir), True), grain=grain)


def user_channel_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and channel: credit over the user's converted journeys and the
    number of those journeys the channel appears in."""
    rows = converted_credit_rows(spark, tables_dir, grain=None)
    return rows.groupBy("user_id", "channels").agg(
        F.sum("shapley_value").alias("shapley_value"), F.count_distinct("journey_no").alias("journeys")
    )


def windowed_credit_by_channel(
    spark: SparkSession,
    tables_dir: str,
    window: tuple[str, str, str] = STANDARD_WINDOW,
    tz: str = STANDARD_TZ,
) -> DataFrame:
    """Credit per channel for conversions in a reporting period, with lookback.

    Touches are limited to ``[hold, finish)`` at the scan; each user's history
    is then cut at the period start, keeping the non-converting run before it.
    """
    hold, start, finish = window_bounds(*window, tz=tz)
    numbered = _numbered(spark, tables_dir, start_ms=start, window=(hold, finish))
    marked = J.mark_paths(J.trim_lookback(numbered))
    return R.credit_by_channel(J.credit_rows(J.select_journeys(marked, True), grain=None))


def bucket_touch_times(spark: SparkSession, tables_dir: str, tz: str = STANDARD_TZ) -> DataFrame:
    """Every touch time formatted at each of the seven report grains."""
    t = channel_touches(spark, tables_dir)
    buckets = format_all_buckets(F.col("ts_ms"), tz)
    return t.select("event_id", "ts_ms", *[c.alias(g) for g, c in buckets.items()])


def events_purchase_credit(spark: SparkSession, tables_dir: str, conversion_type: str = "purchase") -> DataFrame:
    """Credit per event type, treating the event log as touches and one event
    type as the conversion."""
    numbered = number_touches(event_touches(spark, tables_dir, conversion_type), order=EVENT_ORDER)
    rows = J.credit_rows(J.select_journeys(J.mark_paths(numbered), True), grain=None)
    return R.credit_by_channel(rows)


def channel_set_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted and open journeys per set of channels, and the share that converted."""
    sets = J.channel_sets(_marked(spark, tables_dir))
    counted = sets.groupBy("channel_set", "set_size").agg(
        F.count_if("converted").alias("converted"), F.count_if(~F.col("converted")).alias("open")
    )
    return counted.withColumn("conversion_rate", F.col("converted") / (F.col("converted") + F.col("open")))


def markov_removal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions split among channels by what would be lost without each of them,
    learned from converted and open journeys alike."""
    return removal_credit(_marked(spark, tables_dir))


def credit_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley credit per channel with a 95% interval over resampled users."""
    rows = converted_credit_rows(spark, tables_dir, grain=None)
    by_user = rows.groupBy("user_id", "channels").agg(F.sum("shapley_value").alias("shapley_value")).checkpoint()
    users = read_table(spark, tables_dir, "channel_touches").select("user_id").distinct().count()
    return intervals(by_user, users)
