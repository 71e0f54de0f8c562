"""Parquet table access and the normalized touch views built from the source tables.

Every loader takes the folder that holds the tables (``<name>.parquet`` each),
selects only the columns it needs (so the scan reads only those) and keeps
filters on stored columns, where Spark pushes them into the Parquet reader.

The normalized touch schema used by every journey operator is::

    user_id, event_id, ts_ms bigint, channel string, is_conversion boolean

with ``is_conversion`` never null and one row per touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.channels import channel_key, is_goal, is_known_source
from touchcredit.functions.timefmt import ntz_to_epoch_ms

AD_TOUCH_COLUMNS = (
    "event_id",
    "user_id",
    "hit_ms",
    "src",
    "interaction_type",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "profile_id",
    "ga_sessioncount",
    "creative_id",
    "ad_id",
    "goal_number",
    "loaded_at",
)

TOUCH_COLUMNS = ("user_id", "event_id", "ts_ms", "channel", "is_conversion")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def channel_touches(spark: SparkSession, tables_dir: str, ts_from: int | None = None, ts_to: int | None = None) -> DataFrame:
    """Channelled touches, one row per touch, unknown conversion read as false.

    Copies share their event_id, so deduplicating on it keeps one row per
    touch; the aggregation behind it combines map-side before the shuffle.
    An optional ``[ts_from, ts_to)`` filter is applied on the stored column and
    reaches the Parquet scan.
    """
    df = read_table(spark, tables_dir, "channel_touches")
    df = _time_filter(df, F.col("ts_ms"), ts_from, ts_to)
    return df.select(
        "user_id",
        "event_id",
        "ts_ms",
        "channel",
        F.coalesce(F.col("is_conversion"), F.lit(False)).alias("is_conversion"),
    ).dropDuplicates(["event_id"])


def channel_touch_rows(spark: SparkSession, tables_dir: str, ts_from: int | None = None, ts_to: int | None = None) -> DataFrame:
    """Stored channelled touch rows in the touch schema, copies included, for
    operators that deduplicate on the event id within their own shuffle."""
    df = _time_filter(read_table(spark, tables_dir, "channel_touches"), F.col("ts_ms"), ts_from, ts_to)
    return df.select(
        "user_id",
        "event_id",
        "ts_ms",
        "channel",
        F.coalesce(F.col("is_conversion"), F.lit(False)).alias("is_conversion"),
    )


def channel_touch_times(spark: SparkSession, tables_dir: str, ts_from: int | None = None, ts_to: int | None = None) -> DataFrame:
    """Stored ``user_id, ts_ms, event_id`` of channelled touches, copies
    included: a cheap superset of the touches for sizing users before
    deduplication."""
    df = read_table(spark, tables_dir, "channel_touches")
    return _time_filter(df, F.col("ts_ms"), ts_from, ts_to).select("user_id", "ts_ms", "event_id")


def _time_filter(df: DataFrame, ts: Column, ts_from: int | None, ts_to: int | None) -> DataFrame:
    if ts_from is not None:
        df = df.where(ts >= F.lit(ts_from))
    if ts_to is not None:
        df = df.where(ts < F.lit(ts_to))
    return df


def event_touches(spark: SparkSession, tables_dir: str, conversion_type: str = "purchase") -> DataFrame:
    """The shared event log as touches: event_type is the channel and one event
    type marks conversions. Identical rows count once; rows missing a user, time
    or type are left out. ``ts`` is a UTC wall time.

    Event ids of this log are not promised unique, so the order of a user's
    touches is (time, event id) with the remaining columns as a final tie-break;
    ``order_columns`` returns that order.
    """
    df = (
        read_table(spark, tables_dir, "events")
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
        .dropDuplicates()
    )
    return df.select(
        "user_id",
        "event_id",
        ntz_to_epoch_ms(F.col("ts")).alias("ts_ms"),
        F.col("event_type").alias("channel"),
        (F.col("event_type") == F.lit(conversion_type)).alias("is_conversion"),
        F.col("value").alias("tie_value"),
        F.col("props").alias("tie_props"),
    )


EVENT_ORDER = ("ts_ms", "event_id", "channel", "tie_value", "tie_props")


def ad_touches(spark: SparkSession, tables_dir: str, ts_from: int | None = None, ts_to: int | None = None) -> DataFrame:
    """Raw ad and site touches as stored (deliveries, not yet deduplicated).

    The optional ``[ts_from, ts_to)`` filter on ``hit_ms`` is applied before
    deduplication, where it reaches the Parquet scan; deliveries of one touch
    share ``hit_ms``, so this keeps or drops all of them together.
    """
    return _time_filter(read_table(spark, tables_dir, "ad_touches"), F.col("hit_ms"), ts_from, ts_to)


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per event_id: its earliest-loaded delivery, all columns unchanged.

    Deliveries of a touch differ only in ``loaded_at``, so the row is the
    touch's values with the smallest ``loaded_at``. ``min_by`` is a partial
    aggregate, so a heavily re-delivered touch is combined map-side.
    """
    cols = [c for c in raw.columns if c != "event_id"]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("loaded_at"))
    return raw.groupBy("event_id").agg(best.alias("_d")).select("event_id", *[F.col(f"_d.{c}").alias(c) for c in cols])
