"""Credit per channel and conversion day, emitted once a day closes.

Touches stream in with an event-time lateness limit. Spark's watermark (the
largest event time seen minus the limit) drives two things:

- ``dropDuplicatesWithinWatermark`` drops repeated deliveries and every row
  older than the watermark, keeping only the state of the last ``lateness`` of
  event time;
- a UTC day is *closed* once the watermark passes its end. No row that can
  still arrive can change the journeys converting on a closed day: an accepted
  row is not older than the watermark, hence later than every conversion of
  the closed day, and a touch only changes journeys that end after it.

Each micro-batch is merged into a journey store
(:mod:`touchcredit.streaming.journey_store`) whose derived table holds credit
per user, channel and conversion day. After the merge, credit of days that
closed since the last emission is written to ``<store>/closed_days``, one
partition per day (dynamic overwrite, so a replayed batch writes the same
partitions again). The conversion day is the UTC day of the converting touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit.functions.timefmt import MS_PER_DAY
from touchcredit.operators import journeys as J
from touchcredit.operators.sequence import number_touches
from touchcredit.session import leave_mark, marks
from touchcredit.streaming.journey_store import current_rows, merge_touches
from touchcredit.streaming.touch_stream import CHANNEL_TOUCH_SCHEMA

DEFAULT_LATENESS = "2 days"
CREDIT_SCHEMA = "user_id bigint, channels string, conv_day_no bigint, shapley_value double"
_LATENESS_MS = {"day": MS_PER_DAY, "hour": 3_600_000, "minute": 60_000, "second": 1000}


def lateness_ms(lateness: str) -> int:
    """Milliseconds of a lateness limit written as ``<n> <unit>``."""
    n, unit = lateness.split()
    return int(n) * _LATENESS_MS[unit.rstrip("s")]


def conversion_day_credit_of(touches: DataFrame) -> DataFrame:
    """Converted-journey credit per user, channel and UTC conversion day of whole users' touches."""

    def credited(numbered: DataFrame) -> DataFrame:
        rows = J.credit_rows(J.select_journeys(J.mark_paths(numbered), True), grain=None)
        day = F.floor(F.col("conversion_ms") / F.lit(MS_PER_DAY)).alias("conv_day_no")
        return rows.groupBy("user_id", "channels", day).agg(F.sum("shapley_value").alias("shapley_value"))

    return number_touches(touches, then=credited)


def _progress(spark: SparkSession, store: str) -> tuple[int | None, int | None]:
    """The newest touch time so far and the last day emitted. Both only ever grow, so each
    step leaves a mark of its own and the largest one holds."""
    steps = [tuple(map(int, name.split("_"))) for name in marks(spark, f"{store}/progress")]
    return max(steps, default=(None, None))


def _emit_closed_days(spark: SparkSession, store: str, batch_max: int | None, lateness: int) -> None:
    max_ts, emitted = _progress(spark, store)
    if batch_max is not None:
        max_ts = batch_max if max_ts is None else max(max_ts, batch_max)
    if max_ts is None:
        return
    # Days whose end is at or before the watermark are closed.
    closed_through = (max_ts - lateness) // MS_PER_DAY - 1
    if emitted is None or closed_through > emitted:
        credit = current_rows(spark, store, "conversion_day_credit", CREDIT_SCHEMA).where(F.col("conv_day_no") <= closed_through)
        if emitted is not None:
            credit = credit.where(F.col("conv_day_no") > emitted)
        out = credit.groupBy("channels", "conv_day_no").agg(F.sum("shapley_value").alias("shapley_value")).select(
            "channels",
            F.date_from_unix_date(F.col("conv_day_no").cast("int")).cast("string").alias("conversion_day"),
            "shapley_value",
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("conversion_day").parquet(
            f"{store}/closed_days"
        )
        emitted = closed_through
    leave_mark(spark, f"{store}/progress", f"{max_ts}_{emitted}")


def start_watermarked_credit(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream touch files with a lateness limit, keeping the journey store
    current and emitting closed days' credit; stops when the available files
    are done."""
    store = store_dir.rstrip("/")
    late_ms = lateness_ms(lateness)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        touches = batch.drop("event_time")
        newest, _ = _progress(session, store)
        if newest is not None:
            # Spark drops late rows by the watermark of the batch before; days close by
            # the newest touch so far, so rows are held to that limit here.
            touches = touches.where(F.col("ts_ms") >= newest - late_ms)
        touches = touches.persist()
        batch_max = touches.agg(F.max("ts_ms")).first()[0]
        merge_touches(session, store, touches, {"conversion_day_credit": conversion_day_credit_of})
        touches.unpersist()
        _emit_closed_days(session, store, batch_max, late_ms)

    stream = (
        spark.readStream.schema(CHANNEL_TOUCH_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def closed_day_credit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Credit per channel and conversion day of every day closed so far."""
    path = f"{store_dir.rstrip('/')}/closed_days"
    schema = "channels string, shapley_value double, conversion_day string"
    return spark.read.schema(schema).parquet(path).select("channels", "conversion_day", "shapley_value")
