"""Blocks of heavy users: even in rows whatever the touches' spread over time."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchcredit.operators.sequence import number_touches

ROWS, TARGET = 20_000, 250


def _numbered(spark, ts_ms):
    rows = spark.range(ROWS).select(
        F.lit(1).cast("long").alias("user_id"),
        F.col("id").alias("event_id"),
        ts_ms.cast("long").alias("ts_ms"),
        F.lit("a").alias("channel"),
        (F.col("id") % 7 == 0).alias("is_conversion"),
    )
    return number_touches(rows, hot_rows=1_000, block_rows=TARGET)


def _check(numbered):
    rows = numbered.select("event_id", "seq_no", "journey_no", "time_block").collect()
    # Ids rise with time here, so a touch's place is its id.
    assert all(r.seq_no == r.event_id + 1 and r.journey_no == (r.event_id + 6) // 7 for r in rows)
    sizes = {}
    for r in rows:
        sizes[tuple(r.time_block)] = sizes.get(tuple(r.time_block), 0) + 1
    assert sum(sizes.values()) == ROWS
    assert max(sizes.values()) <= 2 * TARGET
    assert len(sizes) <= 3 * ROWS / TARGET


def test_a_burst_is_cut_finely(spark):
    quiet = F.col("id") * 1_000_000
    _check(_numbered(spark, F.when(F.col("id") < 1_000, quiet).otherwise(F.lit(10**9) + F.col("id"))))


def test_a_crowded_millisecond_splits_only_itself(spark):
    _check(_numbered(spark, F.when(F.col("id") < 15_000, F.col("id") * 1_000).otherwise(F.lit(15_000_000))))
