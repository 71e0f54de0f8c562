"""Merging batches into the journey store in any split gives the same table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from touchcredit.operators import journeys as J
from touchcredit.operators.sequence import number_touches
from touchcredit.streaming import journey_store, touch_stream
from touchcredit.streaming.touch_stream import AD_TOUCH_SCHEMA, CHANNEL_TOUCH_SCHEMA
from touchcredit.streaming.watermarked import closed_day_credit, start_watermarked_credit

from tests.test_journeys import SCHEMA, TOUCHES


def _rows(df):
    return sorted((r.user_id, r.journey_no, r.converted, r.conversion_ms, r.touches, tuple(r.event_ids)) for r in df.collect())


def test_merges_in_any_split_and_repeats(spark, scratch):
    whole = spark.createDataFrame(TOUCHES, SCHEMA)
    want = _rows(J.journey_table(number_touches(whole)))
    # Late touches first, then the rest, then a repeat of the first batch.
    late, early = TOUCHES[8:], TOUCHES[:8]
    store = os.path.join(scratch, "store")
    for batch in (late, early, late):
        journey_store.merge_touches(spark, store, spark.createDataFrame(batch, SCHEMA), buckets=3)
    assert _rows(journey_store.read_journeys(spark, store)) == want


def test_a_merge_that_stops_between_writes_loses_nothing(spark, scratch):
    store = os.path.join(scratch, "store")
    first, second = TOUCHES[:8], TOUCHES[8:]
    journey_store.merge_touches(spark, store, spark.createDataFrame(first, SCHEMA), buckets=3)

    def stop(_touches):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        journey_store.merge_touches(spark, store, spark.createDataFrame(second, SCHEMA), {"journeys": stop}, buckets=3)
    journey_store.merge_touches(spark, store, spark.createDataFrame(second, SCHEMA), buckets=3)
    want = _rows(J.journey_table(number_touches(spark.createDataFrame(TOUCHES, SCHEMA))))
    assert _rows(journey_store.read_journeys(spark, store)) == want


def test_touches_beyond_the_lateness_limit_never_reach_the_store(spark, scratch):
    day = 86_400_000
    source = os.path.join(scratch, "source")
    for i, at in enumerate([20 * day, 2 * day, 19 * day]):
        rows = [(1, i, at, "email", False)]
        spark.createDataFrame(rows, CHANNEL_TOUCH_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = start_watermarked_credit(spark, source, f"{scratch}/store", f"{scratch}/checkpoint")
        query.awaitTermination()
    assert sorted(r.event_id for r in journey_store.read_table(spark, f"{scratch}/store", "touches").collect()) == [0, 2]


def test_a_merge_reads_and_writes_only_its_own_users(spark, scratch):
    """Other users' derived rows are not written, and their row groups not read."""
    many = [(u, u * 10 + k, k, "a", k == 1) for u in range(3_000) for k in (0, 1)]
    journey_store.merge_touches(spark, scratch, spark.createDataFrame(many, SCHEMA), buckets=2)
    late = spark.createDataFrame([(7, 79, 0, "late", False)], SCHEMA)
    journey_store.merge_touches(spark, scratch, late, buckets=2)
    written = spark.read.parquet(f"{scratch}/journeys").where("version = 1").collect()
    assert {r.user_id for r in written} == {7}
    users = late.selectExpr("cast(pmod(xxhash64(user_id), 2) as int) as bucket", "user_id")
    read = journey_store.touches_of(spark, scratch, users)
    plan = read._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(user_id,7)" in scan and "PartitionFilters: [isnotnull(bucket" in scan
    assert sorted(r.event_id for r in read.collect()) == [70, 71, 79]
    current = journey_store.read_journeys(spark, scratch)
    assert current.count() == 3_000
    assert current.where("user_id = 7").first().event_ids == [70, 79, 71]


def test_compacted_rows_are_the_current_ones(spark, scratch):
    first, second = TOUCHES[:8], TOUCHES[8:]
    for batch in (first, second):
        journey_store.merge_touches(spark, scratch, spark.createDataFrame(batch, SCHEMA))
    want = _rows(journey_store.read_journeys(spark, scratch))
    journey_store.compact(spark, scratch, ["journeys"])
    assert _rows(journey_store.read_journeys(spark, scratch)) == want
    journey_store.merge_touches(spark, scratch, spark.createDataFrame(first, SCHEMA))
    assert _rows(journey_store.read_journeys(spark, scratch)) == want


def test_many_users_are_looked_up_by_a_join(spark, scratch, monkeypatch):
    monkeypatch.setattr(journey_store, "MAX_LISTED_USERS", 1)
    for batch in (TOUCHES[8:], TOUCHES[:8]):
        journey_store.merge_touches(spark, scratch, spark.createDataFrame(batch, SCHEMA))
    want = _rows(J.journey_table(number_touches(spark.createDataFrame(TOUCHES, SCHEMA))))
    assert _rows(journey_store.read_journeys(spark, scratch)) == want


def test_a_stream_that_stopped_while_recording_its_progress_resumes(spark, scratch):
    day = 86_400_000
    source = os.path.join(scratch, "source")
    for i, at in enumerate([2 * day, 20 * day]):
        rows = [(1, 2 * i, at, "email", False), (1, 2 * i + 1, at + 1, "email", True)]
        spark.createDataFrame(rows, CHANNEL_TOUCH_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_watermarked_credit(spark, source, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
        # The mark of the last step never came to be.
        newest = max((n for n in os.listdir(f"{scratch}/store/progress") if not n.startswith(".")), key=lambda n: int(n.split("_")[0]))
        os.rename(f"{scratch}/store/progress/{newest}", f"{scratch}/lost{i}")
    rows = [(1, 9, 40 * day, "email", False)]
    spark.createDataFrame(rows, CHANNEL_TOUCH_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    start_watermarked_credit(spark, source, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    closed = {r.conversion_day: r.shapley_value for r in closed_day_credit(spark, f"{scratch}/store").collect()}
    assert closed == {"1970-01-03": 1.0, "1970-01-21": 1.0}


def test_clean_touches_are_read_in_parts_that_do_not_grow(spark, scratch, monkeypatch):
    monkeypatch.setattr(touch_stream, "TASK_DELIVERIES", 10)
    loaded = [datetime(2024, 1, day) for day in (3, 1, 2)]
    for at in loaded:
        rows = [(i, i, i, "ga" if i % 4 else "other", *[None] * 11, at) for i in range(200)]
        touch_stream.merge_deliveries(spark, scratch, spark.createDataFrame(rows, AD_TOUCH_SCHEMA), buckets=2)
    clean = touch_stream.clean_touch_table(spark, scratch)
    assert {(r.event_id, r.loaded_at) for r in clean.collect()} == {(i, loaded[1]) for i in range(200) if i % 4}
    assert clean.count() == 150 and clean.rdd.getNumPartitions() == 40
