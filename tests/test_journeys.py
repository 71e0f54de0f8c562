"""Journeys, lookback and path rows on a hand-worked touch table, with and
without heavy users split into time blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators.sequence import number_touches

# Made-up touches: (user_id, event_id, ts_ms, channel, is_conversion).
TOUCHES = [
    (1, 1, 10, "A", False),
    (1, 2, 20, "B", True),
    (1, 3, 30, "C", False),
    (1, 4, 40, "A", False),
    (1, 5, 100, "B", False),
    (1, 6, 110, "D", True),
    (1, 7, 120, "D", True),
    (1, 8, 130, "A", False),
    (1, 9, 140, "C", False),
    (2, 10, 150, "A", True),
    (3, 11, 50, "B", False),
    (4, 12, 60, "A", False),
    (4, 13, 100, "B", True),
    (5, 14, 200, "A", False),
    (5, 15, 200, "B", True),
    (5, 16, 200, "C", False),
]
SCHEMA = "user_id bigint, event_id bigint, ts_ms bigint, channel string, is_conversion boolean"

# Settings that split every user with more than two touches into one-touch blocks.
SPLIT_ALL = {"hot_rows": 2, "max_hot_keys": 1000, "block_rows": 1}
SETTINGS = [{}, SPLIT_ALL]


@pytest.fixture()
def touches(spark):
    return spark.createDataFrame(TOUCHES, SCHEMA)


def _paths(marked, converted):
    rows = J.path_strings(J.select_journeys(marked, converted), piece_rows=2).collect()
    return sorted((r.user_id, r.journey_no, r.user_pathR, r.timeline) for r in rows)


@pytest.mark.parametrize("settings", SETTINGS)
def test_paths_with_lookback(touches, settings):
    marked = J.mark_paths(J.trim_lookback(number_touches(touches, start_ms=100, **settings)))
    assert _paths(marked, True) == [
        (1, 0, "C=>A=>B", "30=>40=>100"),
        (1, 1, "singleGoal", "0"),
        (2, 0, "singleGoal", "0"),
        (4, 0, "A", "60"),
        (5, 0, "A", "200"),
    ]
    assert _paths(marked, False) == [(1, 2, "A", "130"), (3, 0, "singleGoal", "0"), (5, 1, "singleGoal", "0")]
    kept = J.mark_paths(J.trim_lookback(number_touches(touches, start_ms=100, **settings)), keep_open_last=True)
    assert [p[2] for p in _paths(kept, False)] == ["A=>C", "B", "C"]


@pytest.mark.parametrize("settings", SETTINGS)
def test_numbering_matches_a_plain_window(touches, settings):
    got = number_touches(touches, **settings).select("user_id", "event_id", "seq_no", "journey_no", "is_last")
    w = Window.partitionBy("user_id").orderBy("ts_ms", "event_id")
    conv = F.col("is_conversion").cast("long")
    want = touches.select(
        "user_id",
        "event_id",
        F.row_number().over(w).alias("seq_no"),
        (F.sum(conv).over(w.rowsBetween(Window.unboundedPreceding, 0)) - conv).alias("journey_no"),
        (F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("ts_ms"), F.desc("event_id"))) == 1).alias("is_last"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("settings", SETTINGS)
def test_journey_table(touches, settings):
    rows = J.journey_table(number_touches(touches, **settings), piece_rows=2).collect()
    got = {(r.user_id, r.journey_no): (r.converted, r.conversion_ms, r.touches, r.event_ids) for r in rows}
    assert got[(1, 0)] == (True, 20, 2, [1, 2])
    assert got[(1, 1)] == (True, 110, 4, [3, 4, 5, 6])
    assert got[(1, 3)] == (False, None, 2, [8, 9])
    assert got[(5, 1)] == (False, None, 1, [16])
    assert len(got) == 9


def test_separator_in_channel_is_an_error(spark):
    # A made-up channel name containing the path separator.
    df = spark.createDataFrame([(1, 1, 1, "a=>b", False), (1, 2, 2, "c", True)], SCHEMA)
    with pytest.raises(Exception, match="separator"):
        J.path_strings(J.select_journeys(J.mark_paths(number_touches(df)), True)).collect()


def test_windowed_credit_totals_conversions_in_period(spark, data_root):
    from touchcredit.plans.touch_queries import windowed_credit_by_channel

    for name in ("sf0.001", "odd"):
        folder = f"{data_root.rstrip('/')}/{name}"
        total = windowed_credit_by_channel(spark, folder).agg(F.sum("shapley_value")).first()[0]
        conversions = (
            spark.read.parquet(f"{folder}/channel_touches.parquet")
            .where("is_conversion AND ts_ms >= 1706734800000 AND ts_ms < 1709240400000")
            .select("event_id")
            .distinct()
            .count()
        )
        assert total == pytest.approx(conversions)
