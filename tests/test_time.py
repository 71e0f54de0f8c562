"""Date buckets at every grain and reporting-window bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.timefmt import format_all_buckets, format_bucket, local_date_ms, normalize_grain, window_bounds

T = 1704146707089  # 2024-01-01 22:05:07.089 UTC

EXPECTED = {
    "UTC": ["2024", "2024-01", "2024-01-01", "2024-01-01:22", "2024-01-01:22-05", "2024-01-01:22-05-07", "2024-01-01:22-05-07=089"],
    "Europe/Moscow": ["2024", "2024-01", "2024-01-02", "2024-01-02:01", "2024-01-02:01-05", "2024-01-02:01-05-07", "2024-01-02:01-05-07=089"],
    "+03:00": ["2024", "2024-01", "2024-01-02", "2024-01-02:01", "2024-01-02:01-05", "2024-01-02:01-05-07", "2024-01-02:01-05-07=089"],
}


@pytest.mark.parametrize("tz", sorted(EXPECTED))
def test_all_grains(spark, tz):
    row = spark.range(1).select(*[c.alias(g) for g, c in format_all_buckets(F.lit(T), tz).items()]).first()
    assert list(row) == EXPECTED[tz]


def test_grain_names(spark):
    assert normalize_grain("MiliSecond") == "millisecond"
    assert normalize_grain("DAY") == "day"
    with pytest.raises(ValueError):
        normalize_grain("week")


def test_formatting_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2024-03-10 02:30 UTC wall time does not exist in New York.
        row = spark.range(1).select(format_bucket(F.lit(1710037800000), "minute").alias("m")).first()
        assert row.m == "2024-03-10:02-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_negative_and_zero_times(spark):
    row = spark.range(1).select(format_bucket(F.lit(0), "millisecond").alias("a"), format_bucket(F.lit(-1), "millisecond").alias("b")).first()
    assert row.a == "1970-01-01:00-00-00=000"
    assert row.b == "1969-12-31:23-59-59=999"


def test_window_bounds():
    assert window_bounds("2024-01-05", "2024-01-10", "2024-01-25") == (1704402000000, 1704834000000, 1706130000000)
    assert window_bounds("2024-01-10", "2024-01-10", "2024-01-25")[0] == 1704834000000
    for bad in (("2024-01-10", "2024-01-25", "2024-01-25"), ("2024-01-11", "2024-01-10", "2024-01-25")):
        with pytest.raises(ValueError):
            window_bounds(*bad)
    for text in ("2024-02-30", "24.01.2024", " 2024-01-01", "2024-01-01x"):
        with pytest.raises(ValueError):
            local_date_ms(text)


def test_out_of_calendar_time_gives_null(spark):
    row = spark.range(1).select(format_bucket(F.lit(9_000_000_000_000_000_000), "day").alias("d")).first()
    assert row.d is None


def test_largest_time_with_offset_gives_null(spark):
    row = spark.range(1).select(format_bucket(F.lit(9_223_372_036_854_775_807), "day", "+03:00").alias("d")).first()
    assert row.d is None
