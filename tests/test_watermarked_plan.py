"""Credit by conversion day needs one pass over the touches of a batch's users."""

from __future__ import annotations

from touchcredit.streaming.watermarked import conversion_day_credit_of

SCHEMA = "user_id bigint, event_id bigint, ts_ms bigint, channel string, is_conversion boolean"
DAY = 86_400_000


def test_touches_are_numbered_once(spark, scratch):
    rows = [(1, 1, 0, "a", False), (1, 2, DAY, "b", True), (1, 3, 2 * DAY, "b", True), (1, 4, 3 * DAY, "c", False)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/touches")
    credit = conversion_day_credit_of(spark.read.parquet(f"{scratch}/touches"))
    assert credit._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {tuple(r) for r in credit.select("channels", "conv_day_no", "shapley_value").collect()} == {("a", 1, 1.0), ("singleGoal", 2, 1.0)}
