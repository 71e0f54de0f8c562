"""Heavy users are cut up, and the work on all others doesn't grow by that."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from touchcredit.operators.sequence import number_touches


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.touchcredit.hotRows": "5", "spark.touchcredit.blockRows": "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def _check_last_shuffle(df):
    """Touches of all users meet only once they are credit per channel."""
    above = df._jdf.queryExecution().executedPlan().toString().split("Union")
    assert len(above) > 1
    assert not re.search(r"Exchange hashpartitioning\([^)]*user_id", above[0])


def test_a_user_of_150_000_touches_is_cut_by_default(spark):
    rows = spark.range(150_000).select(
        F.lit(1).cast("long").alias("user_id"), F.col("id").alias("event_id"), F.col("id").alias("ts_ms"), (F.col("id") % 7 == 0).alias("is_conversion")
    )
    sizes = [r["count"] for r in number_touches(rows).groupBy("time_block").count().collect()]
    assert sum(sizes) == 150_000
    assert max(sizes) <= 100_000
