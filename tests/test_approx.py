"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.plans import touch_queries as T


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def test_channel_reach_estimates(spark, folder):
    est = {r.channel: (r.touches, r.users_est) for r in T.approx_channel_reach(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/channel_touches.parquet")
    exact = raw.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).collect()
    assert len(est) == len(exact)
    for r in exact:
        touches, users = est[r.channel]
        assert touches == r.n
        if r.u <= 100:
            assert users == r.u
        else:
            assert abs(users - r.u) <= 0.05 * r.u


def test_path_length_quantiles(spark, folder):
    got = {r.converted: r for r in T.approx_path_length_quantiles(spark, folder).collect()}
    lengths = J.journey_stats(T._numbered(spark, folder)).select("converted", "touches").collect()
    for converted in (True, False):
        values = sorted(r.touches for r in lengths if r.converted == converted)
        if not values:
            assert converted not in got
            continue
        row = got[converted]
        assert row.journeys == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            at_most = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert at_most >= q - 0.01 and below <= q + 0.01
