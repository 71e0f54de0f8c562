"""Paths and dates beyond the usual: very long ones, stray line ends, far years."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.sql import register_sql_functions
from touchcredit.functions.timefmt import format_bucket
from touchcredit.operators import paths as P
from touchcredit.plans.path_queries import path_length_profile

SCHEMA = "user_pathR string, timeline string"


def test_a_path_of_a_hundred_thousand_touches_is_credited(spark):
    n = 100_000
    path, times = "=>".join(f"c{i % 700}" for i in range(n)), "=>".join(map(str, range(n)))
    table = spark.createDataFrame([(path, times), ("a=>b=>a", "1=>2=>3")], SCHEMA)
    total = P.touch_credits(P.valid_paths(table)).groupBy("channels").agg(F.sum("shapley_value").alias("v"))
    credit = {r.channels: r.v for r in total.collect()}
    assert credit["c0"] == pytest.approx(1 / 700)
    assert credit["a"] == pytest.approx(0.5)
    names = register_sql_functions(spark)
    table.createOrReplaceTempView("long_paths")
    sums = spark.sql(f"SELECT aggregate({names['credit']}(user_pathR, '=>'), 0D, (a, x) -> a + x) AS s FROM long_paths").collect()
    assert [r.s for r in sums] == pytest.approx([1, 1])
    short = spark.sql(f"SELECT {names['credit']}('a=>b=>a=>', '=>') AS w").first().w
    assert short == [0.25, 0.5, 0.25]


def test_a_time_that_ends_in_a_line_end_is_a_fault(spark):
    rows = P.parse_paths(spark.createDataFrame([("a", "1\n"), ("a=>b", "1=>2\n")], SCHEMA)).collect()
    assert [r.error for r in rows] == ["bad_time", "bad_time"]


def test_years_after_9999_keep_their_digits(spark):
    row = spark.range(1).select(format_bucket(F.lit(1704103200000000), "day").alias("d"), format_bucket(F.lit(0), "day").alias("e")).first()
    assert row.d == "55970-11-18" or row.d.startswith("5597") and len(row.d) == 11
    assert row.e == "1970-01-01"
    names = register_sql_functions(spark)
    assert spark.sql(f"SELECT {names['dates']}('1704103200000000', '=>', 'day')[0] AS d").first().d == row.d


def test_single_goal_with_trailing_separators_has_no_touches(spark, scratch):
    rows = [("singleGoal=>", "0=>"), ("singleGoal", "5")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/journey_paths.parquet")
    assert {r.touches: r.paths for r in path_length_profile(spark, scratch).collect()} == {0: 1, 1: 1}
