"""Malformed and edge-case path rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import paths as P

# Made-up path rows, each with a different fault or edge case.
ROWS = [
    (None, "1", "null_value"),
    ("A", None, "null_value"),
    ("", "1", "empty"),
    ("=>", "1", "empty"),
    ("A=>B", "1", "length_mismatch"),
    ("A", "x", "bad_time"),
    ("A", "99999999999999999999", "bad_time"),
    ("A=>B", "1=>", "length_mismatch"),
    ("A=>B=>", "1=>2=>", None),
    ("A=>=>B", "1=>2=>3", None),
    ("A", "-5", None),
    ("singleGoal", "0", None),
]


def test_faults(spark):
    df = spark.createDataFrame([r[:2] for r in ROWS], "user_pathR string, timeline string")
    got = [r.error for r in P.parse_paths(df).collect()]
    assert got == [r[2] for r in ROWS]


def test_trailing_separators_and_empty_channels(spark):
    df = spark.createDataFrame([("A=>B=>", "1=>2=>"), ("A=>=>B", "1=>2=>3")], "user_pathR string, timeline string")
    rows = P.valid_paths(df).collect()
    assert rows[0].channels == ["A", "B"] and rows[0].times == [1, 2]
    assert rows[1].channels == ["A", "", "B"]
    weights = P.touch_credits(P.valid_paths(df.limit(1))).select("shapley_value").collect()
    assert [w[0] for w in weights] == [0.5, 0.5]


def test_require_valid_raises(spark):
    df = spark.createDataFrame([("A=>B", "1")], "user_pathR string, timeline string")
    with pytest.raises(Exception, match="length_mismatch"):
        P.require_valid(df).collect()


def test_malformed_rows_keep_their_values(spark):
    df = spark.createDataFrame([r[:2] for r in ROWS], "user_pathR string, timeline string")
    bad = P.malformed_paths(df)
    assert bad.count() == sum(1 for r in ROWS if r[2]) and bad.where(F.col("error").isNull()).count() == 0
