"""The credit rule and the three reports on a hand-worked path table."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.credit import path_weights
from touchcredit.operators import paths as P

# Made-up path rows: times are 10:00 UTC on 1, 2 and 3 January 2024.
DAY1, DAY2, DAY3 = 1704103200000, 1704189600000, 1704276000000
ROWS = [
    ("A=>B=>A", f"{DAY1}=>{DAY1}=>{DAY2}"),
    ("B", f"{DAY2}"),
    ("A=>B=>C=>B", f"{DAY1}=>{DAY2}=>{DAY3}=>{DAY3}"),
    ("singleGoal", "0"),
]


@pytest.fixture()
def paths(spark):
    return spark.createDataFrame(ROWS, "user_pathR string, timeline string")


def test_weights_per_path(spark, paths):
    got = [r.w for r in P.valid_paths(paths).select(path_weights(F.col("channels")).alias("w")).collect()]
    assert got == [[0.25, 0.5, 0.25], [1.0], pytest.approx([1 / 3, 1 / 6, 1 / 3, 1 / 6]), [1.0]]


def _report(reports, name):
    return {(r.channels, r.date): r.shapley_value for r in reports.where(F.col("report") == name).collect()}


def _brute_force_shapley(paths: list[list[str]]) -> dict[str, Fraction]:
    """Permutation Shapley value of the game v(S) = paths using only S."""
    players = sorted({c for p in paths for c in p})
    sets = [frozenset(p) for p in paths]

    def v(s):
        return sum(1 for p in sets if p <= s)

    value = dict.fromkeys(players, Fraction(0))
    perms = list(itertools.permutations(players))
    for order in perms:
        seen = set()
        for c in order:
            before = v(frozenset(seen))
            seen.add(c)
            value[c] += v(frozenset(seen)) - before
    return {c: x / len(perms) for c, x in value.items()}
