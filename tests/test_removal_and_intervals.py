"""Credit by removal and credit intervals against plain statements of both, and spellings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from touchcredit.operators.intervals import credit_intervals, resampled_totals
from touchcredit.operators.journeys import mark_paths
from touchcredit.operators.spellings import replaced_spellings, respell
from touchcredit.plans import touch_queries as T

SCHEMA = "user_id bigint, event_id bigint, ts_ms bigint, channel string, is_conversion boolean"


def _journeys(rows):
    """(channels of the path, converted) of every journey."""
    users = defaultdict(list)
    for user, event, ts, channel, conversion in {tuple(r) for r in rows}:
        users[user].append((ts, event, channel, bool(conversion)))
    for touches in users.values():
        path = []
        for _, _, channel, conversion in sorted(touches):
            path.append(channel)
            if conversion:
                yield path[:-1] or ["singleGoal"], True
                path = []
        if path:
            yield path[:-1] or ["singleGoal"], False


def _removal_by_steps(journeys):
    """Removal effects from the chance of success, which is followed step by step until it settles."""
    steps = defaultdict(lambda: defaultdict(int))
    for path, converted in journeys:
        walk = [None, *path, converted]
        for a, b in zip(walk, walk[1:], strict=False):
            steps[a][b] += 1
    names = [s for s in steps if s is not None]

    def chance(removed):
        value = defaultdict(float, {True: 1.0})
        for _ in range(3000):
            value.update({a: sum(n * value[b] for b, n in to.items() if b != removed) / sum(to.values()) for a, to in steps.items()})
        return value[None]

    whole = chance("no such channel")
    return {c: 1 - chance(c) / whole for c in names}


def test_intervals_hold_the_stated_share_of_resamples(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = T.user_channel_credit(spark, folder).collect()
    users = sorted({r.user_id for r in spark.read.parquet(f"{folder}/channel_touches.parquet").select("user_id").collect()})
    place = {u: i for i, u in enumerate(users)}
    own = defaultdict(lambda: np.zeros(len(users)))
    for r in rows:
        own[r.channels][place[r.user_id]] = r.shapley_value
    drawn = np.random.default_rng(11).multinomial(len(users), np.full(len(users), 1 / len(users)), 4000)
    found = {r.channels: r for r in T.credit_intervals(spark, folder).collect()}
    assert found.keys() == own.keys()
    for channel, r in found.items():
        totals = drawn @ own[channel]
        assert r.shapley_value == pytest.approx(own[channel].sum())
        near = 1e-9 * max(1, r.high)
        assert (totals <= r.low + near).mean() >= 0.005 and (totals < r.low - near).mean() <= 0.05
        assert (totals <= r.high + near).mean() >= 0.95 and (totals < r.high - near).mean() <= 0.995


def test_near_amounts_drawn_as_one_change_little(spark, monkeypatch):
    amounts = np.random.default_rng(5).random(3000) + 0.01
    credit = spark.createDataFrame([(i, "A", float(x)) for i, x in enumerate(amounts)], "user_id long, channels string, shapley_value double")
    exact = resampled_totals(np.ones(3000, int), amounts, 5000, 2000, 1)
    monkeypatch.setattr("touchcredit.operators.intervals.EXACT_USERS", 100)
    row = credit_intervals(credit, 5000).first()
    assert row.shapley_value == pytest.approx(amounts.sum())
    assert (row.low, row.high) == pytest.approx((exact[49], exact[1949]), rel=0.01)
    assert credit_intervals(credit.limit(0), 0).count() == 0


def test_spellings(spark):
    rows = ["Searchco", "searchco ", "searchco", "searchco", " SEARCHCO\n", "null", "", None, "NULL", "null ", "é", "é", " ", "\t"]
    touches = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "event_id long, tag_a string, tag_b string")
    tags = ["tag_a", "tag_b"]
    replaced = replaced_spellings(touches, tags)
    after = respell(touches, replaced, tags)
    found = {r.event_id: r.tag_a for r in after.collect()}
    assert [found[i] for i in range(len(rows))] == [*["searchco"] * 5, "null", "", None, "NULL", "NULL", "é", "é", "\t", "\t"]
    assert after.columns == touches.columns and replaced_spellings(after, tags).count() == 0
