"""DataFrame operators over touch tables: reporting window, missing values,
channel keys, conversion tags and per-user order.

Each takes a DataFrame and returns one; they compose with
``DataFrame.transform``::

    keyed = (raw.transform(filter_window, "2024-01-20", "2024-02-01", "2024-03-01", ts="hit_ms")
                .transform(build_channel, "session")
                .transform(tag_conversions, ["3"]))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.channels import channel_key, is_goal, is_missing
from touchcredit.functions.timefmt import window_bounds
from touchcredit.operators.sequence import number_touches


def filter_window(
    df: DataFrame, hold: str, start: str, finish: str, tz: str = "+03:00", ts: str = "ts_ms"
) -> DataFrame:
    """Touches with ``hold <= ts < finish``, the dates being local midnights
    in ``tz``; ``start`` is checked to lie in the window (``hold <= start <
    finish``). The filter is on the stored column, so it reaches the scan."""
    lo, _, hi = window_bounds(hold, start, finish, tz)
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def flag_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_missing`` for each column: null, empty or the text ``null``."""
    return df.withColumns({f"{c}_missing": is_missing(F.col(c)) for c in cols})


def build_channel(df: DataFrame, depth: str, name: str = "channel") -> DataFrame:
    """Add the channel key at ``depth``; a touch from an unknown source fails
    the job (quarantine those first)."""
    return df.withColumn(name, channel_key(depth))


def tag_conversions(df: DataFrame, targets: Sequence[str], goal: str = "goal_number") -> DataFrame:
    """Add ``is_conversion``: the goal equals one of ``targets`` exactly."""
    return df.withColumn("is_conversion", is_goal(F.col(goal), tuple(targets)))


def order_touches(touches: DataFrame) -> DataFrame:
    """Add ``seq_no``, each touch's position from 1 in its user's (time, event
    id) order, with heavy users split across tasks."""
    return number_touches(touches).select(*touches.columns, "seq_no")
