"""Column expressions for path strings and the Shapley credit rule.

The credit rule: in a path with ``k`` distinct channels, every touch of a
channel that occurs ``f`` times in the path gets ``1 / k / f``. The weights of a
path sum to 1 and each distinct channel of the path earns ``1 / k`` in total.
This is the exact Shapley value of the game in which a set of channels is worth
the number of paths that use only channels of that set: that game is a sum of
unanimity games, one per path, and each unanimity game splits its unit equally
among its players. No coalition is ever enumerated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.functions.vocabulary import PATH_SEP

# A timeline element is valid when it is an optional minus sign and base-10
# digits whose value fits a bigint.
TIME_ELEMENT_PATTERN = r"^-?[0-9]+\z"

# Path faults, in the order they are checked.
FAULT_NULL = "null_value"
FAULT_EMPTY = "empty"
FAULT_LENGTH = "length_mismatch"
FAULT_TIME = "bad_time"


def _quoted(sep: str) -> str:
    """Regex matching ``sep`` literally."""
    return r"\Q" + sep + r"\E"


def strip_trailing_separators(text: Column, sep: str = PATH_SEP) -> Column:
    """Remove every trailing separator, so ``A=>B=>`` reads as ``A=>B``."""
    return F.regexp_replace(text, "(?:" + _quoted(sep) + r")++\z", "")


def split_path(text: Column, sep: str = PATH_SEP) -> Column:
    """Split a stripped path or timeline string into its elements, keeping
    empty elements inside the string (an empty channel name is a channel)."""
    return F.split(text, _quoted(sep), -1)


def is_time_element(x: Column) -> Column:
    return x.rlike(TIME_ELEMENT_PATTERN) & x.try_cast("bigint").isNotNull()


def _separators(text: Column, sep: str) -> Column:
    """Number of separators in a string, with plain string functions."""
    return (F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))) / F.lit(len(sep))


def path_fault(path: Column, timeline: Column, sep: str = PATH_SEP) -> Column:
    """Name of the first fault of a path row, or null for a valid row.

    Checks run on the whole strings: list lengths compare separator counts,
    and the timeline is checked by one regular expression, with a per-element
    range check only for elements long enough to overflow a bigint.
    """
    p = strip_trailing_separators(path, sep)
    t = strip_trailing_separators(timeline, sep)
    q = _quoted(sep)
    # Possessive groups repeat in a loop; others recurse, and overflow on a long path.
    well_formed = t.rlike(f"^-?[0-9]++(?:{q}-?[0-9]++)*+\\z")
    in_range = ~t.rlike("[0-9]{19}") | F.forall(split_path(t, sep), is_time_element)
    return (
        F.when(path.isNull() | timeline.isNull(), F.lit(FAULT_NULL))
        .when((p == F.lit("")) | (t == F.lit("")), F.lit(FAULT_EMPTY))
        .when(_separators(p, sep) != _separators(t, sep), F.lit(FAULT_LENGTH))
        .when(~(well_formed & in_range), F.lit(FAULT_TIME))
    )


def path_channels(path: Column, sep: str = PATH_SEP) -> Column:
    return split_path(strip_trailing_separators(path, sep), sep)


def path_times(timeline: Column, sep: str = PATH_SEP) -> Column:
    """Timeline elements as bigints; only meaningful on rows without a fault."""
    return F.transform(split_path(strip_trailing_separators(timeline, sep), sep), lambda x: x.cast("bigint"))


def distinct_count(channels: Column) -> Column:
    return F.size(F.array_distinct(channels))


def path_weights(channels: Column) -> Column:
    """Credit of every touch of a path, in path order: ``1 / k / f``."""
    k = distinct_count(channels)
    return F.transform(F.arrays_zip(occurrences(channels).alias("f"), F.array_repeat(k, F.size(channels)).alias("k")), lambda x: F.lit(1.0) / x["k"] / x["f"])


# Up to this many touches, comparing all of them is cheaper than sorting.
_SHORT_PATH = 64


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def occurrences(channels: Column) -> Column:
    """For every touch of a path, how often its channel occurs in the path.

    A long path is sorted by channel, so its runs of equal channels give the counts
    without comparing each touch with all others.
    """

    def counted(touches: Column) -> Column:
        n = F.size(touches)
        first = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(touches, i - 1)["c"] != F.get(touches, i)["c"]))

        def lengths(starts: Column) -> Column:
            run = F.transform(starts, lambda at, j: F.coalesce(F.get(starts, j + 1), n) - at)
            return F.flatten(F.transform(run, lambda size: F.array_repeat(size, size)))

        in_order = F.sort_array(F.zip_with(touches, _bind(first, lengths), lambda x, f: F.struct(x["i"].alias("i"), f.alias("f"))))
        return F.transform(in_order, lambda x: x["f"])

    def short(path: Column) -> Column:
        return F.transform(path, lambda c: F.size(path) - F.size(F.array_remove(path, c)))

    by_channel = F.sort_array(F.transform(channels, lambda c, i: F.struct(c.alias("c"), i.alias("i"))))
    return F.when(F.size(channels) <= _SHORT_PATH, _bind(channels, short)).otherwise(_bind(by_channel, counted))
