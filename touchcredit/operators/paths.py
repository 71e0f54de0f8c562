"""Path tables: validation, parsing and per-touch credit.

A path table has two text columns, ``user_pathR`` (channels joined by ``=>``)
and ``timeline`` (epoch-ms touch times joined by ``=>``). Every row is one path
and is processed on its own, so everything here is a narrow, row-local
projection with no shuffle; only the reports aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.credit import (
    distinct_count,
    occurrences,
    path_channels,
    path_fault,
    path_times,
    split_path,
    strip_trailing_separators,
)
from touchcredit.functions.timefmt import bucket_key
from touchcredit.functions.vocabulary import PATH_SEP


def parse_paths(paths: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Every row with its fault (``error``, null when valid) and, for valid
    rows, ``channels`` (array<string>) and ``times`` (array<bigint>).

    Trailing separators are stripped from both values before splitting;
    faults in order: ``null_value``, ``empty``, ``length_mismatch``,
    ``bad_time``.
    """
    fault = path_fault(F.col("user_pathR"), F.col("timeline"), sep)
    return (
        paths.select("user_pathR", "timeline")
        .withColumn("error", fault)
        .withColumn("channels", F.when(F.col("error").isNull(), path_channels(F.col("user_pathR"), sep)))
        .withColumn("times", F.when(F.col("error").isNull(), path_times(F.col("timeline"), sep)))
    )


def valid_paths(paths: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Rows without a fault, with ``channels`` and ``times``."""
    return parse_paths(paths, sep).where(F.col("error").isNull()).drop("error")


def malformed_paths(paths: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Rows with a fault, as stored, with the fault's name in ``error``."""
    return parse_paths(paths, sep).where(F.col("error").isNotNull()).select("user_pathR", "timeline", "error")


def require_valid(paths: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Parsed rows; a malformed row stops the job with its fault."""
    parsed = parse_paths(paths, sep)
    checked = F.when(
        F.col("error").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed path row ("), F.col("error"), F.lit("): "), F.coalesce("user_pathR", F.lit("null")))),
    ).otherwise(F.lit(True))
    return parsed.where(checked).drop("error")


def touch_credits(parsed: DataFrame, grain: str | None = "day", tz: str = "UTC", sep: str = PATH_SEP) -> DataFrame:
    """One row per touch of every parsed path.

    Columns: ``channels`` (the touch's channel), ``touch_no`` (position from
    1), ``ts_ms``, ``touch_key`` and ``conv_key`` (bucket starts of the touch
    and of the path's last touch) and ``shapley_value`` (``1 / k / f``).
    Without a ``grain`` the keys are the times as stored in the timeline.
    """
    times = F.col("times") if grain is not None else split_path(strip_trailing_separators(F.col("timeline"), sep), sep)
    # The distinct count is computed once per path, before the explode, so it
    # is never re-evaluated per touch.
    per_path = parsed.select("channels", times.alias("_times"), distinct_count(F.col("channels")).alias("_k"))
    zipped = F.arrays_zip(F.col("channels").alias("c"), F.col("_times").alias("t"), occurrences(F.col("channels")).alias("f"))
    exploded = per_path.select(
        "_k",
        F.element_at("_times", -1).alias("_last"),
        F.posexplode(zipped).alias("_pos", "_z"),
    )

    def key(time: Column) -> Column:
        return time if grain is None else bucket_key(time, grain, tz)

    return exploded.select(
        F.col("_z.c").alias("channels"),
        (F.col("_pos") + F.lit(1)).cast("int").alias("touch_no"),
        F.col("_z.t").cast("bigint").alias("ts_ms"),
        key(F.col("_z.t")).alias("touch_key"),
        key(F.col("_last")).alias("conv_key"),
        (F.lit(1.0) / F.col("_k") / F.col("_z.f")).alias("shapley_value"),
    )


def model_credits(parsed: DataFrame) -> DataFrame:
    """One row per touch of every parsed path with its credit under four models:
    ``shapley_value``; ``linear``, an equal share for every touch; and ``first_touch`` and
    ``last_touch``, 1 for the first or last touch and 0 for the others."""
    channels = F.col("channels")
    touches = parsed.select(
        distinct_count(channels).alias("_k"),
        F.size(channels).alias("_n"),
        F.posexplode(F.arrays_zip(channels.alias("c"), occurrences(channels).alias("f"))).alias("_pos", "_z"),
    )
    return touches.select(
        F.col("_z.c").alias("channels"),
        (F.lit(1.0) / F.col("_k") / F.col("_z.f")).alias("shapley_value"),
        (F.lit(1.0) / F.col("_n")).alias("linear"),
        (F.col("_pos") == 0).cast("long").alias("first_touch"),
        (F.col("_pos") == F.col("_n") - 1).cast("long").alias("last_touch"),
    )
