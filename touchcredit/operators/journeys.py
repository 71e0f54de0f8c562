"""Journeys: cutting numbered touch histories at conversions, and their paths.

A journey is a run of a user's touches closed by a conversion; the touches after
a user's last conversion form one open journey. With touches numbered by
:func:`touchcredit.operators.sequence.number_touches`, a touch's journey is its
``journey_no`` (conversions before it), so journeys never need to be
materialized as lists to be credited: credit is computed from aggregates over
``(user, journey, channel)``.

The *path* of a journey is what gets credit:

- a converted journey's path is its touches without the converting touch;
- an open journey's path is its touches without its last touch, unless
  ``keep_open_last`` is set;
- an empty path is the single channel ``singleGoal`` at time 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.timefmt import bucket_key, bucket_key_by
from touchcredit.functions.vocabulary import PATH_SEP, SINGLE_GOAL, SINGLE_GOAL_TIME

# Touches per piece when a journey's touches are gathered into one row.
PIECE_ROWS = 100_000


def trim_lookback(numbered: DataFrame) -> DataFrame:
    """Keep the touches of the reporting period and the unbroken run of
    non-converting touches leading into it.

    Needs ``conv_before_start`` from numbering with a start. Touches up to the
    user's last conversion before the start are whole journeys, the first
    ``conv_before_start`` ones, so trimming drops those journeys and renumbers
    the rest from 0.
    """
    c = F.col("conv_before_start")
    return (
        numbered.where(F.col("journey_no") >= c)
        .withColumn("journey_no", F.col("journey_no") - c)
        .withColumn("user_conversions", F.col("user_conversions") - c)
    )


def mark_paths(numbered: DataFrame, keep_open_last: bool = False) -> DataFrame:
    """Add ``converted`` (the touch's journey ends in a conversion) and
    ``in_path`` (the touch belongs to its journey's path)."""
    converted = F.col("journey_no") < F.col("user_conversions")
    open_keep = F.lit(True) if keep_open_last else ~F.col("is_last")
    return numbered.withColumn("converted", converted).withColumn(
        "in_path", F.when(converted, ~F.col("is_conversion")).otherwise(open_keep)
    )


def select_journeys(marked: DataFrame, converted: bool) -> DataFrame:
    """Touches of converted journeys, or of open journeys."""
    return marked.where(F.col("converted") == F.lit(converted))


def credit_rows(
    marked: DataFrame,
    keys: Sequence[str] = ("user_id",),
    grain: str | Column | None = "day",
    tz: str = "UTC",
    extra_group: Sequence[str] = (),
) -> DataFrame:
    """Shapley credit of selected journeys' paths, one row per journey, channel
    and touch-date bucket.

    Columns: keys, ``journey_no``, ``channels``, ``touch_key`` and ``conv_key``
    (bucket starts, see :func:`touchcredit.functions.timefmt.bucket_key`),
    ``shapley_value`` (summed credit of those touches) and ``touches``.
    Without a grain or such columns, ``conversion_ms`` is the time of the journey's converting
    touch (null if open). ``extra_group`` columns are carried as further grouping columns (such as a
    per-touch campaign); they are null on ``singleGoal`` rows.

    A channel occurring ``f`` times among the ``k`` distinct channels of a path
    earns ``c / (k * f)`` for ``c`` of its touches in one bucket. Touches are
    first aggregated per (journey, channel, bucket) with map-side combining,
    then a channel's buckets are gathered into one row with ``f``. A window per
    journey over these rows gives ``k``, so a journey meets in one task only as a
    row per channel, and the touches are read and numbered once.

    With ``grain=None`` touch dates are left out (``touch_key`` and
    ``conv_key`` are null): the cells are then one row per journey and
    channel, bounded by the channel vocabulary, and a window per journey
    gives ``k`` directly. Use it for undated totals.
    """
    keys = list(keys)
    extra = list(extra_group)
    journey = [*keys, "journey_no"]
    in_path = F.col("in_path")

    def bucket(ms: Column) -> Column:
        if grain is None:
            return F.lit(None).cast("long")
        return bucket_key_by(ms, grain, tz) if isinstance(grain, Column) else bucket_key(ms, grain, tz)

    # Cells: path touches per journey, channel and bucket (non-path touches
    # fall into one null cell per journey, which keeps empty paths visible).
    cells = marked.groupBy(
        *journey,
        F.when(in_path, F.col("channel")).alias("channels"),
        F.when(in_path, bucket(F.col("ts_ms"))).alias("touch_key"),
        *[F.when(in_path, F.col(c)).alias(c) for c in extra],
    ).agg(
        F.count(F.lit(1)).alias("_c"),
        F.max(F.when(in_path, F.col("ts_ms"))).alias("_last_ts"),
        F.max(F.when(F.col("is_conversion"), F.col("ts_ms"))).alias("_conversion"),
    )

    zero_key = bucket(F.lit(SINGLE_GOAL_TIME).cast("long"))
    if grain is None and not extra:
        return _undated_credit(cells, journey, zero_key)

    per_channel = cells.groupBy(*journey, "channels").agg(
        F.sum("_c").alias("_f"), F.max("_last_ts").alias("_ch_last"), F.collect_list(F.struct("touch_key", "_c", *extra)).alias("_cells")
    )
    whole = Window.partitionBy(*journey)
    single = F.col("_k") == F.lit(0)
    return (
        per_channel.select("*", F.count("channels").over(whole).alias("_k"), F.max("_ch_last").over(whole).alias("_last"))
        .where(single | F.col("channels").isNotNull())
        # The touches of a journey without a path are all in one cell.
        .select(*journey, "channels", "_f", "_k", "_last", F.inline("_cells"))
        .select(
            *journey,
            F.when(single, F.lit(SINGLE_GOAL)).otherwise(F.col("channels")).alias("channels"),
            F.when(single, zero_key).otherwise(F.col("touch_key")).alias("touch_key"),
            F.when(single, zero_key).otherwise(bucket(F.col("_last"))).alias("conv_key"),
            *extra,
            F.when(single, F.lit(1.0)).otherwise(F.col("_c") / (F.col("_k") * F.col("_f"))).alias("shapley_value"),
            F.when(single, F.lit(0)).otherwise(F.col("_c")).cast("long").alias("touches"),
        )
    )


def _undated_credit(cells: DataFrame, journey: list[str], zero_key: Column) -> DataFrame:
    """Credit rows from (journey, channel) cells: ``k`` is a count over the
    journey's cells, one per channel plus one for its non-path touches."""
    per_journey = Window.partitionBy(*journey)
    single = F.col("_k") == F.lit(0)
    counted = cells.select("*", F.count("channels").over(per_journey).alias("_k"), F.max("_conversion").over(per_journey).alias("conversion_ms"))
    return counted.where(single | F.col("channels").isNotNull()).select(
        *journey,
        "conversion_ms",
        F.when(single, F.lit(SINGLE_GOAL)).otherwise(F.col("channels")).alias("channels"),
        zero_key.alias("touch_key"),
        zero_key.alias("conv_key"),
        F.when(single, F.lit(1.0)).otherwise(F.lit(1.0) / F.col("_k")).alias("shapley_value"),
        F.when(single, F.lit(0)).otherwise(F.col("_c")).cast("long").alias("touches"),
    )


def _checked_channel() -> F.Column:
    ch = F.col("channel")
    return F.when(
        ch.contains(PATH_SEP),
        F.raise_error(F.concat(F.lit(f"channel contains the path separator {PATH_SEP}: "), ch)),
    ).otherwise(ch)


def path_strings(marked: DataFrame, keys: Sequence[str] = ("user_id",), piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One path row per selected journey: ``user_pathR`` joins the path's
    channels by ``=>`` and ``timeline`` its times, in touch order; an empty
    path reads ``singleGoal`` / ``0``. A channel containing ``=>`` is an error,
    since it could not be read back.

    A journey is gathered in two steps, first into pieces of at most
    ``piece_rows`` consecutive touches, then the pieces' strings into the row,
    so no task sorts more than one piece of touches.
    """
    keys = list(keys)
    item = F.when(F.col("in_path"), F.struct("seq_no", _checked_channel().alias("channel"), "ts_ms"))
    pieces = (
        marked.groupBy(*keys, "journey_no", F.floor(F.col("seq_no") / F.lit(piece_rows)).alias("_piece"))
        .agg(F.sort_array(F.collect_list(item)).alias("_items"))
        .select(
            *keys,
            "journey_no",
            "_piece",
            F.size("_items").alias("_n"),
            F.array_join(F.col("_items.channel"), PATH_SEP).alias("_p"),
            F.array_join(F.transform(F.col("_items.ts_ms"), lambda t: t.cast("string")), PATH_SEP).alias("_t"),
        )
    )
    piece = F.when(F.col("_n") > 0, F.struct("_piece", "_p", "_t"))
    return (
        pieces.groupBy(*keys, "journey_no")
        .agg(F.sort_array(F.collect_list(piece)).alias("_ps"))
        .select(
            *keys,
            "journey_no",
            F.when(F.size("_ps") == 0, F.lit(SINGLE_GOAL)).otherwise(F.array_join(F.col("_ps._p"), PATH_SEP)).alias("user_pathR"),
            F.when(F.size("_ps") == 0, F.lit(str(SINGLE_GOAL_TIME)))
            .otherwise(F.array_join(F.col("_ps._t"), PATH_SEP))
            .alias("timeline"),
        )
    )


def journey_table(numbered: DataFrame, keys: Sequence[str] = ("user_id",), piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per journey: ``converted``, ``conversion_ms`` (null if open),
    ``touches`` and ``event_ids`` in touch order. Gathered in pieces as in
    :func:`path_strings`."""
    keys = list(keys)
    pieces = numbered.groupBy(*keys, "journey_no", F.floor(F.col("seq_no") / F.lit(piece_rows)).alias("_piece")).agg(
        F.sort_array(F.collect_list(F.struct("seq_no", "event_id"))).alias("_items"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("is_conversion"), F.col("ts_ms"))).alias("_conv"),
    )
    return (
        pieces.groupBy(*keys, "journey_no")
        .agg(
            F.max("_conv").alias("conversion_ms"),
            F.sum("_n").alias("touches"),
            F.sort_array(F.collect_list(F.struct("_piece", F.col("_items.event_id").alias("_ids")))).alias("_ps"),
        )
        .select(
            *keys,
            "journey_no",
            F.col("conversion_ms").isNotNull().alias("converted"),
            "conversion_ms",
            F.col("touches").cast("long").alias("touches"),
            F.flatten(F.col("_ps._ids")).alias("event_ids"),
        )
    )


def journey_stats(numbered: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per journey: ``touches``, ``first_ms``, ``conversion_ms`` (null
    if open) and ``converted``; plain aggregates, no gathering."""
    keys = list(keys)
    return numbered.groupBy(*keys, "journey_no").agg(
        F.count(F.lit(1)).alias("touches"),
        F.min("ts_ms").alias("first_ms"),
        F.max(F.when(F.col("is_conversion"), F.col("ts_ms"))).alias("conversion_ms"),
    ).withColumn("converted", F.col("conversion_ms").isNotNull())


def channel_sets(marked: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per journey with the set of its path's channels: ``channel_set`` joins them
    by ``=>`` in byte order, ``set_size`` counts them; an empty path is ``singleGoal``.
    Each journey's channels are first reduced to one row each, so only distinct channels
    are gathered. A channel containing ``=>`` is an error."""
    journey = [*keys, "journey_no", "converted"]
    channels = marked.select(*journey, F.when(F.col("in_path"), _checked_channel()).alias("_channel")).distinct()
    gathered = channels.groupBy(*journey).agg(F.sort_array(F.collect_list("_channel")).alias("_set"))
    chosen = F.when(F.size("_set") == 0, F.array(F.lit(SINGLE_GOAL))).otherwise(F.col("_set"))
    return gathered.select(*journey, F.array_join(chosen, PATH_SEP).alias("channel_set"), F.size(chosen).alias("set_size"))
