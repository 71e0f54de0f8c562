"""Per-user ordered scan of touches that survives heavy users.

Journeys need, for every touch, running counts over its user's history in time
order: its position and the number of conversions before it. A window
partitioned by user computes that, but puts every touch of a user into one
task; a crawler holding a large share of all rows would then run alone.

This operator numbers most users just so, with one shuffle of their touches.
*Hot* users, those with more than ``hot_rows`` rows, are numbered in blocks:

1. A hot user's time line is cut into equal spans, as many as it holds blocks of
   ``block_rows`` rows. A span that still holds more than twice that is cut again
   between its own first and last touch, and a single crowded millisecond by event
   id, until no block is too large. So a burst is cut finely and quiet times aren't.
2. Touches are shuffled on ``(user, block)``; a window adds the running counts
   inside the block.
3. Totals of the blocks, one row each, are summed over the user's earlier blocks and
   joined on.

Cuts are found by small jobs that run when the operator is called; later ones read
only the rows of crowded blocks. At most ``max_hot_keys`` users or blocks, the
largest, are cut at a time, which bounds what is broadcast. Any further one holds less
than ``1 / max_hot_keys`` of all rows.

Running counts are exact: blocks are contiguous, ordered ranges of the user's
time line, and the order inside a block is the full touch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.session import conf_int

# A user with more rows than this is split into blocks.
DEFAULT_HOT_ROWS = 100_000
# Most users or blocks cut at a time, which bounds the broadcast list of cuts.
DEFAULT_MAX_HOT_KEYS = 10_000
# Target rows per block of a hot user.
DEFAULT_BLOCK_ROWS = 50_000

TOUCH_ORDER = ("ts_ms", "event_id")


def number_touches(
    touches: DataFrame,
    keys: Sequence[str] = ("user_id",),
    order: Sequence[str] = TOUCH_ORDER,
    start_ms: int | Column | None = None,
    hot_rows: int | None = None,
    max_hot_keys: int | None = None,
    block_rows: int | None = None,
    stats: DataFrame | None = None,
    dedupe_by: str | None = None,
    prefer: Sequence[str] = (),
    keep: str | None = None,
    pair: Callable[[DataFrame], DataFrame] | None = None,
    pair_keys: Sequence[str] = (),
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add per-user running counts to touches.

    ``touches`` has the ``keys`` columns (the user, or a run and a user),
    ``ts_ms``, the ``order`` columns and ``is_conversion``. Added columns:

    - ``seq_no``: position from 1 in the key's order;
    - ``journey_no``: conversions strictly before the touch, i.e. the number of
      the journey the touch belongs to when journeys end at conversions;
    - ``user_touches`` and ``user_conversions``: the key's totals;
    - ``is_last``: whether this is the key's last touch;
    - ``time_block``: the touch's block, as its place in each cut (empty unless its
      key is hot);
    - ``conv_before_start``: conversions with ``ts_ms < start_ms`` (only when
      ``start_ms`` is given; a column allows a per-row start).

    Deduplication can ride on the same shuffle: with ``dedupe_by`` (a touch
    id), ``touches`` may hold several deliveries of a touch, which share its
    keys and ``ts_ms``; the first in ``order`` then ``prefer`` order is kept,
    and rows whose boolean column ``keep`` is false are dropped after that.
    Without ``dedupe_by`` the ``order`` columns must be unique per key.

    ``stats`` optionally gives the rows (``keys``, ``ts_ms`` and, to split a
    hot key's busiest milliseconds, the touch id) to size keys from: any
    superset of ``touches``, such as the stored rows, works, because only upper
    bounds of counts and bounds of times and ids are needed.

    ``pair`` joins each touch with what it counts for, such as runs, and adds the
    ``pair_keys`` to the key. Touches are shuffled by the other keys before that, so
    the rows shuffled don't grow with the number of pairs.

    ``then`` is what to do with the numbered touches, if that can be done for each key
    alone. It is applied to hot keys and to all others apart, so the others stay in the
    partitions that they were numbered in.

    Tunables default to the session settings ``spark.touchcredit.hotRows``,
    ``spark.touchcredit.maxHotKeys`` and ``spark.touchcredit.blockRows``.
    """
    spark = touches.sparkSession
    hot_rows = hot_rows if hot_rows is not None else conf_int(spark, "hotRows", DEFAULT_HOT_ROWS)
    max_hot_keys = max_hot_keys if max_hot_keys is not None else conf_int(spark, "maxHotKeys", DEFAULT_MAX_HOT_KEYS)
    block_rows = block_rows if block_rows is not None else conf_int(spark, "blockRows", DEFAULT_BLOCK_ROWS)
    keys, order = list(keys), list(order)
    id_col = dedupe_by or "event_id"
    placed_by = [key for key in keys if key not in pair_keys]

    def grouped(rows: DataFrame, *block: str) -> DataFrame:
        if pair is not None:
            rows = pair(rows.repartition(*placed_by, *block))
        if start_ms is not None:
            rows = rows.withColumn("_start", start_ms if isinstance(start_ms, Column) else F.lit(start_ms))
        return first(rows, [*keys, *block])

    touches = touches.withColumn("_block", _no_block())
    first = _first_deliveries(keys, order, list(prefer), dedupe_by, keep)

    cuts = _find_cuts(touches if stats is None else stats, placed_by, id_col, hot_rows, max_hot_keys, block_rows)
    after = then or (lambda numbered: numbered)
    if not cuts:
        return after(_finish(_number_whole(grouped(touches), keys, order)))
    hot = F.broadcast(cuts[0].select(*placed_by))
    whole = _number_whole(grouped(touches.join(hot, placed_by, "left_anti")), keys, order)
    blocked = touches.join(hot, placed_by, "left_semi")
    for cut in cuts:
        blocked = _apply_cut(blocked, cut, placed_by, id_col, "left")
    in_blocks = _number_in_blocks(grouped(blocked, "_block"), keys, order)
    return after(_finish(whole)).unionByName(after(_finish(in_blocks)))


def _no_block() -> Column:
    return F.array().cast("array<bigint>")


def _conversion() -> Column:
    return F.col("is_conversion").cast("long")


def _find_cuts(
    sized: DataFrame, keys: list[str], id_col: str, hot_rows: int, max_hot_keys: int, block_rows: int
) -> list[DataFrame]:
    """Tables of cuts, to be applied in turn: the first cuts hot keys, each further one
    the blocks that are still too large. Empty if no key is hot."""
    event = F.col(id_col) if id_col in sized.columns else F.lit(0).cast("long")
    rows = sized.select(*keys, "ts_ms", event.alias(id_col), _no_block().alias("_block"))
    cuts: list[DataFrame] = []
    most = hot_rows
    while True:
        sizes = rows.groupBy(*keys, "_block").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("ts_ms").alias("_lo"),
            F.max("ts_ms").alias("_hi"),
            F.min(id_col).alias("_id_lo"),
            F.max(id_col).alias("_id_hi"),
        )
        by_time = F.col("_hi") > F.col("_lo")
        low = F.when(by_time, F.col("_lo")).otherwise(F.col("_id_lo"))
        high = F.when(by_time, F.col("_hi")).otherwise(F.col("_id_hi"))
        width = F.ceil((high - low + F.lit(1)) / F.ceil(F.col("_n") / F.lit(block_rows))).cast("long")
        crowded = (
            sizes.where((F.col("_n") > most) & (by_time | (F.col("_id_hi") > F.col("_id_lo"))))
            .orderBy(F.desc("_n"), *keys, "_block")
            .limit(max_hot_keys)
            .select(*keys, "_block", by_time.alias("_by_time"), low.alias("_low"), width.alias("_width"))
        )
        found = crowded.collect()
        if not found:
            return cuts
        cuts.append(sized.sparkSession.createDataFrame(found, crowded.schema))
        rows = _apply_cut(rows, cuts[-1], keys, id_col, "inner")
        most = 2 * block_rows


def _apply_cut(rows: DataFrame, cut: DataFrame, keys: list[str], id_col: str, how: str) -> DataFrame:
    """Append the place within the cut to the blocks that it cuts."""
    value = F.when(F.col("_by_time"), F.col("ts_ms")).otherwise(F.col(id_col))
    place = F.floor((value - F.col("_low")) / F.col("_width")).cast("long")
    block = F.when(F.col("_width").isNull(), F.col("_block")).otherwise(F.concat("_block", F.array(place)))
    return rows.join(F.broadcast(cut), [*keys, "_block"], how).withColumn("_block", block).drop("_by_time", "_low", "_width")


def _first_deliveries(
    keys: list[str], order: list[str], prefer: list[str], dedupe_by: str | None, keep: str | None
) -> Callable[[DataFrame, list[str]], DataFrame]:
    """A function that keeps each touch's first delivery, and of these the rows to keep.
    Deliveries of a touch stand next to each other in the order of their group."""

    def first(rows: DataFrame, group: list[str]) -> DataFrame:
        if dedupe_by is not None:
            previous = F.lag(dedupe_by).over(Window.partitionBy(*group).orderBy(*order, *prefer))
            rows = rows.withColumn("_prev", previous)
            rows = rows.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(dedupe_by))).drop("_prev")
        return rows if keep is None else rows.where(F.col(keep))

    return first


def _totals(rows: DataFrame) -> dict[str, Column]:
    """Sums over touches that become a key's totals."""
    sums = {"user_touches": F.count(F.lit(1)), "user_conversions": F.sum(_conversion())}
    if "_start" in rows.columns:
        early = F.when(F.col("ts_ms") < F.col("_start"), _conversion()).otherwise(F.lit(0))
        sums["conv_before_start"] = F.sum(early)
    return sums


def _number_whole(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Running counts and totals by windows over whole keys."""
    key = Window.partitionBy(*keys)
    running = key.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "*",
        F.row_number().over(key.orderBy(*order)).cast("long").alias("seq_no"),
        (F.sum(_conversion()).over(running) - _conversion()).alias("journey_no"),
        *[total.over(key).alias(name) for name, total in _totals(rows).items()],
    )


def _number_in_blocks(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Running counts inside blocks, plus the totals of the key's earlier blocks."""
    totals = _totals(rows)
    blocks = rows.groupBy(*keys, "_block").agg(*[total.alias(f"_{name}") for name, total in totals.items()])
    key = Window.partitionBy(*keys)
    before = key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *keys,
        "_block",
        F.coalesce(F.sum("_user_touches").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_user_conversions").over(before), F.lit(0)).alias("_conv_before"),
        *[F.sum(f"_{name}").over(key).alias(name) for name in totals],
    )
    block = Window.partitionBy(*keys, "_block").orderBy(*order)
    running = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select("*", F.row_number().over(block).alias("_row"), F.sum(_conversion()).over(running).alias("_conv"))
    return (
        counted.join(offsets, [*keys, "_block"])
        .withColumn("seq_no", F.col("_rows_before") + F.col("_row"))
        .withColumn("journey_no", F.col("_conv_before") + F.col("_conv") - _conversion())
        .drop("_row", "_conv", "_rows_before", "_conv_before")
    )


def _finish(numbered: DataFrame) -> DataFrame:
    last = F.col("seq_no") == F.col("user_touches")
    return numbered.withColumn("is_last", last).withColumnRenamed("_block", "time_block").drop("_start")
