"""Queries over a path table (``journey_paths``): credit reports and path profiles.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Path rows are independent, so every query is
a narrow projection over the scan followed by at most one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.credit import distinct_count, strip_trailing_separators
from touchcredit.functions.sql import register_sql_functions
from touchcredit.functions.timefmt import bucket_key, format_key
from touchcredit.functions.vocabulary import SINGLE_GOAL
from touchcredit.operators import paths as P
from touchcredit.operators import reports as R
from touchcredit.sources.tables import read_table

# Report dates of the path reports: UTC days.
DAY_GRAIN = "day"
UTC = "UTC"


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "journey_paths")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.valid_paths(_paths(spark, tables_dir))


def parse_path_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path row with its fault name, or its channel and time lists."""
    return P.parse_paths(_paths(spark, tables_dir))


def path_touch_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per touch of every valid path with its credit and UTC days."""
    t = P.touch_credits(_valid(spark, tables_dir), DAY_GRAIN, UTC)
    return t.select(
        "channels",
        "touch_no",
        format_key(F.col("touch_key"), DAY_GRAIN).alias("date_touch"),
        format_key(F.col("conv_key"), DAY_GRAIN).alias("date_conv"),
        "shapley_value",
    )


def channel_shares(parsed: DataFrame, grain: str = DAY_GRAIN, tz: str = UTC) -> DataFrame:
    """Per path and distinct channel: ``1 / k`` credit and the conversion-date
    bucket. Equals the per-touch credit summed per channel within a path,
    without a row per touch."""
    k = distinct_count(F.col("channels"))
    return parsed.select(
        F.explode(F.array_distinct("channels")).alias("channels"),
        (F.lit(1.0) / k).alias("shapley_value"),
        bucket_key(F.element_at("times", -1), grain, tz).alias("conv_key"),
    )


def credit_by_touch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit per channel and UTC day of the touch."""
    return R.credit_by_touch_date(P.touch_credits(_valid(spark, tables_dir), DAY_GRAIN, UTC), DAY_GRAIN)


def credit_by_conversion_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit per channel and UTC day of the path's last touch."""
    return R.credit_by_conversion_date(channel_shares(_valid(spark, tables_dir)), DAY_GRAIN)


def credit_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credit per channel over all valid paths."""
    return R.credit_by_channel(channel_shares(_valid(spark, tables_dir)))


def channel_credit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credit per channel and its share of all paths' credit."""
    valid = _valid(spark, tables_dir)
    n_paths = valid.select(F.count(F.lit(1))).scalar()
    return R.credit_by_channel(channel_shares(valid)).withColumn("share", F.col("shapley_value") / n_paths)


def attribute_paths(spark: SparkSession, tables_dir: str, grain: str = "month", tz: str = "+03:00") -> DataFrame:
    """All three reports of the path table in one pass, dated at ``grain`` in
    zone ``tz`` (monthly at +03:00 by default)."""
    return R.credit_reports(P.touch_credits(_valid(spark, tables_dir), grain, tz), grain)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: its groups, its credit total, the number of valid paths, and
    whether the total matches the path count within a relative 1e-9."""
    valid = _valid(spark, tables_dir)
    n_paths = valid.select(F.count(F.lit(1))).scalar()
    reports = R.credit_reports(P.touch_credits(valid, DAY_GRAIN, UTC), DAY_GRAIN)
    out = reports.groupBy("report").agg(F.count(F.lit(1)).alias("groups"), F.sum("shapley_value").alias("total_credit"))
    return out.select(
        "report",
        "groups",
        "total_credit",
        n_paths.cast("long").alias("paths"),
        (F.abs(F.col("total_credit") - n_paths) <= F.lit(1e-9) * n_paths).alias("balanced"),
    )


def path_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths per length: count, share of all valid paths, mean distinct
    channels. ``singleGoal`` with time 0 has length 0."""
    valid = _valid(spark, tables_dir)
    empty = (F.col("channels") == F.array(F.lit(SINGLE_GOAL))) & (F.col("times") == F.array(F.lit(0).cast("bigint")))
    lengths = valid.select(
        F.when(empty, F.lit(0)).otherwise(F.size("channels")).cast("int").alias("touches"),
        F.when(empty, F.lit(0)).otherwise(distinct_count(F.col("channels"))).alias("_k"),
    )
    per_length = lengths.groupBy("touches").agg(F.count(F.lit(1)).alias("paths"), F.avg("_k").cast("double").alias("distinct_avg"))
    total = valid.select(F.count(F.lit(1))).scalar()
    return per_length.select("touches", "paths", (F.col("paths") / total).alias("share"), "distinct_avg")


def top_converting_paths(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent path strings (trailing separators stripped),
    ties broken by the path text in byte order; ranks 1..top without gaps."""
    valid = _valid(spark, tables_dir)
    counts = valid.groupBy(strip_trailing_separators(F.col("user_pathR")).alias("user_pathR")).agg(
        F.count(F.lit(1)).alias("paths")
    )
    # Distributed top-k: each partition keeps its best rows, then they merge.
    best = counts.orderBy(F.desc("paths"), F.asc("user_pathR")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("paths"), F.asc("user_pathR")))
    return best.select("user_pathR", "paths", rank.cast("int").alias("rank"))


def sql_credit_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the credit and date-bucket SQL functions and applies them with
    Spark SQL to every valid path row (weights, and UTC hour buckets)."""
    names = register_sql_functions(spark)
    view = "touchcredit_valid_paths"
    _valid(spark, tables_dir).select("user_pathR", "timeline").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT user_pathR, timeline, {names['credit']}(user_pathR, '=>') AS weights, "
        f"{names['dates']}(timeline, '=>', 'hour') AS dates FROM {view}"
    )


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: Shapley, linear, first-touch and last-touch credit over the same paths."""
    models = P.model_credits(_valid(spark, tables_dir)).groupBy("channels")
    return models.agg(*[F.sum(m).alias(m) for m in ("shapley_value", "linear", "first_touch", "last_touch")])


def sql_daypart_credit(spark: SparkSession, tables_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Credit per channel, weekday (1 Monday to 7 Sunday) and hour at ``tz``, in Spark SQL
    with the registered functions."""
    names = register_sql_functions(spark)
    return spark.sql(
        f"""
        WITH parts AS (
          SELECT {names["parts"]}(user_pathR, '=>') AS channels, {names["parts"]}(timeline, '=>') AS times,
                 {names["credit"]}(user_pathR, '=>') AS weights
          FROM {{paths}}
        ), touches AS (
          SELECT inline(arrays_zip(channels, times, weights)) FROM parts
        ), placed AS (
          SELECT channels, weights, {names["local_time"]}(CAST(times AS BIGINT), :tz) AS at FROM touches
        )
        SELECT channels, CAST(weekday(at) + 1 AS INT) AS weekday, hour(at) AS hour,
               count(*) AS touches, sum(weights) AS shapley_value
        FROM placed GROUP BY channels, weekday, hour
        """,
        {"tz": tz},
        paths=_valid(spark, tables_dir).select("user_pathR", "timeline"),
    )
