"""Streaming jobs over arriving touches, with restarts and late or repeated rows.

Channelled touches arrive as files in a folder and are read with Structured
Streaming. Each micro-batch is merged into a journey store
(:mod:`touchcredit.streaming.journey_store`) from ``foreachBatch``; the merge is
idempotent, and the stream's checkpoint records which files were consumed, so a
stop and restart neither loses nor double-counts a touch. A late touch is merged
like any other: its user's journeys, paths and credit are recomputed, however
old the journeys it changes.

Raw ad deliveries are deduplicated the same way into a clean touch table keyed
by event id, keeping each touch's earliest-loaded delivery, with touches from
unknown sources in a table of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit.functions.channels import is_known_source
from touchcredit.operators import journeys as J
from touchcredit.operators.sequence import number_touches
from touchcredit.session import checkpoint_root, table_exists
from touchcredit.sources.tables import first_deliveries
from touchcredit.streaming.journey_store import Derivation, append_sorted, current_rows, merge_touches, read_table

CHANNEL_TOUCH_SCHEMA = "user_id bigint, event_id bigint, ts_ms bigint, channel string, is_conversion boolean"
AD_TOUCH_SCHEMA = (
    "event_id bigint, user_id bigint, hit_ms bigint, src string, interaction_type string, utm_source string, "
    "utm_medium string, utm_campaign string, utm_content string, utm_term string, profile_id string, "
    "ga_sessioncount string, creative_id string, ad_id string, goal_number string, loaded_at timestamp"
)
DEFAULT_DELIVERY_BUCKETS = 64
# Stored deliveries that one task reads at most, about, when the clean touches are read.
TASK_DELIVERIES = 500_000


def converted_paths_of(touches: DataFrame) -> DataFrame:
    """Path rows of the converted journeys of whole users' touches."""
    return J.path_strings(J.select_journeys(J.mark_paths(number_touches(touches)), True))


def channel_credit_of(touches: DataFrame) -> DataFrame:
    """Converted-journey credit per user and channel of whole users' touches."""
    rows = J.credit_rows(J.select_journeys(J.mark_paths(number_touches(touches)), True), grain=None)
    return rows.groupBy("user_id", "channels").agg(F.sum("shapley_value").alias("shapley_value"))


def start_touch_stream(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    derived: Mapping[str, Derivation],
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Process every touch file now in ``source_dir`` that the checkpoint has
    not seen, merging each micro-batch into the store; returns the query,
    which stops by itself when the available files are done."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_touches(batch.sparkSession, store_dir, batch, derived)

    stream = spark.readStream.schema(CHANNEL_TOUCH_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


CREDIT_TABLES: Mapping[str, Derivation] = {"channel_credit": channel_credit_of}
PATH_TABLES: Mapping[str, Derivation] = {"converted_paths": converted_paths_of}


def stream_credit_result(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current total credit per channel over converted journeys."""
    return current_rows(spark, store_dir, "channel_credit").groupBy("channels").agg(
        F.sum("shapley_value").alias("shapley_value")
    )


def stream_paths_result(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current path rows of converted journeys."""
    return current_rows(spark, store_dir, "converted_paths").select("user_id", "journey_no", "user_pathR", "timeline")


def merge_deliveries(spark: SparkSession, store_dir: str, batch: DataFrame, buckets: int = DEFAULT_DELIVERY_BUCKETS) -> None:
    """Merge a batch of raw deliveries into ``<store>/first``, which is only ever added to:
    a touch's delivery, if it was loaded before any that is stored of the touch.

    A merge reads the ids and load times in the buckets of its own touches and writes what is
    new. Merging a batch again, or after a stop, adds nothing, or copies that drop out when
    touches are read.
    """
    store = store_dir.rstrip("/")
    checkpoint_root(spark)
    new = first_deliveries(batch).withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int"))
    if table_exists(spark, f"{store}/first"):
        stored = spark.read.schema(new.schema).parquet(f"{store}/first")
        # Buckets without a touch of the batch are pruned when the join runs.
        known = stored.join(F.broadcast(new.select("bucket").distinct()), "bucket", "left_semi")
        known = known.groupBy("event_id").agg(F.min("loaded_at").alias("_known"))
        new = new.join(known, "event_id", "left").where("_known is null or loaded_at < _known").drop("_known")
    append_sorted(new.checkpoint(), f"{store}/first", "event_id")


def start_delivery_stream(
    spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Deduplicate raw deliveries arriving as files into the clean touch table."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_deliveries(batch.sparkSession, store_dir, batch)

    stream = spark.readStream.schema(AD_TOUCH_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _stored_touches(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per touch, in more parts than the session's setting if the table asks for them.

    A merge stores at most one delivery of a touch, so dealing them out by touch is even."""
    stored = read_table(spark, store_dir, "first")
    parts = -(-stored.count() // TASK_DELIVERIES)
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        stored = stored.repartition(parts, "event_id")
    return first_deliveries(stored)


def clean_touch_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Touches from known sources, one row each."""
    return _stored_touches(spark, store_dir).where(is_known_source(F.col("src")))


def quarantined_touch_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Touches from unknown or null sources, one row each."""
    return _stored_touches(spark, store_dir).where(~is_known_source(F.col("src")))
