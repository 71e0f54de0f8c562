"""Journeys and what is derived from them, kept current by merging batches of arriving touches.

A late touch can renumber every later journey of its user, so whatever is derived from a
user's touches is derived anew when the user has new ones. Nothing is rewritten for that::

    <store>/touches/bucket=<b>/...      touches as they came, only ever added to
    <store>/<table>/version=<v>/...     derived rows of the users in merge ``v``
    <store>/users/version=<v>/...       these users
    <store>/merges/<v>                  merge ``v`` is complete

A user's current rows are those of their latest version. A merge therefore writes rows of
its own users alone, and reads only their touches: buckets are a hash of the user, files
are sorted by user, and the users are pushed into the scan as a filter, which skips
the row groups that hold none of them.

``compact`` writes all current rows as one version, before which nothing is read any more.

Merging is idempotent: merging a batch again, or retrying a merge that stopped half way,
leaves the same current rows. That makes it safe as the sink of a stream whose micro-batches
may be replayed after a failure. One merge runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators.sequence import number_touches
from touchcredit.session import checkpoint_root, leave_mark, marks

# User buckets of stored touches.
DEFAULT_BUCKETS = 64
# Up to so many users are looked up in the stored touches by a filter, more by a join.
MAX_LISTED_USERS = 10_000
# Bytes of a row group, the least that a lookup of a user reads.
ROW_GROUP = 8 * 2**20

TOUCH_SCHEMA = "user_id bigint, event_id bigint, ts_ms bigint, channel string, is_conversion boolean"

Derivation = Callable[[DataFrame], DataFrame]


def journeys_of(touches: DataFrame) -> DataFrame:
    """The journeys table of a set of whole users' touches."""
    return J.journey_table(number_touches(touches))


DEFAULT_DERIVED: Mapping[str, Derivation] = {"journeys": journeys_of}


def append_sorted(rows: DataFrame, path: str, by: str) -> None:
    """Add rows to a table of buckets, in files sorted by a column that is looked up later."""
    sorted_rows = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", by)
    sorted_rows.write.mode("append").option("parquet.block.size", ROW_GROUP).partitionBy("bucket").parquet(path)


def touches_of(spark: SparkSession, store_dir: str, users: DataFrame) -> DataFrame:
    """Stored touches, one row each, of ``users`` (``bucket``, ``user_id``)."""
    stored = spark.read.schema(f"{TOUCH_SCHEMA}, bucket int").parquet(f"{store_dir.rstrip('/')}/touches")
    listed = users.limit(MAX_LISTED_USERS + 1).collect()
    if len(listed) <= MAX_LISTED_USERS:
        in_batch = F.col("bucket").isin(list({r.bucket for r in listed})) & F.col("user_id").isin([r.user_id for r in listed])
        found = stored.where(in_batch)
    else:
        found = stored.join(users, ["bucket", "user_id"], "left_semi")
    return found.drop("bucket").dropDuplicates(["event_id"])


def _versions(spark: SparkSession, store: str) -> tuple[int, int]:
    """The first version still read and the last complete one; 0 and -1 in a new store."""
    complete = max(map(int, marks(spark, f"{store}/merges")), default=-1)
    return max(map(int, marks(spark, f"{store}/compacted")), default=0), complete


def _write_version(store: str, version: int, users: DataFrame, tables: Mapping[str, DataFrame], by: Mapping[str, Sequence[str]]) -> None:
    for name, rows in (tables | {"users": users.select("user_id")}).items():
        writer = rows.write.mode("overwrite")
        if by.get(name):
            rows = rows.hint("rebalance", *by[name])
            writer = rows.write.mode("overwrite").partitionBy(*by[name])
        writer.parquet(f"{store}/{name}/version={version}")
    leave_mark(users.sparkSession, f"{store}/merges", str(version))


def merge_touches(
    spark: SparkSession,
    store_dir: str,
    batch: DataFrame,
    derived: Mapping[str, Derivation] = DEFAULT_DERIVED,
    buckets: int = DEFAULT_BUCKETS,
    partitioned_by: Mapping[str, Sequence[str]] = {},
) -> None:
    """Merge a batch of touches (the touch schema, ``is_conversion`` may be null) into the
    store. Each derivation gets all touches of the batch's users and returns rows with their
    ``user_id``; ``partitioned_by`` names columns to split a derived table by."""
    store = store_dir.rstrip("/")
    checkpoint_root(spark)
    new = batch.select(
        "user_id",
        "event_id",
        "ts_ms",
        "channel",
        F.coalesce(F.col("is_conversion"), F.lit(False)).alias("is_conversion"),
        F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    users = new.select("bucket", "user_id").distinct().checkpoint()
    if users.isEmpty():
        return
    # A merge that stops after this loses no touch, and its retry adds copies, which drop
    # out when touches are read.
    append_sorted(new, f"{store}/touches", "user_id")
    touches = touches_of(spark, store, users).checkpoint()
    _, last = _versions(spark, store)
    _write_version(store, last + 1, users, {name: derive(touches) for name, derive in derived.items()}, partitioned_by)


def compact(spark: SparkSession, store_dir: str, derived: Sequence[str], partitioned_by: Mapping[str, Sequence[str]] = {}) -> None:
    """Write the current rows of all derived tables as one version. Folders of earlier
    versions are no longer read and may be deleted."""
    store = store_dir.rstrip("/")
    _, last = _versions(spark, store)
    users = spark.read.parquet(f"{store}/users").where(F.col("version") <= last).select("user_id").distinct()
    _write_version(store, last + 1, users, {name: current_rows(spark, store, name) for name in derived}, partitioned_by)
    leave_mark(spark, f"{store}/compacted", str(last + 1))


def current_rows(spark: SparkSession, store_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """The rows of a derived table as of the last complete merge. With a ``schema`` it may have no rows yet."""
    store = store_dir.rstrip("/")
    first, last = _versions(spark, store)
    live = F.col("version").between(first, last)
    reader = spark.read.schema(f"{schema}, version int") if schema else spark.read
    rows = reader.parquet(f"{store}/{name}").where(live)
    if first < last:
        users = spark.read.schema("user_id bigint, version int").parquet(f"{store}/users").where(live)
        rows = rows.join(users.groupBy("user_id").agg(F.max("version").alias("version")), ["user_id", "version"])
    return rows.drop("version")


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A table of buckets as stored, copies included."""
    return spark.read.parquet(f"{store_dir.rstrip('/')}/{name}").drop("bucket")


def read_journeys(spark: SparkSession, store_dir: str) -> DataFrame:
    """The journeys table: one row per user and journey number."""
    return current_rows(spark, store_dir, "journeys").select(
        "user_id", "journey_no", "converted", "conversion_ms", "touches", "event_ids"
    )
