"""Exact copies of texts, found with an index of cuckoo filters.

The index holds the digest of every live text. It is cut into shards by digest, each of them one row of a
table: a cuckoo filter of short fingerprints, and the *content* it stands for, which is
the full digests with the document that stays and the number of copies. A slot of the filter names
the content it was made from, so a hit is verified against just the entries in its two
buckets. When a filter overflows, it is built anew at twice the size from the stored digests.

A lookup first reads the filters alone, and the content only for what they don't rule
out. Texts inserted together are combined by digest before they are shuffled, so
a text that makes up a third of all rows reaches its shard as a few rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.session import fresh_dir
from touchcredit.sources.tables import read_table

# Texts a shard is made for; it can grow beyond that.
SHARD_TEXTS = 4_096
# Rows of a task that are combined at a time.
COMBINED_ROWS = 100_000
SLOTS = 4
_KICKS = 200
# Documents without an id come after all others.
_NO_ID = 2**63 - 1
INDEX = "shard long, prints binary, slots binary, digests array<binary>, docs array<long>, rows array<long>, copies array<long>"


def _spread(prints: np.ndarray | int) -> np.ndarray | int:
    """Distance between the two buckets of a fingerprint, to be XORed."""
    return prints * 0x5BD1E995 >> 7


class CuckooIndex:
    """The filter and content of one shard."""

    def __init__(self, buckets: int = SHARD_TEXTS // 2) -> None:
        self.digests: list[bytes] = []
        self.docs: list[int] = []
        self.rows: list[int] = []
        self.copies: list[int] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * SLOTS * buckets))
        self.slots = array("i", bytes(4 * SLOTS * buckets))

    def _place_of(self, digest: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[8:14], "little") & self.mask
        return print_, first, first ^ (_spread(print_) & self.mask)

    def _slot(self, digest: bytes) -> int:
        """The slot that holds the digest, or -1."""
        print_, *buckets = self._place_of(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == print_ and self.digests[self.slots[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """The number of the digest's content, or -1."""
        slot = self._slot(digest)
        return self.slots[slot] if slot >= 0 else -1

    def insert(self, digest: bytes, doc: int, row: int, copies: int = 1) -> None:
        """Count a text's copies in; of all copies ever inserted, the one with the least id, and
        of those the first row, stays."""
        at = self.find(digest)
        if at < 0:
            self.digests.append(digest)
            self.docs.append(doc)
            self.rows.append(row)
            self.copies.append(copies)
            self._place(len(self.digests) - 1)
            return
        self.copies[at] += copies
        if (doc, row) < (self.docs[at], self.rows[at]):
            self.docs[at], self.rows[at] = doc, row

    def delete(self, digest: bytes, copies: int = 1) -> None:
        """Take copies of a text out. The text is gone with its last copy."""
        slot = self._slot(digest)
        if slot < 0:
            return
        at = self.slots[slot]
        self.copies[at] -= copies
        if self.copies[at] <= 0:
            self.prints[slot] = 0

    def _place(self, at: int) -> None:
        print_, bucket, other = self._place_of(self.digests[at])
        for kick in range(_KICKS):
            for b in (bucket, other):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.slots[slot] = print_, at
                        return
            # Both buckets are full: take the place of one entry, which moves to its other bucket.
            slot = other * SLOTS + kick % SLOTS
            print_, self.prints[slot] = self.prints[slot], print_
            at, self.slots[slot] = self.slots[slot], at
            bucket = other
            other = bucket ^ (_spread(print_) & self.mask)
        self._clear(2 * (self.mask + 1))
        for live in range(len(self.digests)):
            if self.copies[live] > 0:
                self._place(live)

    def row(self, shard: int) -> dict:
        """The shard as a row of the index, without what was deleted."""
        if min(self.copies, default=1) <= 0:
            live = [i for i, n in enumerate(self.copies) if n > 0]
            for name in ("digests", "docs", "rows", "copies"):
                held = getattr(self, name)
                setattr(self, name, [held[i] for i in live])
            self._clear(self.mask + 1)
            for at in range(len(live)):
                self._place(at)
        held = {name: getattr(self, name) for name in ("digests", "docs", "rows", "copies")}
        return {"shard": shard, "prints": self.prints.tobytes(), "slots": self.slots.tobytes()} | held

    @classmethod
    def of(cls, row: dict) -> CuckooIndex:
        index = cls(len(row["prints"]) // (2 * SLOTS))
        index.prints, index.slots = array("H", row["prints"]), array("i", row["slots"])
        for name in ("digests", "docs", "rows", "copies"):
            setattr(index, name, list(row[name]))
        return index


def may_hold(prints: bytes, digests: list[bytes]) -> np.ndarray:
    """Which digests a filter doesn't rule out, from its fingerprints alone."""
    table = np.frombuffer(prints, np.uint16).reshape(-1, SLOTS)
    heads = np.frombuffer(b"".join(d[:16] for d in digests), np.uint16).reshape(-1, 8).astype(np.int64)
    own = np.maximum(heads[:, 0], 1)
    first = (heads[:, 4] | heads[:, 5] << 16 | heads[:, 6] << 32) & (len(table) - 1)
    other = first ^ (_spread(own) & (len(table) - 1))
    return (table[first] == own[:, None]).any(axis=1) | (table[other] == own[:, None]).any(axis=1)


def plain_text(text: Column) -> Column:
    """A text with every run of white space as one blank; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, a number for each row, and the SHA-256 digest of its plain text. Write it before use: rows
    are numbered anew whenever it is computed."""
    digest = F.unhex(F.sha2(plain_text(F.col("text")).cast("binary"), 256))
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), digest.alias("digest"))


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of a text within a task as one row, with its least document and their number."""

    def combine(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held).sort_values(["doc", "row"]).groupby("digest", sort=False)
        return rows.agg(shard=("shard", "first"), doc=("doc", "first"), row=("row", "first"), copies=("copies", "sum")).reset_index()

    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= COMBINED_ROWS:
            yield combine(held)
            held = []
    if held:
        yield combine(held)


def _by_shard(digests: DataFrame, shards: int) -> DataFrame:
    """Digests with their shard, combined before they are shuffled."""
    placed = digests.select(
        "digest",
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        "row",
        F.lit(1).cast("long").alias("copies"),
    )
    return placed.mapInPandas(_combined, "digest binary, shard long, doc long, row long, copies long")


def shards_for(texts: int) -> int:
    return max(1, -(-texts // SHARD_TEXTS))


def _changed(delete: bool):
    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        index = CuckooIndex.of(old.to_pylist()[0]) if old.num_rows else CuckooIndex()
        for change_ in new.to_pylist():
            if delete:
                index.delete(change_["digest"], change_["copies"])
            else:
                index.insert(change_["digest"], change_["doc"], change_["row"], change_["copies"])
        shard = (new if new.num_rows else old).column("shard")[0].as_py()
        row = index.row(shard)
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 3]
        return pa.table([pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)], names=list(row))

    return change


def changed_index(index: DataFrame, digests: DataFrame, shards: int, delete: bool = False) -> DataFrame:
    """The index with the texts of ``digests`` inserted, or deleted. ``shards`` stays the same for
    the life of an index. Deleting a text that isn't there changes nothing."""
    grouped = _by_shard(digests, shards).groupBy("shard")
    return index.groupBy("shard").cogroup(grouped).applyInArrow(_changed(delete), INDEX)


def empty_index(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INDEX)


def known_digests(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The distinct texts of ``digests`` that the index holds: ``digest, keep_id, copies``."""

    def probe(old: pa.Table, new: pa.Table) -> pa.Table:
        if not old.num_rows or not new.num_rows:
            return new.slice(0, 0).select(["shard", "digest"])
        return new.select(["shard", "digest"]).filter(pa.array(may_hold(old.column("prints")[0].as_py(), new.column("digest").to_pylist())))

    def verify(old: pa.Table, hits: pa.Table) -> pa.Table:
        held = CuckooIndex.of(old.to_pylist()[0]) if old.num_rows and hits.num_rows else CuckooIndex(1)
        asked = sorted(set(hits.column("digest").to_pylist()))
        found = [(digest, at) for digest in asked if (at := held.find(digest)) >= 0]
        return pa.table(
            {
                "digest": pa.array([digest for digest, _ in found], pa.binary()),
                "keep_id": pa.array([None if held.docs[at] == _NO_ID else held.docs[at] for _, at in found], pa.int64()),
                "copies": pa.array([held.copies[at] for _, at in found], pa.int64()),
            }
        )

    filters = index.select("shard", "prints").groupBy("shard")
    hits = filters.cogroup(_by_shard(digests, shards).groupBy("shard")).applyInArrow(probe, "shard long, digest binary")
    return index.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(verify, "digest binary, keep_id long, copies long")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts: the one with the least id and, should an
    id repeat, its first row. Texts are equal if they differ in white space only; null is
    an empty text."""
    folder = fresh_dir(spark, "exact_copies")
    text_digests(read_table(spark, tables_dir, "documents")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    shards = shards_for(digests.count())
    changed_index(empty_index(spark), digests, shards).write.parquet(f"{folder}/index")
    content = F.arrays_zip("digests", "docs", "rows", "copies")
    groups = spark.read.schema(INDEX).parquet(f"{folder}/index").select(F.inline(content)).where("copies > 1")
    groups = groups.select(F.col("digests").alias("digest"), F.col("docs").alias("_doc"), F.col("rows").alias("_row"), "copies")
    keep = F.when(F.col("_row").isNull(), F.col("doc_id")).otherwise(F.nullif("_doc", F.lit(_NO_ID)))
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
