"""Find benchmark items that documents contain, by greedy string tiling.

A document and an item that share five consecutive words become a candidate pair.
Tiling then marks the longest run of words that both hold and neither has used yet,
again and again, so a passage whose sentences were moved around is still covered.
An item counts as leaked when tiles cover at least ``COVERAGE`` of its words.

The item runs pass through a Bloom filter of fixed size, so the scan of the
documents carries the same 2 MB whatever the benchmark's size; what the filter lets
through by chance falls out in the join that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.words import hashed_words, slices, windows
from touchcredit.session import checkpoint_root

SEED_WORDS = 5
MIN_TILE = 3
COVERAGE = 0.5
_FILTER_BITS = 24
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _runs(words: np.ndarray, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of ``size`` words without a used one."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])
    hashes = (sums[size:] - sums[:-size]) * _powers(_UNBASE, n)
    marks = np.concatenate([[0], np.cumsum(used)])
    free = np.flatnonzero(marks[size:] == marks[:-size])
    return free, hashes[free]


def tiles(doc: np.ndarray, item: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word-hash arrays: (start in doc, start in item, words), longest first."""
    used_doc, used_item, found = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    top = min(len(doc), len(item))

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = _runs(item, used_item, size)
        of, other = _runs(doc, used_doc, size)
        hit = np.isin(other, hashes)
        return at, hashes, of[hit], other[hit]

    while top >= least:
        low, high = least - 1, top
        while low < high:  # a shared run of n words holds one of n - 1
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[2]) else (low, middle - 1)
        top = low
        if top < least:
            break
        at, hashes, of, other = shared(top)
        before = len(found)
        for i, h in zip(of, other, strict=True):
            if used_doc[i : i + top].any():
                continue
            for j in at[hashes == h]:
                if not used_item[j : j + top].any() and np.array_equal(doc[i : i + top], item[j : j + top]):
                    used_doc[i : i + top] = used_item[j : j + top] = True
                    found.append((int(i), int(j), top))
                    break
        if len(found) == before:
            top -= 1
    return found


def _seeds(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return windows(*hashed_words(texts), SEED_WORDS)


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seeds, rows = _seeds(batch.text.tolist())
        yield pd.DataFrame({"seed": seeds.view(np.int64), "item_id": batch.item_id.to_numpy()[rows]})


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bits of all item runs, as bytes; the rows collected are at most ``2**_FILTER_BITS / 32``."""
    slot = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    words = seeds.groupBy(F.shiftright(slot, 5).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _FILTER_BITS}) & 31 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << _FILTER_BITS - 5, np.uint32)
    bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and item it leaks: doc_id, item_id, covered (share), tiles.

    ``tiles`` lists (start in the document, start in the item, words), counted in
    words. Null texts and items of fewer than five words match nothing; repeated
    documents and items are matched each.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("text is not null")
    seeds = items.mapInPandas(_item_seeds, "seed long, item_id long").distinct()
    bits = docs.sparkSession.sparkContext.broadcast(_filter(seeds))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for part in slices(texts):
                found, rows = _seeds(texts[part])
                slot = found >> np.uint64(64 - _FILTER_BITS)
                hit = bits.value[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & np.uint32(1) == 1
                found, rows = found[hit].view(np.int64), rows[hit]
                own = np.unique(rows)
                if not len(own):
                    continue
                lists = np.split(found, np.searchsorted(rows, own[1:]))
                yield batch.iloc[part].iloc[own].assign(seeds=[np.unique(x) for x in lists])

    whole = docs.select("doc_id", "text").where("text is not null")
    suspected = whole.mapInPandas(suspects, "doc_id long, text string, seeds array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = suspected.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item_id").distinct()
    wanted = pairs.join(items, "item_id").groupBy("row").agg(F.collect_list(F.struct("item_id", F.col("text").alias("item"))).alias("items"))

    def tiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, own in zip(batch.doc_id, batch.text, batch["items"], strict=True):
                doc, _ = hashed_words([text])
                for x in own:
                    item, _ = hashed_words([x["item"]])
                    found = tiles(doc, item)
                    out.append((doc_id, x["item_id"], sum(t[2] for t in found) / len(item), [list(t) for t in found]))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "covered", "tiles"])

    matched = suspected.join(wanted, "row").select("doc_id", "text", "items")
    return matched.mapInPandas(tiled, "doc_id long, item_id long, covered double, tiles array<array<int>>").where(F.col("covered") >= coverage)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
