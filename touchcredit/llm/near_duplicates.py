"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

1. Texts with the same words are one class from the start; only one of each class
   goes on, so thousands of copies cost as much as one.
2. A shingle is five consecutive words, weighted by its count in the text times its
   inverse document frequency. Document frequencies come from all those texts,
   counted in ``2**COUNTER_BITS`` hashed counters: the table has the same size for
   any corpus, and a passage that many documents share loses weight in any of them.
3. Improved consistent weighted sampling draws ``BANDS * ROWS`` shingles from a text;
   two texts draw the same one with a probability equal to their weighted Jaccard
   similarity. Texts that agree on all samples of a band are candidates. At a
   similarity of 0.8 a pair meets in at least one band with probability 0.9996.
4. The members of a band are sorted by their other bands, which puts similar texts
   side by side, and each is paired with the next ``NEIGHBOURS``. As one global sort
   serves all bands, a band that holds a third of the corpus spreads over many tasks.
5. In a crowded band, one with texts further apart than that, every text is also
   compared with the band's most typical one, which joins the copies of an original
   that are less like each other.
6. The exact weighted Jaccard similarity of each pair decides, and linked texts form
   one class. Where a crowded band still has several classes, all its pairs of
   different classes are compared, in blocks, so no pair that shares a band is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.classes import linked_classes
from touchcredit.llm.words import hashed_words, slices, windows
from touchcredit.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
NEIGHBOURS = 2
COUNTER_BITS = 18
# Shingles of one block of a crowded band; a task compares two blocks. A short text
# counts as LEAST_SHINGLES, so that a block doesn't hold too many texts.
BLOCK_SHINGLES, LEAST_SHINGLES = 500_000, 100
# The rarest shingles weigh a tenth more than the commonest: with more, the few words
# that a member of a group of thousands changed would outweigh all that it shares.
IDF_SHARE, IDF_TOP = 0.1, 7.0
_DRAWS = 4096
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma, log-gamma and uniform variates for each hash of a shingle and each sample."""
    random = np.random.default_rng(20)
    shape = (_DRAWS, BANDS * ROWS)
    return random.gamma(2, 1, shape).astype(np.float32), np.log(random.gamma(2, 1, shape)).astype(np.float32), random.random(shape, np.float32)


def _shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's word hashes and their counts; a shorter text is one shingle."""
    runs, _ = windows(words, np.zeros(len(words), np.int8), min(SHINGLE_WORDS, max(1, len(words))))
    return np.unique(runs, return_counts=True)


def _by_text(texts: list[str]) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    for part in slices(texts):
        words, rows = hashed_words(texts[part])
        yield from np.split(words, np.searchsorted(rows, np.arange(1, part.stop - part.start)))


def _sample(shingles: np.ndarray, weights: np.ndarray, variates: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """One value per band, equal for two texts that draw the same shingles in it."""
    gamma, log_gamma, uniform = variates
    samples = np.arange(BANDS * ROWS)
    best = np.full(BANDS * ROWS, np.inf, np.float32)
    drawn = np.zeros(BANDS * ROWS, np.uint64)
    log_weight = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        at = (part & np.uint64(_DRAWS - 1)).astype(np.int64)
        r, shift = gamma[at], uniform[at]
        level = np.floor(log_weight[start : start + 1024] / r + shift)
        value = log_gamma[at] - r * (level - shift + 1)
        least = value.argmin(0)
        found = value[least, samples]
        name = part[least] ^ level[least, samples].astype(np.int64).astype(np.uint64) * _MIX
        drawn = np.where(found < best, name, drawn)
        best = np.minimum(best, found)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in drawn.reshape(BANDS, ROWS).T:
        bands = (bands ^ row) * _MIX
        bands ^= bands >> np.uint64(31)
    return bands


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of one partition hold a shingle of each counter; counter -1 has all texts."""
    total = np.zeros((1 << COUNTER_BITS) + 1, np.int64)
    for batch in batches:
        total[-1] += len(batch)
        for words in _by_text(batch.text.tolist()):
            total[np.unique(_counter(_shingles(words)[0]))] += 1
    used = np.flatnonzero(total)
    yield pd.DataFrame({"counter": np.where(used == 1 << COUNTER_BITS, -1, used), "texts": total[used]})


def _rarity(texts: DataFrame) -> np.ndarray:
    """Weight of a shingle by its counter, from 1 for one in every text to 1 + IDF_SHARE."""
    counts = texts.mapInPandas(_counts, "counter long, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toPandas()
    total = max(1, int(counts.texts[counts.counter == -1].sum()))
    own = counts[counts.counter >= 0]
    frequency = np.ones(1 << COUNTER_BITS)
    frequency[own.counter.to_numpy()] = own.texts.to_numpy()
    return 1 + IDF_SHARE * np.minimum(1, np.log(total / np.minimum(frequency, total)) / IDF_TOP)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near rows of one band; rows at the partition's ends come out again, without ``b``."""
    first = held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        first = rows.head(NEIGHBOURS) if first is None or len(first) < NEIGHBOURS else first
        for step in range(1, NEIGHBOURS + 1):
            same = rows.band.to_numpy()[:-step] == rows.band.to_numpy()[step:]
            yield pd.DataFrame({"a": rows.a.to_numpy()[:-step][same], "b": rows.a.to_numpy()[step:][same], "band": 0, "near": 0, "far": 0})
        held = rows.tail(NEIGHBOURS)
    if held is not None:
        yield pd.concat([first, held]).drop_duplicates(["a", "band"]).assign(b=None)[["a", "b", "band", "near", "far"]]


def _candidates(signatures: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of texts that stand near each other in a band."""
    banded = signatures.select(F.col("rep").alias("a"), F.posexplode("bands").alias("at", "band"), "bands")
    near, far = (F.get("bands", (F.col("at") + step) % BANDS) for step in (1, 2))
    rows = banded.select("a", "band", near.alias("near"), far.alias("far"))
    order, schema = ["band", "near", "far", "a"], "a long, b long, band long, near long, far long"
    pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours, schema).checkpoint()
    ends = pairs.where("b is null").drop("b").coalesce(1).sortWithinPartitions(*order).mapInPandas(_neighbours, schema)
    both = pairs.union(ends).where("b is not null and a <> b")
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _crowded(signatures: DataFrame) -> DataFrame:
    """a, size and band of the texts in bands that neighbours don't cover, with the band's texts and size."""
    rows = signatures.select(F.col("rep").alias("a"), F.greatest("size", F.lit(LEAST_SHINGLES)).alias("size"), F.explode("bands").alias("band"))
    bands = rows.groupBy("band").agg(F.count("*").alias("texts"), F.sum("size").alias("band_size"))
    return rows.join(bands.where(F.col("texts") > NEIGHBOURS + 1).checkpoint(), "band").checkpoint()


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK_SHINGLES).cast("int")


def _typical_tasks(crowded: DataFrame) -> DataFrame:
    """Tasks that compare the texts of crowded bands with the most typical one of their band.

    That is the text whose bands hold the most texts. Bands with the same typical text
    share their tasks.
    """
    weight = crowded.groupBy("a").agg(F.sum("texts").alias("weight"))
    typical = crowded.join(weight, "a").groupBy("band").agg(F.max_by("a", F.struct("weight", -F.col("a"))).alias("key"), F.first("band_size").alias("band_size")).checkpoint()
    sized = typical.groupBy("key").agg(_blocks(F.sum("band_size")).alias("blocks")).checkpoint()
    others = crowded.select("a", "band").join(typical.join(sized, "key").select("band", "key", "blocks").checkpoint(), "band").where("a <> key")
    placed = others.select("key", F.lit(0).alias("i"), F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("j"), "a", F.lit(False).alias("leads"), F.col("a").alias("label")).distinct()
    leading = sized.select("key", F.lit(0), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), F.col("key"), F.lit(True), F.col("key"))
    return placed.union(leading)


def _open_tasks(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """Tasks that compare all texts of different classes in each crowded band.

    The largest class of a band needs no comparison within itself: its blocks meet
    those of the other texts only, which also meet each other.
    """
    rows = crowded.join(classes, F.col("a") == F.col("node"), "left").select("a", "size", "band", F.coalesce("class_id", "a").alias("label")).checkpoint()
    by_class = rows.groupBy("band", "label").agg(F.sum("size").alias("size"), F.bit_xor(F.xxhash64("a")).alias("members"))
    bands = by_class.groupBy("band").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.max("size").alias("main_size"), F.sum("size").alias("size"), F.bit_xor("members").alias("members"))
    # Bands with the same texts are compared once.
    several = bands.where("size > main_size").dropDuplicates(["members", "size"])
    cut = several.select("band", "main", _blocks(F.col("size") - F.col("main_size")).alias("rest"), _blocks(F.col("main_size")).alias("mains")).checkpoint()
    placed = rows.join(cut, "band").withColumn("own", F.when(F.col("label") == F.col("main"), F.col("rest") + F.pmod(F.xxhash64("a"), "mains")).otherwise(F.pmod(F.xxhash64("a"), "rest")).cast("int"))
    met = F.when(F.col("own") < F.col("rest"), F.col("rest") + F.col("mains")).otherwise(F.col("rest"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).where("own <> other")
    return tasks.select(F.col("band").alias("key"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "a", (F.col("own") < F.col("other")).alias("leads"), "label")


def _links(texts: list[str], leads: np.ndarray, labels: np.ndarray, rarity: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of labels that join each leading text with all texts like it, the most typical first."""
    counted = [_shingles(words) for words in _by_text(texts)]
    starts = np.cumsum([0, *(len(x) for x, _ in counted)])
    names = np.concatenate([x for x, _ in counted])
    weights = np.concatenate([n for _, n in counted]) * rarity[_counter(names)]
    _, at, held = np.unique(names, return_inverse=True, return_counts=True)
    totals, common = np.add.reduceat(weights, starts[:-1]), np.add.reduceat(held[at], starts[:-1])
    links, own = [], np.zeros(len(held))
    for i in sorted(np.flatnonzero(leads), key=lambda i: -common[i]):
        apart = labels != labels[i]
        if not apart.any():
            continue
        part = slice(starts[i], starts[i + 1])
        own[at[part]] = weights[part]
        shared = np.add.reduceat(np.minimum(weights, own[at]), starts[:-1])
        own[at[part]] = 0
        joined = np.unique(labels[apart & (shared >= similarity * (totals[i] + totals - shared))])
        links += [(labels[i], label) for label in joined]
        labels = np.where(np.isin(labels, joined), labels[i], labels)
    return links


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every document; the class is its least doc_id.

    Null texts count as empty, and texts without words are one class. Rows without a
    doc_id are in no class of others.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(texts))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        variates = _variates()
        for batch in batches:
            keys, sizes, bands = [], [], []
            for words in _by_text(batch.text.tolist()):
                shingles, times = _shingles(words)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                bands.append(_sample(shingles, times * rarity.value[_counter(shingles)], variates).view(np.int64) if len(words) else None)
            yield pd.DataFrame({"doc_id": batch.doc_id, "words": keys, "size": sizes, "bands": bands})

    signed_docs = texts.mapInPandas(signed, "doc_id long, words binary, size long, bands array<long>").checkpoint()
    copies = signed_docs.groupBy("words").agg(F.min("doc_id").alias("rep"), F.first("size").alias("size"), F.min_by("bands", "doc_id").alias("bands"))
    signatures = copies.where("rep is not null and bands is not null")
    pairs = _candidates(signatures).checkpoint()
    crowded = _crowded(signatures)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for one, other in zip(_by_text(batch.text_a.tolist()), _by_text(batch.text_b.tolist()), strict=True):
                (x, n), (y, m) = _shingles(one), _shingles(other)
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                n, m = n * rarity.value[_counter(x)], m * rarity.value[_counter(y)]
                shared = np.minimum(n[i], m[j]).sum()
                found.append(shared >= similarity * (n.sum() + m.sum() - shared))
            yield batch.loc[found, ["a", "b"]]

    def compared(task: pd.DataFrame) -> pd.DataFrame:
        found = _links(task.text.tolist(), task.leads.to_numpy(), task.label.to_numpy(), rarity.value, similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def links(tasks: DataFrame) -> DataFrame:
        whole = tasks.join(texts.withColumnRenamed("doc_id", "a"), "a")
        return whole.groupBy("key", "i", "j").applyInPandas(compared, "a long, b long")

    paired = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    first = pairs.join(paired.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    whole = first.join(paired.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    near = whole.select("a", "b", "text_a", "text_b").mapInPandas(alike, "a long, b long")
    classes = linked_classes(near.union(links(_typical_tasks(crowded))))
    joined = linked_classes(links(_open_tasks(crowded, classes))).toDF("label", "joined")
    named = copies.select("words", "rep").join(classes, F.col("rep") == F.col("node"), "left").select("words", F.coalesce("class_id", "rep").alias("label"))
    named = named.join(joined, "label", "left").select("words", F.coalesce("joined", "label").alias("class_id"))
    return signed_docs.join(named, "words").select("doc_id", "class_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    classes = near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
