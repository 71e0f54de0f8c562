"""Toxicity scores: FTRL-proximal logistic regression over hashed word features.

A text's features are its distinct words, neighbouring word pairs and pairs that
skip one word, hashed into ``2**BITS`` slots. FTRL-proximal keeps a learning rate
per slot, and its L1 term leaves most slots at exactly zero, so the fitted model is
a short list of slots and weights that every task can hold.

The fit reads at most about ``MAX_EXAMPLES`` labelled texts, chosen by a hash of the
document id; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.words import hashed_words, slices, windows

BITS = 22
MAX_EXAMPLES = 16_000
EPOCHS = 10
ALPHA, BETA, L1 = 1.0, 1.0, 20.0
# Toxic texts are few, so each counts for two in the fit.
TOXIC_WEIGHT = 2.0
REJECT_AT = 0.7


@dataclass(frozen=True)
class Model:
    """Sorted feature slots with their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; an empty text has the intercept alone."""
        total = np.full(len(texts), self.intercept)
        if len(self.slots):
            slots, rows = _features(texts)
            at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
            known = self.slots[at] == slots
            pairs = np.unique(rows[known] * len(self.slots) + at[known])
            total += np.bincount(pairs // len(self.slots), self.weights[pairs % len(self.slots)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of words, word pairs and skip pairs, and the text of each; slots may repeat."""
    words, rows = hashed_words(texts)
    pairs, pair_rows = windows(words, rows, 2)
    skips = words[:-2] * np.uint64(3) ^ words[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    inside = rows[:-2] == rows[2:]
    slots = np.concatenate([words, pairs, skips[inside]]) >> np.uint64(64 - BITS)
    return slots.astype(np.int64), np.concatenate([rows, pair_rows, rows[:-2][inside]])


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices(batch.text.tolist()):
            rows = batch.iloc[part]
            slots, of = _features(rows.text.tolist())
            keys = np.unique(of << BITS | slots)
            ends = np.searchsorted(keys >> BITS, np.arange(1, len(rows)))
            features = np.split((keys & (1 << BITS) - 1).astype(np.int32), ends)
            yield pd.DataFrame({"turn": rows.turn, "label": rows.label, "features": features})


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """FTRL-proximal over the examples in the order of ``turn``; slot -1 is the intercept."""
    data = [b for b in batches if len(b)]
    if not data:
        return
    examples = pd.concat(data).sort_values("turn", kind="stable")
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(ni)) / ALPHA)

    cases = [(np.append(f, 1 << BITS), y) for f, y in zip(examples.features, examples.label, strict=True)]
    for _ in range(EPOCHS):
        for slots, label in cases:
            zi, ni = z[slots], n[slots]
            w = weights(zi, ni)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - label
            error *= TOXIC_WEIGHT if label else 1.0
            z[slots] = zi + error - (np.sqrt(ni + error * error) - np.sqrt(ni)) / ALPHA * w
            n[slots] = ni + error * error
    w = weights(z, n)
    used = np.flatnonzero(w)
    yield pd.DataFrame({"slot": np.where(used == 1 << BITS, -1, used), "weight": w[used]})


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers.

    Null labels are left out and null texts count as empty. Without any label the
    model is empty and scores every text 0.5.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, max_examples / max(1, known.count()))
    turn = F.pmod(F.xxhash64(F.lit("example"), "doc_id"), F.lit(1 << 30))
    chosen = known.select("doc_id", "label", turn.alias("turn")).where(F.col("turn") < int(share * (1 << 30)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("turn", "label", "text")
    examples = rows.mapInPandas(_examples, "turn long, label int, features array<int>")
    fitted = examples.repartition(1).mapInPandas(_fit, "slot long, weight double").toPandas().sort_values("slot")
    slots = fitted[fitted.slot >= 0]
    return Model(slots.slot.to_numpy(), slots.weight.to_numpy(), float(fitted[fitted.slot < 0].weight.sum()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every document; repeated rows are scored each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            scores = [shared.value.score(texts[part]) for part in slices(texts)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": np.concatenate([np.empty(0), *scores])})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(scored, "doc_id long, score double")


def accepted(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below ``REJECT_AT``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            scores = [shared.value.score(texts[part]) for part in slices(texts)]
            yield batch.filter(pa.array(np.concatenate([np.empty(0), *scores]) < REJECT_AT))

    return docs.mapInArrow(kept, docs.schema)


def held_out(doc_id: str = "doc_id", parts: int = 3) -> F.Column:
    """Whether a document is kept from learning: one part of ``parts`` by its id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model fitted on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = score(docs, fit(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
