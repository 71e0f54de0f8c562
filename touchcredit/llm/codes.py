"""Vector compression: each part of a vector as the number of its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their
components. A part starts at its own sum and the search expands outward: by Cauchy-Schwarz
the squared gap between two sums, divided by the number of components, is at most the
squared distance. Once it strictly exceeds the best distance so far, no entry further
out can be as near. All of it is integer arithmetic; ties go to the lower index.

Parts with close sums are searched together, a few entries at a time on either side, and
go on until the last of them is done, so each step is one array operation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.vectors import column, filled, integers, is_usable, summed_by_slot
from touchcredit.session import fresh_dir
from touchcredit.sources.tables import read_table

# Parts searched together, and entries compared at once on one side.
GROUP, STEP = 64, 8


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every part, and the squared distance."""
    size = parts.shape[1]
    by_sum = np.argsort(entries.sum(axis=1), kind="stable")
    ordered, sums = entries[by_sum], entries.sum(axis=1)[by_sum]
    part_sums = parts.sum(axis=1)
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max // (2 * size))
    by_part_sum = np.argsort(part_sums, kind="stable")
    for begin in range(0, len(parts), GROUP):
        group = by_part_sum[begin : begin + GROUP]
        low = high = int(np.searchsorted(sums, part_sums[group[len(group) // 2]]))
        while True:
            sides = []
            if low > 0 and (np.maximum(part_sums[group] - sums[low - 1], 0) ** 2 <= size * best[group]).any():
                sides.append(slice(max(low - STEP, 0), low))
                low = sides[-1].start
            if high < len(sums) and (np.maximum(sums[high] - part_sums[group], 0) ** 2 <= size * best[group]).any():
                sides.append(slice(high, min(high + STEP, len(sums))))
                high = sides[-1].stop
            if not sides:
                break
            for side in sides:
                gaps = parts[group][:, None, :] - ordered[None, side]
                squares = np.einsum("ijk,ijk->ij", gaps, gaps)
                # Of equally near entries the one with the lowest index.
                least = squares.min(axis=1)
                found = np.where(squares == least[:, None], by_sum[side], len(entries)).min(axis=1)
                closer = (least < best[group]) | ((least == best[group]) & (found < index[group]))
                index[group[closer]], best[group[closer]] = found[closer], least[closer]
    return index, best


def _sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and component sums of the parts nearest to each entry, once a task."""
    n_parts, n_entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(n_parts * n_entries, np.int64), np.zeros((n_parts * n_entries, size), np.int64)
        for batch in filled(batches):
            vectors = integers(column(batch, "embedding"), n_parts * size)
            for p in range(n_parts):
                part = vectors[:, p * size : (p + 1) * size]
                slots = p * n_entries + nearest_entries(part, books[p])[0]
                np.add.at(totals, slots, part)
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
            names=["slot", "n", "sums"],
        )

    return sums


def trained_codebooks(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) of usable vectors of one size. They start as the parts of the
    vectors with the smallest ids, fewer than ``n_entries`` if there are fewer vectors; an unused
    entry stays as it is."""
    first = vectors.orderBy("vec_id", "embedding").limit(n_entries).collect()
    if not first:
        return np.zeros((n_parts, 0, 0), np.int64)
    size = len(first[0].embedding)
    start = integers(np.array([r.embedding for r in first]).reshape(-1), size)
    books = np.ascontiguousarray(start.reshape(len(first), n_parts, size // n_parts).transpose(1, 0, 2))
    for _ in range(rounds):
        partial = vectors.select("embedding").mapInArrow(_sums(books), "slot int, n long, sums array<long>")
        flat = books.reshape(-1, size // n_parts).copy()
        for slot, (n, total) in summed_by_slot(partial, size // n_parts).items():
            flat[slot] = total // n
        books = flat.reshape(books.shape)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``code`` (two hex digits a part) and ``error`` (squared distance to what the code
    stands for) of every vector, next to its other columns."""
    n_parts, _, size = books.shape
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            whole = integers(column(batch, "embedding"), n_parts * size)
            found = [nearest_entries(whole[:, p * size : (p + 1) * size], books[p]) for p in range(n_parts)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * n_parts] for i in range(0, len(digits), 2 * n_parts)]
            error = sum(square for _, square in found)
            yield pa.RecordBatch.from_arrays([*[column(batch, c) for c in others], pa.array(codes), pa.array(error)], names=[*others, "code", "error"])

    schema = ", ".join([*[f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others], "code string, error long"])
    return vectors.select(*others, "embedding").mapInArrow(encoded, schema)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of four parts, 256 entries a codebook, four rounds of training.

    Vectors that are null or hold null or non-finite components are left out, as is one whose
    size isn't that of the vector with the smallest id. Per vector: its code and error, the
    error summed over its label (nulls together), and the SHA-256 of all codebooks.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    vectors = vectors.where(is_usable(F.col("embedding")))
    first = vectors.select(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    vectors = vectors.where(F.size("embedding") == F.lit(first))
    books = trained_codebooks(vectors, n_parts=4, n_entries=256, rounds=4)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    folder = fresh_dir(spark, "codes")
    if books.size:
        encode(vectors, books).write.parquet(folder)
        codes = spark.read.parquet(folder)
    else:
        codes = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
