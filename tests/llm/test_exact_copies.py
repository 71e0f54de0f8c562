"""The index of exact copies: kept documents, insertion, deletion, overflow."""

from __future__ import annotations

import hashlib
import random

import pytest

from touchcredit.llm import exact_copies as E

SCHEMA = "doc_id long, text string, digest long, copies long"
# Made-up rows: null and empty texts, null and repeated ids, texts that differ in white space.
ROWS = [(5, None), (4, ""), (6, " "), (7, "\t\n"), (3, "a b"), (2, "a\u000b\r\nb"), (2, "a b"), (None, "a b"), (None, "only"), (9, "a b"), (8, "e " * 100_000)]


def _digest(n: int) -> bytes:
    return hashlib.sha256(str(n).encode()).digest()


def test_kept_documents(spark, scratch):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in ROWS], SCHEMA).repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = E.document_copies(spark, scratch).collect()
    assert len(rows) == len(ROWS)
    groups = {}
    for r in rows:
        groups.setdefault(r.text_sha256, []).append(r)
    assert sorted((g[0].keep_id or 0, len(g)) for g in groups.values()) == [(0, 1), (2, 4), (4, 2), (6, 2), (8, 1), (9, 1)]
    for group in groups.values():
        assert {r.group_size for r in group} == {len(group)}
        assert [r.doc_id for r in group if r.kept] == [group[0].keep_id]
    assert hashlib.sha256(b"a b").hexdigest() in groups


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert E.document_copies(spark, scratch).collect() == []


@pytest.mark.parametrize("buckets", [1, 64])
def test_filter_equals_a_dictionary(buckets):
    """From one bucket on, the filter overflows again and again."""
    pick = random.Random(buckets)
    index, live = E.CuckooIndex(buckets), {}
    for _ in range(6_000):
        n = pick.randrange(1_500)
        if pick.random() < 0.6:
            index.insert(_digest(n), n, 0)
            live[n] = live.get(n, 0) + 1
        else:
            index.delete(_digest(n))
            live[n] = max(live.get(n, 0) - 1, 0)
    index = E.CuckooIndex.of(index.row(0))
    for n in range(1_500):
        at = index.find(_digest(n))
        assert (index.copies[at] if at >= 0 else 0) == live.get(n, 0)
    held = [_digest(n) for n, copies in live.items() if copies]
    assert E.may_hold(index.prints.tobytes(), held).all()
    assert E.may_hold(index.prints.tobytes(), [_digest(n) for n in range(10_000, 20_000)]).mean() < 0.01


def test_later_batches_and_deletions(spark, monkeypatch):
    def digests(texts, first=0):
        rows = [(i, f"text {t}") for i, t in enumerate(texts, first)]
        return E.text_digests(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()

    def known(index, texts):
        return {r.keep_id: r.copies for r in E.known_digests(index, digests(texts), 3).collect()}

    index = E.changed_index(E.empty_index(spark), digests([0, 1, 2, 2]), 3).checkpoint()
    index = E.changed_index(index, digests([2, 3], first=10), 3).checkpoint()
    assert known(index, [0, 2, 2, 3, 4]) == {0: 1, 2: 3, 11: 1}
    index = E.changed_index(index, digests([0, 2, 9]), 3, delete=True).checkpoint()
    assert known(index, [0, 2, 3, 9]) == {2: 2, 11: 1}
