"""The whole corpus pipeline on a small table with null and repeated ids and repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _rank int"


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(words))


def test_each_row_is_judged_by_itself(spark, scratch):
    # Made-up documents: toxic ones hold the word "vileword".
    item = prose(900, 30)
    toxic = [f"{prose(s, 30)} vileword you vileword {prose(s + 1, 20)}" for s in range(100, 160)]
    clean = [prose(s) for s in range(200, 260)]
    learned = list(enumerate(toxic + clean, 1000))
    rows = [
        (1, prose(1)),
        (1, prose(1)),  # the same row twice
        (1, prose(2)),  # another text under the same id
        (None, prose(3)),
        (None, f"{prose(4, 20)} {item} {prose(5, 20)}"),  # leaked, without an id
        (2, f"{prose(6, 20)} {item} {prose(7, 20)}"),  # leaked, under the id of a clean text
        (2, prose(8)),
        (3, prose(3)),  # a copy of the text without an id
        (4, "write to ann@example.com today"),
    ]
    documents = [(i, t, "en", "made up", len(t), 0) for i, t in rows + learned]
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int("vileword" in t)) for i, t in learned]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = corpus_pipeline.run(spark, scratch).collect()
    texts = [r.decoded for r in left]
    assert not any("vileword" in t for t in texts)
    assert sorted(t for t in texts if t not in clean) == sorted([prose(1), prose(2), prose(3), prose(8), "write to [email] today"])
    assert sorted(t for t in texts if t in clean) == sorted(clean)
    assert sum(r.doc_id == 2 for r in left) == 1


def test_rows_are_numbered_with_and_without_files(spark, scratch):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "doc_id long, text string").repartition(3)
    docs.write.parquet(scratch + "/docs")
    for table in (docs, spark.read.parquet(scratch + "/docs")):
        rows = corpus_pipeline.numbered_rows(spark, table)
        assert rows.columns == ["doc_id", "text", "_row"]
        assert len({r._row for r in rows.collect()}) == 4
        assert sorted(map(str, rows.collect())) == sorted(map(str, rows.collect()))
