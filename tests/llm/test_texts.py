"""Operators over small document tables, with null, empty, repeated and very long texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import decontamination, licenses, near_duplicates, quality, sanitize, secrets, toxicity
from touchcredit.session import ReplacedTables

SCHEMA = "doc_id long, text string, lang string, seed long, row long"


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns named like internal ones."""
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (4, prose(1)), (5, prose(1)), (6, prose(2, 30_000)), (None, prose(3)), (7, "e" * 50_000)]
    return spark.createDataFrame([(i, t, None, 0, 0) for i, t in rows], SCHEMA).cache()


def test_near_duplicates_equal_brute_force(spark):
    texts = {}
    for base in range(12):
        words = prose(base).split()
        for copy in range(6):
            changed = list(words)
            for at in random.Random(base * 10 + copy).sample(range(len(words)), copy // 2):
                changed[at] = f"new{copy}"
            texts[base * 6 + copy] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    runs = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    for a in texts:
        for b in texts:
            likeness = len(runs[a] & runs[b]) / len(runs[a] | runs[b])
            if likeness >= 0.83:
                assert found[a] == found[b]
            if likeness < 0.01:
                assert found[a] != found[b]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 20_000])
def test_thousands_of_copies_of_one_text_are_one_class(spark, monkeypatch, block):
    """Each copy is like the original, but less like the other copies."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    original = prose(7, 200).split()
    texts = [" ".join(original)]
    for copy in range(2000):
        changed = list(original)
        for at in random.Random(copy).sample(range(len(original)), 3):
            changed[at] = f"new{copy}x{at}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_all_pairs_of_a_crowded_band_are_compared(spark, monkeypatch):
    """Pairs of like texts among many that resemble each other less, without an original."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    shared, texts = prose(8, 100).split(), []
    for pair in range(60):
        own = [*shared, *prose(1000 + pair, 30).split()]
        texts += [" ".join(own), " ".join([*own[:-2], f"end{pair}"])]
    docs = spark.createDataFrame([(i * 37 % 120, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(found[2 * i * 37 % 120] == found[(2 * i + 1) * 37 % 120] for i in range(60))
    assert len(set(found.values())) == 60


def test_near_duplicates_of_odd_rows(odd):
    found = sorted((r.doc_id or 0, r.class_id) for r in near_duplicates.near_duplicate_classes(odd).collect())
    assert found == [(0, None), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7)]
    assert near_duplicates.near_duplicate_classes(odd.limit(0)).count() == 0


def test_reordered_benchmark_passages_are_found(spark, odd):
    item = prose(50, 30).split()
    moved = " ".join([*prose(51).split(), *item[15:], *prose(52, 5).split(), *item[:15]])
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(90, moved)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(53, 30)), (3, None), (4, "x")], "item_id long, text string")
    rows = decontamination.leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.covered) for r in rows] == [(90, 1, 1.0)]
    assert [t[2] for t in rows[0].tiles] == [15, 15]


def test_personal_data_places(spark):
    # The addresses and numbers are made up for the test.
    text = "é a@b.c_d@e.fg 1.2.3.4.5.6.7.8 999.1.1.1 +1 (555) 555-1234 4111 1111 1111 1111 4111111111111112"
    rows = [(1, text), (2, None), (3, "")]
    found = {r.doc_id: r.spans for r in sanitize.disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = [(sanitize.KINDS[s["rank"]], text[s["start"] : s["end"]]) for s in found[1]]
    expected = [("email", "a@b.c"), ("email", "_d@e.fg"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert places[:4] == expected
    assert found[2] == found[3] == []


def test_terms_that_reveal_an_entity_are_masked(spark):
    # The address is made up for the test.
    rows = [(i, f"{prose(i, 6)} surgeon ann@x.org {prose(100 + i, 6)}") for i in range(4)] + [(i, f"{prose(i, 9)} p{i}@x.org {prose(i + 40, 9)}") for i in range(4, 40)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, _spans string")
    texts = {r.doc_id: r for r in sanitize.sanitised(docs).collect()}
    assert all("[term] [email]" in texts[i].text and texts[i]["_spans"] == "kept" for i in range(4))
    assert all("[term]" not in texts[i].text for i in range(4, 40))


def test_rare_terms_far_from_their_entity_are_masked(spark):
    # The address is made up for the test.
    common = "weather report of that same day " * 5
    rows = [(i, common) for i in range(1500)]
    rows += [(i, f"Glassblower, {common} bea@x.org {common} (glassblower)") for i in (2000, 2001)]
    texts = {r.doc_id: r.text for r in sanitize.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[2000] == texts[2001] == f"[term], {common} [email] {common} ([term])"
    assert texts[0] == common


@pytest.mark.parametrize("size", [100, 2_000])
def test_words_of_one_document_reveal_nothing_in_any_corpus(spark, size):
    # Every document has an address, made up for the test, and words of its own.
    rows = [(i, f"{prose(i, 20)} p{i}@x.org word{'abcdefghij'[i % 10]}") for i in range(size)]
    found = sanitize.disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.spans) == 1 for r in found)


def test_least_share_is_the_end_of_wilsons_interval(spark):
    shares = spark.range(1).select(*[sanitize.least_share(F.lit(k), F.lit(n)) for k, n in ((1, 1), (2, 2), (5, 10), (0, 4))]).first()
    assert [round(x, 3) for x in shares] == [0.207, 0.342, 0.237, 0.0]


def test_rows_with_null_or_repeated_ids_are_masked_by_their_own_places(spark):
    # The addresses are made up for the test.
    rows = [(None, "to cy@x.org"), (1, "cy@x.org wrote"), (1, "then di@x.org wrote"), (1, None), (2, "")]
    texts = [r.text for r in sanitize.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert Counter(texts) == Counter(["to [email]", "[email] wrote", "then [email] wrote", None, ""])


def test_toxicity_on_held_out_rows(spark):
    # The marked words stand in for insults; the labels are made up for the test.
    rows = [(i, prose(i, 60) + (f" badword{i % 3}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 600"), model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900)) >= 285
    assert toxicity.accepted(docs, model).columns == docs.columns


def test_toxicity_without_labels(spark, odd):
    model = toxicity.fit(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(odd, model).collect()} == {0.5}


def test_quality_counts(spark, odd):
    texts = ["a b c d e x a b c d e", "l\nl\n\n \nl #*", "a a a a a a a", "one", None]
    rows = {r.doc_id: r for r in quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))
    assert (rows[1].n_dup_lines, rows[1].n_symbols) == (1, 2)
    assert len(quality.order_rules(quality.measure(odd.limit(0)), quality.rules())) == len(quality.rules())


def test_license_notices(spark, odd):
    text = f"{prose(1)} This work is licensed under the GNU General Public License, version 3. {prose(2)}"
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(80, text)], "doc_id long, text string"))
    assert [(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()] == [(80, "GPL-3.0")]


def test_secrets(spark):
    # The credentials are made up for the test.
    rows = [(i, f"{prose(i)} password=a{random.Random(i).getrandbits(68):017x} {prose(i + 500)} internationalisation") for i in range(40)] + [(99, None), (98, "")]
    found = secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))
    assert secrets.secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_customary_wordings_of_licences(spark):
    header = """// This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    texts = {
        "MIT": "It is licensed under the MIT License.",
        "GPL-3.0": header.replace("\n        ", " "),
        "GPL-2.0": header.replace("version 3", "version 2"),
        "LGPL-3.0": header.replace("GNU General", "GNU Lesser General"),
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
    }
    rows = [(i, f"{prose(i)} {text} {prose(i + 50)}") for i, text in enumerate(texts.values())] + [(9, prose(9) + " the license of this free software")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_short_passwords_and_url_logins(spark):
    # The credentials are made up for the test.
    texts = ['password = "Tr0ub4dor&1"', "see postgres://ann:S3cr3t!pw@db.local/x", "my_very_long_service_token: q9!x7zz", "MIXED_PWD=ab12cd."]
    values = ["Tr0ub4dor&1", "S3cr3t!pw", "q9!x7zz", "ab12cd"]
    rows = [(i, f"é {text} {prose(i)}") for i, text in enumerate(texts)] + [(i, f"{prose(i)} password: required internationalisation") for i in range(10, 30)]
    found = {r.doc_id: r for r in secrets.secrets(spark.createDataFrame(rows * 3, "doc_id long, text string")).collect()}
    assert {i: r.value for i, r in found.items()} == dict(enumerate(values))
    assert all(rows[i][1][r.start : r.end] == r.value for i, r in found.items())


def test_a_table_stored_anew_replaces_only_the_last_of_its_name(spark):
    tables = ReplacedTables(spark, "replaced")
    first, other = tables.store("a", spark.range(3)), tables.store("b", spark.range(5))
    files = [f.removeprefix("file://") for f in first.inputFiles()]
    again = tables.store("a", first.where("id > 0"))
    assert (again.count(), other.count()) == (2, 5)
    assert files and not any(os.path.exists(f) for f in files)
