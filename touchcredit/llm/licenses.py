"""Licence notices in texts, found by MinHash over overlapping windows.

Texts and templates are cut into shingles of three words, and these into overlapping
windows. Two windows that share a fraction J of their shingles agree on one MinHash with
probability J; with ``BANDS`` of them, each a band of its own, windows that share half of
their shingles meet with probability 1 - 0.5 ** 24. Templates retrieved so are then
verified: the text must hold at least ``CONTAINED`` of their shingles.

Only shingles that some template has can make a band agree, so a text's windows are
reduced to these first. What surrounds a short notice then doesn't hide it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.session import checkpoint_root

SHINGLE = 3
WINDOW, STEP = 10, 4
BANDS = 24
CONTAINED = 0.9

# Short enough that another version or title leaves less than ``CONTAINED`` of the header.
_GNU_HEADER = "terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_GNU_ONLY = "terms of the GNU {} as published by the Free Software Foundation, version {}"
_GNU = {
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}

# The customary notices and file headers of common licences, and the lines that begin their full texts.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License 2.0",
        "Released under the Apache License",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Released under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD 3-Clause License",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def customary_notices() -> list[tuple[str, str]]:
    """Licence and wording of every known notice, machine-readable file tags included."""
    listed = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for name, (title, version, date) in _GNU.items():
        texts = [_GNU_HEADER.format(title, version), _GNU_ONLY.format(title, version), f"GNU {title} Version {version}, {date}"]
        listed += [(name, text) for text in [*texts, f"licensed under the GNU {title}, version {version}"]]
    return listed + [(name, f"SPDX-License-Identifier: {name}") for name in [*NOTICES, *_GNU]]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of three lower-case words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
        return F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))

    return F.get(F.transform(F.array(words), runs), F.lit(0))


def _bands(shingles: Column) -> Column:
    return F.array(*[F.array_min(F.transform(shingles, lambda x: F.xxhash64(F.lit(band), x))) for band in range(BANDS)])


def _windows(shingles: Column) -> Column:
    """Overlapping windows over all shingles, each as an array."""
    return F.transform(F.sequence(F.lit(1), F.size(shingles), F.lit(STEP)), lambda at: F.slice(shingles, at, WINDOW))


def license_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and licence: doc_id, license, contained (share of the notice).

    ``notices`` are pairs of a licence and a wording, the customary ones by default; of
    several wordings in a text the best contained one counts. Null texts and notices of
    fewer than three words match nothing; repeated documents are matched each. Notices
    are held in the plan, so they are a list of some thousands at most.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    listed = [(i, *notice) for i, notice in enumerate(customary_notices() if notices is None else notices)]
    templates = spark.createDataFrame(listed, "notice_no int, license string, notice string")
    templates = templates.select("notice_no", "license", _shingles(F.col("notice")).alias("own")).where("own is not null").checkpoint()
    known = F.lit(sorted({x for row in templates.collect() for x in row.own})).cast("array<bigint>")
    wanted = templates.select("notice_no", F.explode(_windows(F.col("own"))).alias("window")).select("notice_no", F.posexplode(_bands(F.col("window"))).alias("band", "least"))

    cut = docs.select("doc_id", _shingles(F.col("text")).alias("shingles"))
    suspected = cut.where(F.arrays_overlap("shingles", known)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    windows = suspected.select("row", F.explode(_windows(F.col("shingles"))).alias("window")).select("row", F.array_intersect("window", known).alias("window"))
    near = windows.where(F.size("window") > 0).distinct().select("row", F.posexplode(_bands(F.col("window"))).alias("band", "least"))
    pairs = near.join(wanted.distinct(), ["band", "least"]).select("row", "notice_no").distinct().join(templates, "notice_no")
    held = suspected.select("row", "doc_id", F.array_intersect("shingles", known).alias("held"))
    own = F.array_distinct("own")
    verified = pairs.join(held, "row").withColumn("contained", F.size(F.array_intersect("held", own)) / F.size(own)).where(F.col("contained") >= CONTAINED)
    return verified.groupBy("row", "license").agg(F.first("doc_id").alias("doc_id"), F.max("contained").alias("contained")).select("doc_id", "license", "contained")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences whose notice each document carries."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
