"""Quality rules applied as a short-circuit cascade.

Each rule rejects a text for one reason. A rule's cost and the share of texts it
rejects are measured on a bounded sample, and the rules then run in the order of
rejections per second: most texts that fail do so on a cheap early rule, and
``CASE WHEN`` leaves the later rules unevaluated for them.

The order changes which rule is named first, never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
SAMPLE_TEXTS = 500
_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition, over the columns of ``measure``, that rejects a text."""

    name: str
    rejects: Column


def rules() -> list[Rule]:
    """The standard rules; each leaves ordinary prose of any language alone."""
    text, words = F.col("text"), F.greatest("n_words", F.lit(1))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * words),
        Rule("word_length", ~(F.col("word_chars") / words).between(2, 20)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.size(F.split(text, "\n"))),
        Rule("few_letters", letters < 0.5 * F.col("word_chars")),
    ]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that stand in a window of five words found at least twice in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(found, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(found, i + 1)["run"] == x["run"], F.lit(False))

        return _bind(F.sort_array(F.transform(F.filter(found, twice), lambda x: x["at"])), covered)

    def count(runs: Column) -> Column:
        by_run = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_bind(by_run, repeats))

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return _bind(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])), count)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bind(F.transform(words, lambda w: F.xxhash64(w)), runs))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts that rules read; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    split = rows.withColumns({
        "words": F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: F.ltrim(F.translate(x, _BLANKS[1:], " " * 5)) != ""),
    })
    length = F.length("text")
    return split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", _BLANKS, "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def order_rules(measured: DataFrame, among: Sequence[Rule], sample: int = SAMPLE_TEXTS) -> list[Rule]:
    """The rules by rejections per second over the first ``sample`` rows, best first.

    Ties, as over an empty table, keep the order given.
    """
    rows = measured.limit(sample).cache()
    rows.count()
    gain = {}
    for rule in among:
        began = time.perf_counter()
        rejected = rows.where(rule.rejects).count()
        gain[rule.name] = rejected / (time.perf_counter() - began)
    rows.unpersist()
    return sorted(among, key=lambda rule: -gain[rule.name])


def first_failure(ordered: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects a text; null if none does."""
    cascade = F.when(ordered[0].rejects, ordered[0].name)
    for rule in ordered[1:]:
        cascade = cascade.when(rule.rejects, rule.name)
    return cascade


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document.

    Texts under ten words, or with more than a fifth of their words in repeated
    windows, fail outright; the cascade judges the rest.
    """
    measured = measure(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    reason = F.when(F.col("base_failed"), "base").otherwise(first_failure(order_rules(measured, rules())))
    return judged.withColumn("failed_rule", reason).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("failed_rule").isNull().alias("kept"), "failed_rule"
    )
