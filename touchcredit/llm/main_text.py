"""The main text of web pages, as the best contiguous run of a page's words and tags.

A page is read as a sequence of words and tags. A word weighs by the kind of block that
holds it and by whether it is a link, a tag weighs less than nothing, and one linear
scan finds the run with the greatest sum. What stands in that run, but in a menu, a
notice, an advert, a form or the readers' comments, is left out.

Weights are learned from labelled pages: pages whose author marked the main text with
``<article>`` or ``<main>``. A weight says how much more often a kind of word, or any
tag, stands inside the marks than outside; the marks themselves and named asides take no
part in it. Kinds that no labelled page shows keep the weights ``PLAIN`` and ``ASIDE``.
Where a page has marks, they outweigh everything else.

Broken pages are read as far as they make sense: a ``<`` that begins no tag is text, end
tags without a beginning are passed over, and the time taken grows with a page's length
only. Repeated pages give repeated rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PAGES = 2_000
# Weight of a word in plain surroundings, in an aside and inside the author's marks.
PLAIN, ASIDE, MARKED = 1.0, -2.0, 10.0
# Weight of any tag before anything is learned, and the least it can learn.
TAG, LEAST_TAG = -0.1, -0.5
# Most words, or tags, of one piece of clutter that count against a run.
MOST_WORDS = 10

_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|object)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>|<[!?][^<>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that never close, those that begin a block, and those that hold asides.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_ASIDES = set("aside button dialog footer form header menu nav".split())
# Words of class, id and role attributes that name an aside.
_ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion related reply respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)


# The id of a heading or section names its topic, unless it speaks of comments.
_TOPICS = set("h1 h2 h3 h4 h5 h6 section".split())
_COMMENT_WORDS = set("comment comments disqus reply respond".split())


@dataclass(frozen=True)
class Run:
    """A piece of text between two tags, in the ``block``-th block, which is a ``kind`` element."""

    text: str
    block: int
    kind: str
    tags: int
    around: str
    marked: bool
    linked: bool


def _aside(name: str, attributes: str) -> str:
    """The first word of an element's class, id and role that names an aside, or nothing."""
    words: set[str] = set()
    for attribute, *value in _NAMED.findall(attributes):
        found = set(re.split("[^a-z]+", "".join(value).lower())) & _ASIDE_WORDS
        words |= found & _COMMENT_WORDS if name in _TOPICS and attribute.lower() == "id" else found
    return min(words, default="")


def read(html: str) -> list[Run]:
    """All visible text of a page, with the block, the tags before it and its surroundings.

    ``around`` names the outermost aside that holds the text, or is empty. A header in
    an article is the article's own. An unclosed paragraph or list item ends where the
    next block begins.
    """
    runs: list[Run] = []
    opened: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    # Places of the open blocks, and how many elements of each name are open.
    places, names = [0], Counter[str]()
    block = tags = 0

    def close(at: int) -> None:
        names.subtract(x[0] for x in opened[at:])
        del opened[at:]
        while places[-1] >= at:
            places.pop()

    for token in _TOKEN.finditer(html):
        text, name = token["text"], (token["name"] or "").lower()
        if text is not None:
            runs.append(Run(text, block, opened[places[-1]][0], tags, *opened[-1][1:]))
            tags = 0
            continue
        if not name:
            continue
        tags += 1
        if name == "br":
            runs.append(Run(" ", block, opened[places[-1]][0], 0, *opened[-1][1:]))
        if name in _BLOCKS:
            block += 1
        if token["end"]:
            if names[name]:
                at = len(opened) - 1
                while opened[at][0] != name:
                    at -= 1
                close(at)
        elif name not in _VOID and not token["attributes"].endswith("/"):
            if name in _BLOCKS and (opened[places[-1]][0] == "p" or opened[places[-1]][0] == name == "li"):
                close(places[-1])
            _, around, marked, linked = opened[-1]
            if not around:
                own = name in _ASIDES and not (marked and name == "header")
                hint = "" if name in ("body", "html", "article", "main") else _aside(name, token["attributes"])
                around = name if own else hint
            if name in _BLOCKS:
                places.append(len(opened))
            names[name] += 1
            opened.append((name, around, marked or name in ("article", "main"), linked or name == "a"))
    return runs


def _kind(run: Run) -> str:
    """What a word is weighed by where no mark and no aside decides."""
    return "link" if run.linked else run.kind


def _weights(runs: list[Run], weights: Mapping[str, float]) -> list[float]:
    """Weight of one word of each run."""
    if any(run.marked for run in runs):
        return [MARKED if run.marked and not run.around else ASIDE for run in runs]
    return [ASIDE if run.around else weights.get(_kind(run), ASIDE if run.linked else PLAIN) for run in runs]


def extract(html: str, weights: Mapping[str, float]) -> str:
    """The main text of a page: its blocks, one a line. Empty if no run of words has a positive sum."""
    runs = read(html)
    own = np.array(_weights(runs, weights))
    words = np.array([len(run.text.split()) for run in runs])
    # A named aside is left out wherever it stands, so a run may pass it at the price of its tags.
    named = np.array([bool(run.around) for run in runs])
    counted = np.where(own > 0, words, np.where(named, 0, np.minimum(words, MOST_WORDS)))
    sums = own * counted + weights.get("tag", TAG) * np.minimum([run.tags for run in runs], MOST_WORDS / 2)
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, value in enumerate(sums.tolist()):
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, first, last = total, start, i + 1
    blocks: dict[int, list[str]] = {}
    prose = {run.block for run, weight in zip(runs, own, strict=True) if weight > 0 and run.text.strip()}
    for run, weight in zip(runs[first:last], own[first:last], strict=True):
        if weight > 0 or run.linked and not run.around and run.block in prose:
            blocks.setdefault(run.block, []).append(run.text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of each kind, and tags, inside and outside of the marks of labelled pages."""
    for batch in batches:
        counts = (Counter[str](), Counter[str]())
        for html in batch.html:
            runs = read(html)
            if any(run.marked for run in runs):
                for run in runs:
                    counts[run.marked]["tag"] += run.tags
                    if not run.around:
                        counts[run.marked][_kind(run)] += len(run.text.split())
        outside, inside = counts
        features = sorted(set(inside) | set(outside))
        if features:
            yield pd.DataFrame({"feature": features, "inside": [inside[f] for f in features], "outside": [outside[f] for f in features]})


def fit(pages: DataFrame, max_pages: int = MAX_PAGES) -> dict[str, float]:
    """Weight of a word by its kind, and of a ``tag``, from the labelled ones of about
    ``max_pages`` pages chosen by hash. Without labelled pages there are none."""
    share = min(1.0, max_pages / max(1, pages.count()))
    chosen = pages.where("html is not null").where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counted = chosen.select("html").mapInPandas(_counts, "feature string, inside long, outside long")
    rows = counted.groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    inside, outside = (sum(row[side] for row in rows) + 1 for side in ("inside", "outside"))
    weights = {}
    for row in rows:
        if row.inside + row.outside >= MOST_WORDS:
            odds = np.log((row.inside + 1) / inside) - np.log((row.outside + 1) / outside)
            weights[row.feature] = float(np.clip(odds, *((LEAST_TAG, TAG) if row.feature == "tag" else (ASIDE, -ASIDE))))
    return weights


def main_texts(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """page_id, url and text of every page; the text of a null page is empty."""

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": [extract(html, weights) for html in batch.html]})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_texts(pages, fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
