"""Personal data in texts, and the terms that would still reveal it.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. An
entity that is masked can still be recognised by other words of the text, so the corpus
is asked how strongly each such word points to one entity: how many bits of information
about the entity are still missing once the word is known, over all documents. A word that
leaves ``MISSING_BITS`` or less is generalised wherever it stands in a document with that
entity. The chance of the entity given the word is taken at the lower end of its
confidence interval, so one shared document never suffices, however large the corpus is.

Copies of a text count as documents of their own, so remove them first where they matter.

Everything is a DataFrame expression. Words are counted once per document and summed
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.session import fresh_dir

# At most so many bits: the entity is in a third of the word's documents or more.
MISSING_BITS = 1.6
# Standard errors below the observed share: a one-sided confidence of 97.5 %.
CONFIDENCE = 1.96

# Possessive runs, entered only at their start, read long runs of digits or letters in
# linear time; they find what the plain patterns of the same meaning find.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A whole word of four letters or more.
_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_TERM = _START + r"\p{L}{4,}+" + _END
KINDS = ("email", "ip", "card", "phone", "term")


def _luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn check."""
    digits = F.split(F.reverse(number), "")

    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern as (start, end, match), in code points.

    The pieces between matches give their places: a match starts after all pieces and
    matches before it.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda x, y: F.struct(x.alias("found"), y.alias("between")))
    return F.aggregate(pairs, none, add)["spans"]


def personal_data(docs: DataFrame, *carried: str) -> DataFrame:
    """doc_id, ``found``, the valid matches of the four kinds, and the text where there are any.

    A null text counts as empty. The columns named in ``carried`` come along.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,match:string>>")

    def matches(rank: int, pattern: str, hint: str) -> Column:
        valid = F.filter(located(text, pattern), lambda span: _valid(KINDS[rank], span["match"]))
        placed = F.transform(valid, lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), span["match"].alias("match")))
        return F.when(text.rlike(hint), placed).otherwise(none)

    kinds = [(_EMAIL, "@"), (_IP, r"[0-9]\.[0-9]"), (_CARD, "[0-9][ -]?[0-9]"), (_PHONE, r"\+[0-9]")]
    found = F.concat(*[matches(rank, pattern, hint) for rank, (pattern, hint) in enumerate(kinds)])
    rows = docs.select("doc_id", *carried, F.coalesce("text", F.lit("")).alias("text")).select("doc_id", *carried, found.alias("found"), "text")
    return rows.withColumn("text", F.when(F.size("found") > 0, text))


def _terms(text: str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0))


def least_share(hits: Column, n: Column, z: float = CONFIDENCE) -> Column:
    """Lower end of Wilson's interval for the share behind ``hits`` of ``n``."""
    share = hits / n
    spread = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - spread) / (1 + z * z / n)


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """row and ``terms``, the places (start, end) of words that point to an entity of their document.

    ``found`` has the columns of ``personal_data`` for ``docs`` and a unique ``row``.
    """
    total = found.count()
    holding = found.where("text is not null")
    entities = holding.select("row", "text", F.explode(F.array_distinct(F.transform("found", lambda x: F.lower(x["match"])))).alias("entity"))
    pairs = entities.select("row", "entity", F.explode(_terms("text")).alias("term"))
    # Counts are stored, so that the joins can split a word or an entity that many rows share.
    of_entity = entities.groupBy("entity").agg(F.count("*").alias("n_entity")).checkpoint()
    of_term = docs.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).checkpoint()
    together = pairs.groupBy("entity", "term").agg(F.count("*").alias("n_both")).checkpoint()

    # An entity of every document has nothing to disclose.
    known = together.where("n_both > 1").join(of_term, "term").join(of_entity.where(F.col("n_entity") < total), "entity")
    missing = -F.log2(least_share(F.col("n_both"), F.col("n_term")))
    revealing = known.where(missing <= MISSING_BITS).select("entity", "term").checkpoint()
    words = pairs.join(revealing, ["entity", "term"], "left_semi").groupBy("row").agg(F.collect_set("term").alias("words"))
    pattern = F.concat(F.lit(f"(?iu){_START}(?:"), F.array_join("words", "|"), F.lit(f"){_END}"))
    placed = holding.join(words, "row").select("row", "found", located(F.col("text"), pattern).alias("terms"))
    return placed.select("row", F.filter("terms", lambda t: ~F.exists("found", lambda x: (x["start"] < t["end"]) & (t["start"] < x["end"]))).alias("terms"))


def disclosures(docs: DataFrame, *carried: str) -> DataFrame:
    """doc_id and ``spans`` (start, rank of the kind, end), by start and then kind.

    One row for each document, repeated ones included; ``spans`` is empty where
    nothing was found. The columns named in ``carried`` come along.
    """
    spark = docs.sparkSession
    # A table in columns takes a third of a checkpoint's disk space.
    folder = fresh_dir(spark, "personal_data")
    personal_data(docs, *carried).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)
    term = F.transform("terms", lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index("term")).alias("rank"), x["end"].alias("end")))
    terms = revealing_terms(docs, found).select("row", term.alias("terms"))
    base = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end")))
    spans = F.sort_array(F.concat(base, F.coalesce("terms", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return found.join(terms, "row", "left").select("doc_id", *carried, spans.alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; other columns stay."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def apart(kept: Column, span: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)["end"]
        return F.when(F.coalesce(last, F.lit(0)) <= span["start"], F.concat(kept, F.array(span))).otherwise(kept)

    def piece(span: Column, i: Column) -> Column:
        after = F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
        name = F.get(F.array(*map(F.lit, KINDS)), span["rank"])
        return F.concat(F.substr("text", after + 1, span["start"] - after), F.lit("["), name, F.lit("]"))

    # All columns travel in one struct with their own spans: ids may be null or repeated,
    # and names can't clash with these.
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))
    rows = disclosures(whole, "doc").select("doc", F.col("doc.text").alias("text"), F.aggregate("spans", none, apart).alias("spans"))
    rest = F.substr("text", F.get("spans", F.size("spans") - 1)["end"] + 1)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.concat(F.array_join(F.transform("spans", piece), ""), rest))
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def disclosure_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data in every document, with all spans and a digest of the base ones."""
    rows = disclosures(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["rank"]), x["start"], x["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["rank"] == rank)).cast("long")

    base = F.filter("spans", lambda x: x["rank"] < KINDS.index("term"))
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
