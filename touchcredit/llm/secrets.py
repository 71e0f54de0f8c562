"""Secrets in texts: a broad pattern finds candidates, a random forest drops the false ones.

The forest sees a candidate's length, how often its characters change class, how many
different ones it has, how much of it dictionary words cover, whether it is part of a
path, and whether the words before it speak of a credential. It learns from labelled
findings. Where none are given, candidates whose form leaves no doubt serve as such:
issued key formats and credential assignments are secrets; plain words, numbers and
addresses aren't.

Candidates are long runs of key characters anywhere, and whatever is assigned to a name
that speaks of a credential or stands as the password of a URL, however short.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.sanitize import located
from touchcredit.session import checkpoint_root

# What comes before an assigned value: a name that ends in a word for a credential, or a URL's user.
_ASSIGNED = (
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9_-]{1,64}+(?<=(?i:password|passwd|pwd|secret|token|api.?key|access.?key|credentials?))"
    r"[\"']?\s{0,3}[:=]{1,2}\s{0,3}[\"']?"
)
_URL_USER = r"://[^\s:/@]{1,64}:"
CANDIDATE = rf"{_URL_USER}[^\s/@]{{1,256}}(?=@)|{_ASSIGNED}[^\s\"'<>,;]{{5,}}(?<![.)])|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+={{0,2}}"
MAX_FINDINGS = 20_000
DICTIONARY_WORDS = 200
CONTEXT = 40
SECRET_AT = 0.5
FEATURES = ["length", "changes", "variety", "digits", "dictionary", "in_path", "named"]

_NAMED = rf"(?i)(?:(?:passw(?:or)?d|pwd|token|secret|api.?key|access.?key|credentials?|auth)\W{{0,5}}|{_URL_USER})$"
_ISSUED = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})$"


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start, end, value, and the text before and after of every candidate."""
    text = F.col("text")
    found = docs.select("doc_id", "text", F.explode(located(text, CANDIDATE)).alias("x")).where("text is not null")
    value = F.regexp_replace("x.match", rf"\A(?:{_URL_USER}|{_ASSIGNED})(?=.)", "")
    placed = found.select("doc_id", "text", value.alias("value"), "x.end").withColumn("start", F.col("end") - F.length("value"))
    first = F.greatest(F.col("start") - CONTEXT, F.lit(0))
    before, after = F.substr(text, first + 1, F.col("start") - first), F.substr(text, F.col("end") + 1, F.lit(CONTEXT))
    return placed.select("doc_id", "start", "end", "value", before.alias("before"), after.alias("after"))


def dictionary(found: DataFrame) -> list[str]:
    """The commonest words of three letters or more around candidates, longest first."""
    words = found.select(F.explode(F.regexp_extract_all(F.concat_ws(" ", "before", "after"), F.lit(r"\b\p{Ll}{3,}\b"), 0)).alias("word"))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return sorted((row.word for row in common), key=lambda w: (-len(w), w))


def featured(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with the columns that ``FEATURES`` names and their vector."""
    value, length = F.col("value"), F.length("value")
    changes = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    uncovered = F.regexp_replace(F.lower(value), "|".join(words) or "$^", "")

    def number(condition: Column) -> Column:
        return condition.cast("double")

    rows = found.withColumns({
        "length": length.cast("double"),
        "changes": F.regexp_count(value, F.lit(changes)) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "dictionary": 1 - F.length(uncovered) / length,
        "in_path": number(F.col("before").rlike(r"[/\\.]$") | F.col("after").rlike(r"^[/\\.]\w") | value.contains("/")),
        "named": number(F.col("before").rlike(_NAMED)),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def evident_findings(found: DataFrame) -> DataFrame:
    """Candidates whose form leaves no doubt, with ``label`` 1.0 for secrets and 0.0 for others."""
    value = F.col("value")
    secret = value.rlike(_ISSUED) | F.col("before").rlike(_NAMED) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    plain = value.rlike(r"^(?:[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*|[0-9-]+)$")
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label is not null")


def secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One row per secret: doc_id, start, end (code points), value and score.

    ``findings`` has value, before, after and label; at most about ``MAX_FINDINGS`` of
    them, chosen by hash, train the forest. Null texts hold no secret. If all findings
    have one label there is nothing to tell apart, and every candidate with that label
    is returned or left out.
    """
    checkpoint_root(docs.sparkSession)
    found = candidates(docs).checkpoint()
    words = dictionary(found)
    labelled = evident_findings(found) if findings is None else findings
    sizes = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.select("doc_id", "start", "end", "value", F.lit(max(sizes, default=0.0)).alias("score")).where(F.col("score") >= SECRET_AT)
    share = MAX_FINDINGS / sum(sizes.values())
    chosen = labelled.where(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)) < int(share * (1 << 20)))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5, labelCol="label").fit(featured(chosen, words))
    scored = forest.transform(featured(found, words)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "start", "end", "value", "score").where(F.col("score") >= SECRET_AT)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in the documents, without its value but with a digest to compare it by."""
    found = secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")
