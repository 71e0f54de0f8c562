"""One spelling for values that people typed in different ways.

Two values are spellings of one name if they are equal without white space at their
ends and in lower case. The spelling found most often stands for the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.channels import is_missing

_BLANK = r"\p{IsWhite_Space}"
SPELLINGS_SCHEMA = "spelling string, preferred string, tag string"


def name_of(value: Column) -> Column:
    """What all spellings of one name have in common. Accents in composed and in
    decomposed form stay apart."""
    return F.lower(F.regexp_replace(value, rf"\A{_BLANK}+|(?<!{_BLANK}){_BLANK}+\z", ""))


def replaced_spellings(rows: DataFrame, tags: Sequence[str]) -> DataFrame:
    """``spelling, preferred, tag`` for every value that is not its name's preferred one.

    The preferred spelling is the value on the most rows; of equally frequent ones, the
    lowest in byte order. Rows are counted per value before names are compared, so a
    value on most rows is one row by then. Missing values have no name.
    """
    tagged = rows.select(F.explode(F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("spelling")) for t in tags])).alias("x")).select("x.*")
    counted = tagged.where(~is_missing(F.col("spelling"))).groupBy("tag", "spelling").agg(F.count("*").alias("n"))
    named = counted.withColumn("name", name_of(F.col("spelling")))
    best = named.groupBy("tag", "name").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("preferred"))
    return named.join(best, ["tag", "name"]).where("spelling <> preferred").select("spelling", "preferred", "tag")


def respell(rows: DataFrame, spellings: DataFrame, tags: Sequence[str]) -> DataFrame:
    """``rows`` with every tag in its preferred spelling, all else unchanged.

    ``spellings`` should be a stored table: Spark then knows its size, and sends it to
    all tasks only if it is small.
    """
    columns = rows.columns
    for tag in tags:
        own = spellings.where(F.col("tag") == tag).select(F.col("spelling").alias("_spelling"), F.col("preferred").alias("_preferred"))
        found = rows.join(own, F.col(tag) == F.col("_spelling"), "left")
        rows = found.withColumn(tag, F.coalesce("_preferred", tag)).select(*columns)
    return rows
