"""Prepare a document table for training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables folder) and gives
a DataFrame, which is written as Parquet and read again as the next stage's documents,
so a lost executor or a restart costs one stage at most. All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm import decontamination, near_duplicates, pieces, sanitize, toxicity
from touchcredit.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the table of labels, doesn't reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.accepted(docs, model)


def numbered_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``_row``. Ids may be null or repeated, so
    rows are dropped by number: that of their file, and their place in it, which stay the
    same however often the file is read. Documents that don't come from Parquet are stored first."""
    place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        folder = fresh_dir(spark, "documents")
        docs.write.parquet(folder)
        placed = spark.read.parquet(folder).select("*", *place)
    # One row a file: a list that the driver holds anyway.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    rows = placed.join(F.broadcast(files), "_file")
    return rows.select(*docs.columns, (F.col("_number").cast("long") * F.lit(2**40) + F.col("_place")).alias("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first stored, of each near-duplicate class."""
    rows = numbered_rows(spark, docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    rows = numbered_rows(spark, docs)
    leaks = decontamination.leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and revealing terms replaced by their kind."""
    return sanitize.sanitised(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the last one's rows."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
