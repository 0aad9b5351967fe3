"""From raw documents to tokens: one job of five stages.

Every stage takes the documents that the one before it kept and is written to the
shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import contamination, languages, pieces, similar_texts, toxicity
from hirelens.session import scratch_path, take_texts_in_small_batches


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of a stored table as `doc`, and `row`, a number of their own that is the same at each reading.

    It is made of the place of the row's file among all files and that of the row in the file.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    located = docs.select(doc, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = sorted(r.file for r in located.select("file").distinct().collect())
    order = docs.sparkSession.createDataFrame(list(enumerate(files)), "file_number long, file string")
    # a scan's plan lists these files as well; without the hint all texts would be shuffled
    return located.join(F.broadcast(order), "file").select("doc", (F.shiftleft("file_number", 40) + F.col("place")).alias("row"))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of `rows`, a numbered table, whose number is not among those of `dropped`.

    The numbers are stored first: Spark then plans the join by their true size, and moves
    no texts between tasks where they are few.
    """
    return rows.join(similar_texts.stored(dropped.select("row")), "row", "left_anti").select("doc.*")


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without text in a known language."""
    take_texts_in_small_batches(spark)
    rows = numbered(docs)
    judged = languages.languages_of_documents(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source"))
    return without_rows(rows, judged.where(judged.language == languages.UNKNOWN).withColumnRenamed("doc_id", "row"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are judged toxic, as learned from the labelled ones."""
    take_texts_in_small_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of every group of similar documents, keep one row: the first of those with the least id."""
    take_texts_in_small_batches(spark)
    rows = numbered(docs)
    groups = similar_texts.group_similar_texts(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    members = similar_texts.stored(groups.join(rows.select("row", "doc.doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("group").agg(first.alias("row"))
    return without_rows(rows, members.join(kept.select("row"), "row", "left_anti"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    take_texts_in_small_batches(spark)
    return contamination.without_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, token ids and the text that they decode to."""
    take_texts_in_small_batches(spark)
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("similar texts", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder, docs = scratch_path(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
