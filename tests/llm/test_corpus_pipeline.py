import os

import pyarrow as pa

import corpus_pipeline
from hirelens.session import take_texts_in_small_batches

WORDS = "the house is near a river and we walk there with our friends every morning"


def stage_rows(spark, folder, stage, rows):
    """What a stage keeps of a stored table of (doc_id, text), which lies in several files."""
    docs = spark.createDataFrame([(i, text, "en", "x") for i, text in rows], "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(folder)
    kept = stage(spark, spark.read.parquet(folder), folder)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_row_of_each_group_stays(spark, tmp_path):
    other = "people who have never met before often talk about the weather first"
    rows = [(1, WORDS), (1, WORDS), (2, WORDS), (None, WORDS), (None, other), (None, other), (7, None), (7, None), (3, "one of a kind")]
    kept = stage_rows(spark, os.path.join(tmp_path, "docs"), corpus_pipeline.one_of_each_group, rows)
    assert kept == sorted([(1, WORDS), (None, other), (7, None), (7, None), (3, "one of a kind")], key=str)


def test_rows_without_language_go_whatever_their_id(spark, tmp_path):
    rows = [(1, WORDS), (1, "12 !?"), (None, None), (None, ""), (None, WORDS), (2, WORDS), (2, WORDS)]
    kept = stage_rows(spark, os.path.join(tmp_path, "docs"), corpus_pipeline.in_known_language, rows)
    assert kept == sorted([(1, WORDS), (None, WORDS), (2, WORDS), (2, WORDS)], key=str)


def test_all_stages_with_extra_columns(spark, tmp_path):
    """Two rows stay: one of the copies and one text of its own; extra columns pass through whatever their names."""
    extra = ["row", "file", "place", "doc", "id", "x", "key", "score", "toxic", "item_id", "ids", "language", "group"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in extra)
    leaked = "which of these rivers is the longest one in the whole of northern europe today"
    other = "people who have never met before often talk about the weather first"
    rows = [(1, WORDS), (2, WORDS), (3, other), (4, f"{other} {leaked} and so on"), (5, None), (6, "12 !?")]
    docs = spark.createDataFrame([(i, t, "en", "x", *extra) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept.write.parquet(f"{tmp_path}/{k}")
        kept = stage(spark, spark.read.parquet(f"{tmp_path}/{k}"), str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.place) for r in kept.collect()) == [(1, "place"), (3, "place")]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 3]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_python_functions_get_few_whole_texts_at_a_time(spark):
    session, rows = spark.newSession(), "spark.sql.execution.arrow.maxRecordsPerBatch"

    def most_rows():
        count = lambda batches: (pa.record_batch({"n": pa.array([len(b)], pa.int64())}) for b in batches)
        return max(r.n for r in session.range(0, 5000, 1, 1).mapInArrow(count, "n long").collect())

    session.conf.unset(rows)
    take_texts_in_small_batches(session)
    assert most_rows() == 1000
    session.conf.set(rows, "3000")  # a number of the session's own stays
    take_texts_in_small_batches(session)
    assert most_rows() == 3000
