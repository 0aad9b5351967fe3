import random
import zlib

import numpy as np

from hirelens.llm import quality


def corpus(spark):
    """Made up for the test: poor documents shout, repeat themselves or are full of signs."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("abdegilmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(10, 200))]
        text = " ".join(words)
        if i % 3 == 0:
            text = [text.upper() + "!!", " ".join(w for w in words for _ in range(6)), "### ".join(words)][i // 3 % 3]
        rows.append((i, text, "a", 0.1))
        labels.append((i, int(i % 3 > 0), 0))
    rows += [(900, None, None, None), (901, "", "", 1.0), (0, rows[0][1], "b", 0.0)]
    labels += [(901, None, 0), (7777, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, x double")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    rows = quality.judge_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in unseen]) > 0.95


def test_held_out_labels_change_nothing(spark):
    docs, labels = corpus(spark)
    score = lambda labels: sorted((r.doc_id, round(r.score, 6)) for r in quality.judge_documents(docs, labels).collect())
    turned = labels.withColumn("quality", quality.F.when(quality.held_out(), 1 - quality.F.col("quality")).otherwise(quality.F.col("quality")))
    assert score(labels) == score(turned)


def test_no_labels_and_no_documents(spark):
    docs, labels = corpus(spark)
    assert {r.score for r in quality.judge_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert {r.score for r in quality.judge_documents(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert quality.judge_documents(docs.limit(0), labels).count() == 0
