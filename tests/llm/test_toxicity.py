import random

import pytest
from pyspark.sql import functions as F

from hirelens.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, x int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: documents are toxic if they hold a few forms of two invented swear words."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abdegilmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        bad = i % 5 == 0
        for _ in range(2 + len(words) // 40 if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Zworkle", "zworkled", "vuxxity", "vuxxing"]))
        rows.append((i, " ".join(words), "a", 0))
        labels.append((i, int(i % 7 > 0), int(bad)))
    rows += [(600, None, None, None), (601, "", "", 1), (602, "!!! 123", "", 1), (0, rows[0][1], "b", 0)]
    labels += [(5000, 1, 1), (601, None, 0), (602, 1, None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_toxic_documents_are_found(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 2 = 0 or doc_id > 600"))
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == docs.count() and not [r for r in rows if r.doc_id >= 600 and r.toxic]
    unseen = [r for r in rows if r.doc_id % 2 and r.doc_id < 600]
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in unseen) > 0.97 * len(unseen)
    assert all(0 <= r[f"p_{c}"] <= 1 for r in rows for c in toxicity.CATEGORIES)


def test_without_labels_nothing_is_toxic(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, model).where("toxic").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    one_kind = toxicity.fit_toxicity(docs, labels.where(F.col("toxic") == 1))
    assert one_kind.terms == []
