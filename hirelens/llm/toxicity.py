"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. While training, those come from models
that did not see the row (out-of-fold), so later models learn how far to trust
them. Features are the rates of telling word beginnings, which also catch
inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.training import fit_logistic, predict, spread_sample
from hirelens.session import checkpoint_dir

LETTERS = re.compile(r"[^\W\d_]+")
LENGTHS = (4, 5, 6, 7)
#: Labelled documents that the models are fitted on, at most (about).
TRAINING_ROWS = 10_000
TERMS = 200
#: A word beginning counts for a document if it makes up this share of its words (and 50 more).
TELLING_RATE = 0.004
FOLDS = 3
#: In the order of the chain; the last one decides.
CATEGORIES = ("toxic_prose", "toxic_junk", "toxic")


@dataclass
class ToxicityModel:
    terms: list[str]
    chain: list[np.ndarray]
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each of CATEGORIES."""
        x = term_rates([t or "" for t in texts.to_pylist()], self.terms)
        for weights in self.chain:
            x = np.hstack([x, predict(weights, x)[:, None]])
        return x[:, len(self.terms) :] if self.chain else np.zeros((len(x), len(CATEGORIES)))


def words_in(text: str) -> int:
    return text.count(" ") + text.count("\n") + 1


def term_rates(texts: list[str], terms: list[str]) -> np.ndarray:
    """A row for each text: how often its words begin with each of the terms, on a log scale."""
    out = np.zeros((len(texts), len(terms)))
    if not terms:
        return out
    finder = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        finder.add_word(term, k)
    finder.make_automaton()
    for i, text in enumerate(texts):
        text = text.lower()
        for end, k in finder.iter(text):
            start = end - len(terms[k])
            if start < 0 or not text[start].isalpha():
                out[i, k] += 1
        out[i] /= words_in(text) + 50
    return np.log1p(200 * out)


def telling_terms(labelled: DataFrame, count: int) -> list[str]:
    """The word beginnings that most clearly mark toxic documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, plain = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = (text or "").lower()
                found = Counter(w[:n] for w in LETTERS.findall(text) for n in LENGTHS if len(w) >= n)
                least = TELLING_RATE * (words_in(text) + 50)
                (marked if toxic else plain).update(t for t, n in found.items() if n >= least)
        terms = list(marked | plain)
        yield pa.record_batch({"term": pa.array(terms, pa.string()), "a": pa.array([marked[t] for t in terms], pa.int64()), "b": pa.array([plain[t] for t in terms], pa.int64())})

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    if not toxic or not clean:
        return []
    both = (F.col("a") + F.col("b")) / (toxic + clean)
    spread = F.sqrt(both * (1 - both) * (1 / toxic + 1 / clean) + 1e-9)
    tallies = labelled.select("text", "toxic").mapInArrow(tally, "term string, a long, b long")
    ranked = tallies.groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a > 1")
    ranked = ranked.select("term", ((F.col("a") / toxic - F.col("b") / clean) / spread).alias("z"))
    return [r.term for r in ranked.where("z > 3").orderBy(F.desc("z"), "term").limit(count).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the chain on documents that `labels` marks as toxic (1) or not (0).

    The categories before the last are toxic documents of good and of poor quality.
    At most about TRAINING_ROWS documents are used. Without examples of both kinds
    no document is judged toxic.
    """
    checkpoint_dir(docs.sparkSession)
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("quality").alias("quality"))
    chosen = spread_sample(marks, "doc_id", TRAINING_ROWS)
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", "quality", "doc_id").checkpoint()
    terms = telling_terms(labelled, TERMS)
    if not terms:
        return ToxicityModel([], [], 1.0)

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = term_rates([t or "" for t in batch.column(0).to_pylist()], terms).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], ["x", "toxic", "quality", "doc_id"])

    sample = labelled.mapInArrow(rates, "x array<float>, toxic int, quality int, doc_id long").orderBy("doc_id").toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(sample), -1)
    toxic, quality = sample["toxic"].to_numpy() == 1, sample["quality"].fill_null(0).to_numpy() == 1
    marked = {"toxic_prose": toxic & quality, "toxic_junk": toxic & ~quality, "toxic": toxic}
    fold, chain = np.arange(len(x)) % FOLDS, []
    for category in CATEGORIES:
        y, unseen = marked[category].astype(float), np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = predict(fit_logistic(x[fold != k], y[fold != k]), x[fold == k])
        chain.append(fit_logistic(x, y))
        x = np.hstack([x, unseen[:, None]])
    # the threshold with the best F1 on out-of-fold probabilities
    steps = np.linspace(0.05, 0.95, 91)
    caught = np.array([[(unseen >= s)[toxic].sum(), (unseen >= s).sum()] for s in steps])
    f1 = 2 * caught[:, 0] / (caught[:, 1] + toxic.sum())
    return ToxicityModel(terms, chain, float(np.median(steps[f1 == f1.max()])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, the probability of each category and `toxic` (boolean) of every row's whole text.

    Null and empty texts are scored as texts without any telling word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probabilities(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.ascontiguousarray(p.T)), pa.array(p[:, -1] >= model.threshold)],
                ["doc_id", *(f"p_{c}" for c in CATEGORIES), "toxic"],
            )

    columns = ", ".join(f"p_{c} double" for c in CATEGORIES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {columns}, toxic boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, with all their columns, that are not judged toxic."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.probabilities(batch.column("text"))[:, -1] < model.threshold))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """score_toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))
