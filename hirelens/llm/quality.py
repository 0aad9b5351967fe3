"""Document quality from statistics of the text.

Random Fourier features of the standardised statistics approximate a Gaussian
kernel. Each partition sums its part of the normal equations, whose ridge solution
gives a raw score, and an isotonic fit turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shingles import text_slices, word_hashes
from hirelens.session import checkpoint_dir

FEATURES = 200
WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
GOOD = 0.7

#: Groups of bytes whose shares of a text are statistics.
BYTE_GROUPS = [
    bytes(range(97, 123)),
    bytes(range(65, 91)),
    b"0123456789",
    b" ",
    b"\n",
    b".,;:?'-\"()",
    b"!",
    b"#$%&*",
    b"|/\\<>{}[]=_+~^`@",
    bytes(range(128, 256)),
]
STATISTICS = len(BYTE_GROUPS) + 5


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row for each text: shares of byte groups, length, words and how they repeat."""
    groups = np.zeros((256, len(BYTE_GROUPS)))
    for k, members in enumerate(BYTE_GROUPS):
        groups[list(members), k] = 1
    out = np.zeros((len(column), STATISTICS))
    for row, data, offsets in text_slices(column):
        words, starts = word_hashes(data, offsets)
        for i, (a, b, s, e) in enumerate(zip(offsets[:-1], offsets[1:], starts[:-1], starts[1:], strict=True), row):
            size, own = max(1, b - a), words[s:e]
            n = max(1, len(own))
            pairs = own[:-1] * np.uint64(3) + own[1:]
            out[i, : len(BYTE_GROUPS)] = np.sqrt(np.bincount(data[a:b], minlength=256) @ groups / size)
            out[i, len(BYTE_GROUPS) :] = (
                np.log1p(n),
                min(40, size / n) / 10,
                (own[1:] == own[:-1]).sum() / n,
                len(np.unique(own)) / n,
                len(np.unique(pairs)) / max(1, len(pairs)),
            )
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosines at random frequencies, whose inner products approximate the kernel."""
        draw = np.random.default_rng(7)
        frequencies = draw.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
        z = np.cos((x - self.mean) / self.deviation @ frequencies + draw.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([z * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.raw, self.score)


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` and `x`, the statistics of each row's whole `text`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], as_lists(text_statistics(batch.column(-1)))], [*keep, "x"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(measure, f"{schema}, x array<double>")


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of `labelled`, which has statistics `x` and `quality` (0 or 1).

    Without labelled rows every score is 0.5; with labels of one kind, that label.
    """
    labelled = labelled.where("quality in (0, 1)").select("x", F.col("quality").cast("double").alias("y"))
    vector = array_to_vector("x")
    about = labelled.groupBy(F.lit("all")).agg(
        F.count("*").alias("n"), F.avg("y").alias("y"), Summarizer.mean(vector).alias("m"), Summarizer.std(vector).alias("s")
    ).first()
    if about is None or about.y in (0, 1):
        level = about.y if about else 0.5
        flat = np.zeros(STATISTICS), np.ones(STATISTICS)
        return QualityModel(*flat, np.zeros(FEATURES + 1), np.array([0.0]), np.array([level]))
    deviation = np.maximum(about.s.toArray(), 1e-3)
    model = QualityModel(about.m.toArray(), deviation, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.0]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(as_matrix(batch.column(0)))
                total += z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), as_lists(total)], ["row", "sums"])

    parts = labelled.mapInArrow(equations, "row int, sums array<double>")
    sums = parts.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("row").collect()
    total = np.array([r.sums for r in sums])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * about.n / FEATURES * np.eye(len(total)), total[:, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(as_matrix(batch.column(0))) @ model.weights if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * BINS) / BINS), batch.column(1)], ["raw", "y"])

    # the fit needs only the mean label and the weight of each rounded score
    binned = labelled.mapInArrow(raw_scores, "raw double, y double").groupBy("raw").agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("n"))
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="y", weightCol="n").fit(binned.coalesce(1))
    model.raw, model.score = calibrated.boundaries.toArray(), np.clip(calibrated.predictions.toArray(), 0, 1)
    return model


def score_quality(measured: DataFrame, keep: list[str], model: QualityModel) -> DataFrame:
    """The columns `keep` and `score`, the probability that a document is good."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict(as_matrix(batch.column(len(keep)))) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], [*keep, "score"])

    schema = ", ".join(f"`{c}` {measured.schema[c].dataType.simpleString()}" for c in keep)
    return measured.select(*keep, "x").mapInArrow(score, f"{schema}, score double")


def held_out(key: str = "doc_id") -> F.Column:
    """A quarter of the documents is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, learned from the others' labels.

    Null and empty texts are scored like any other, by statistics that are all zero.
    Repeated rows are scored one by one; a document with several labels counts once
    for each.
    """
    checkpoint_dir(docs.sparkSession)
    measured = with_statistics(docs, ["doc_id"]).checkpoint()
    model = fit_quality(measured.where(~held_out()).join(labels.select("doc_id", "quality"), "doc_id"))
    return score_quality(measured, ["doc_id"], model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """judge_documents on the documents and labels of a folder of tables."""
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
