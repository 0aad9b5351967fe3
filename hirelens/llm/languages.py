"""Language identification by Bayesian fusion of evidence.

For every text, the likelihood of its byte trigrams is combined with what was
declared for it (a markup attribute or catalogue entry), and with a prior for its
host. Host priors are smoothed by those of the address suffix, and these by the
overall shares of languages, so that small hosts lean on larger groups.

Texts in any other language are told by a fifth choice, UNKNOWN: the closest of several
other languages, or trigrams that no language explains, such as those of other scripts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.language_samples import SAMPLES
from hirelens.llm.shingles import text_slices
from hirelens.llm.training import spread_sample
from hirelens.llm.url_rules import url_host
from hirelens.session import checkpoint_dir

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
CHOICES = (*LANGUAGES, UNKNOWN)
#: Texts with a declared language from which the trigrams are learned, at most (about).
TRAINING_ROWS = 10_000
CELLS = 1 << 14
#: Neighbouring trigrams depend on each other, so each counts for less than a whole piece of evidence.
TRIGRAM_WEIGHT = 0.3
#: A group's own counts weigh as much as those of the next larger group when it has so many rows.
SMOOTHING = 20.0
LEAST_POSTERIOR = 0.5
#: Shares of the declared texts, of a sample and of equally likely cells in the trigrams of LANGUAGES.
DECLARED_SHARE, SAMPLE_SHARE, EVEN_SHARE = 0.4, 0.4, 0.2
#: How likely a trigram is without any language, against equally likely cells.
NO_LANGUAGE = 0.2
#: Other languages are weighed one by one unless they are at least so far behind, where no posterior shows them.
FAR_BEHIND = 60.0

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as (cell of every trigram around a letter, where each text's begin).

    All bytes that are no letters count as the same space.
    """
    for _, data, offsets in text_slices(column):
        code = _LETTER[data]
        before, after = np.roll(code, 1), np.roll(code, -1)
        edges = offsets[offsets < len(data)]
        before[edges], after[edges - 1] = 0, 0  # the text before the first one is the last one
        at = np.flatnonzero(code)
        cells = (before[at] * np.uint32(40503) + code[at] * np.uint32(2571799) + after[at] * np.uint32(69621)) >> np.uint32(3)
        yield cells % CELLS, np.searchsorted(at, offsets)


def sample_shares(language: str) -> np.ndarray:
    """How often each cell occurs in the sample of a language."""
    (found, _), *_ = trigrams(pa.array([SAMPLES[language]]))
    return np.bincount(found, minlength=CELLS) / len(found)


def learn_trigrams(texts: DataFrame) -> np.ndarray:
    """Log-likelihood of each cell in each of LANGUAGES, then in each other one of SAMPLES and in none.

    LANGUAGES are learned from about TRAINING_ROWS declared rows and their samples.
    """
    labelled = texts.where(F.col("declared").isin(*LANGUAGES) & (F.length("text") > 0))
    sample = spread_sample(labelled, "text", TRAINING_ROWS).select("declared", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(LANGUAGES), CELLS), np.int64)
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for cells, starts in trigrams(batch.column(1)):
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    total[LANGUAGES.index(names[at])] += np.bincount(cells[a:b], minlength=CELLS)
                    at += 1
        language, cell = np.nonzero(total)
        yield pa.record_batch({"language": language, "cell": cell, "n": total[language, cell]})

    counts = sample.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n")).collect()
    table = np.full((CELLS, len(LANGUAGES)), 0.5)
    for language, cell, n in counts:
        table[cell, language] += n
    even = 1 / CELLS
    known = DECLARED_SHARE * table / table.sum(0) + SAMPLE_SHARE * np.stack([sample_shares(x) for x in LANGUAGES], 1) + EVEN_SHARE * even
    others = [(sample_shares(x) + even) / 2 for x in SAMPLES if x not in LANGUAGES]
    return np.log(np.column_stack([known, *others, np.full(CELLS, NO_LANGUAGE * even)])).astype(np.float32)


def text_evidence(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """key, declared, host and suffix with `evidence`: the log-likelihood of the text in each of CHOICES.

    It is null for texts without letters.
    """
    n = len(LANGUAGES)
    # the best of the other languages for each single trigram is a bound for each of them
    bounded, others = np.column_stack([table[:, :n], table[:, n:].max(1)]), np.ascontiguousarray(table[:, n:])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cells, starts in trigrams(batch.column(4)):
                total = np.zeros((len(cells) + 1, len(CHOICES)))
                np.cumsum(bounded[cells], axis=0, out=total[1:], dtype=np.float64)
                found = (total[starts[1:]] - total[starts[:-1]]) * TRIGRAM_WEIGHT
                for k in np.flatnonzero(found[:, n] > found[:, :n].max(1) - FAR_BEHIND):
                    found[k, n] = others[cells[starts[k] : starts[k + 1]]].sum(0, dtype=np.float64).max() * TRIGRAM_WEIGHT
                rows += [x if n else None for x, n in zip(found.tolist(), np.diff(starts).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(rows, pa.list_(pa.float64()))], ["key", "declared", "host", "suffix", "evidence"])

    kind = texts.schema["key"].dataType.simpleString()
    columns = texts.select("key", "declared", "host", "suffix", "text")
    return columns.mapInArrow(weigh, f"key {kind}, declared string, host string, suffix string, evidence array<double>")


def normalised(weights: Column) -> Column:
    """Log weights as probabilities."""
    raised = F.transform(weights, lambda x: F.exp(x - F.array_max(weights)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(texts: DataFrame) -> DataFrame:
    """key, language and confidence of every row of `texts` (key, text, declared, host, suffix).

    Any column may be null: a text without letters is UNKNOWN whatever was declared,
    and the other columns are then no evidence. A text is also UNKNOWN if it is in
    another language than LANGUAGES, or if none reaches LEAST_POSTERIOR. Repeated rows
    are judged one by one.
    """
    checkpoint_dir(texts.sparkSession)
    known = F.when(F.col("declared").isin(*LANGUAGES), F.col("declared")).when(F.col("declared").rlike("^[a-z]{2}$"), UNKNOWN).otherwise("")
    lowered = texts.withColumn("declared", F.lower(F.substring("declared", 1, 2)))
    weighed = text_evidence(lowered.withColumn("declared", known), learn_trigrams(lowered)).checkpoint()
    shares = normalised(F.col("evidence"))
    n = range(len(CHOICES))
    lettered = weighed.where("evidence is not null").withColumn("share", shares)
    sums = [F.sum(F.col("share")[k]).alias(f"n{k}") for k in n]

    # how often each language is declared as each other one, and the overall shares
    table = {r.declared: np.array([r[f"n{k}"] for k in n]) for r in lettered.groupBy("declared").agg(*sums).collect()}
    overall = sum(table.values(), np.ones(len(CHOICES)))
    declared = {d: np.log((c + 1) / (overall + len(CHOICES))) for d, c in table.items() if d}
    overall = overall / overall.sum()

    numbers = lambda values: F.array(*(F.lit(float(v)) for v in values))
    smooth = lambda above: F.array(*((F.col(f"n{k}") + SMOOTHING * above[k]) / (sum(F.col(f"n{j}") for j in n) + SMOOTHING) for k in n))
    hosts = lettered.groupBy("suffix", "host").agg(*sums)
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in n)).select("suffix", smooth(numbers(overall)).alias("above"))
    # cut here, so that both sides of the last join are plain shuffles, whose hot hosts Spark can split
    priors = hosts.join(suffixes, "suffix").select("suffix", "host", smooth(F.col("above")).alias("prior")).checkpoint()

    said = F.lit(None).cast("array<double>")
    for name, weights in declared.items():
        said = F.when(F.col("declared") == name, numbers(weights)).otherwise(said)
    nothing = numbers(np.zeros(len(CHOICES)))
    joined = weighed.join(priors, ["suffix", "host"], "left")
    prior = F.transform(F.coalesce("prior", numbers(overall)), lambda x: F.log(x))
    total = F.zip_with(F.zip_with("evidence", prior, lambda a, b: a + b), F.coalesce(said, nothing), lambda a, b: a + b)
    judged = joined.select("key", normalised(total).alias("p")).withColumn("confidence", F.coalesce(F.array_max("p"), F.lit(0.0)))
    best = F.element_at(F.array(*map(F.lit, CHOICES)), F.array_position("p", F.col("confidence")).cast("int"))
    return judged.select("key", F.when(F.col("confidence") >= LEAST_POSTERIOR, best).otherwise(UNKNOWN).alias("language"), "confidence")


def languages_of_documents(docs: DataFrame) -> DataFrame:
    """doc_id, language and confidence; `lang` is what was declared, and `source` stands for the host."""
    texts = docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"), F.coalesce("source", F.lit("")).alias("host"), F.lit("").alias("suffix"))
    return identify_languages(texts).withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """languages_of_documents on every document of a folder of tables."""
    return languages_of_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """page_id, language and confidence of every crawled page.

    Its text is what stands between tags; the html element's lang attribute, the host
    and the last label of the host are further evidence.
    """
    host = url_host(F.coalesce("url", F.lit("")))
    tag = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    texts = pages.select(F.col("page_id").alias("key"), text.alias("text"), tag.alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))
    return identify_languages(texts).withColumnRenamed("key", "page_id")
