"""How the sources of each language differ in their words.

Words are counted once, in each task before anything is shuffled. All later steps work on
the counts. Since a word's divergence depends only on how often the source and the language
use it, it is evaluated for each pair of counts that occurs and not for each word; these
cells are ranked by the number of words in them, and only those at the top are expanded.
All shares are whole numbers of billionths, so that every result is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.similar_texts import stored

LEAST_DOCUMENTS, TOP_TERMS = 3, 200
#: Letters A-Z in lower case; all other ASCII bytes but a-z end a term; the bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Bounds on the memory of a task only.
SLICE_BYTES, HELD_TERMS = 1 << 20, 200_000
COUNTS = "lang string, source string, term string, occurrences long, documents long"


def slices(text: bytes) -> Iterator[bytes]:
    """A text with blanks between its terms, in parts of about SLICE_BYTES that cut no term."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        end = text.find(b" ", at + SLICE_BYTES)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the terms of each (lang, source), and a row without a term for the group itself."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def emptied() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            terms = [None, *occurrences]
            numbers = [[0, *occurrences.values()], [0, *map(documents.__getitem__, occurrences)]]
            columns = [pa.array([v] * len(terms), pa.string()) for v in (lang, source)]
            columns += [pa.array(terms, pa.binary()).cast(pa.string()), *(pa.array(n, pa.int64()) for n in numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            occurrences, documents = held[lang.as_py(), source.as_py()]
            own: set[bytes] = set()
            for part in slices(text.as_py().translate(TERM_BYTES)):
                terms = part.split()
                occurrences.update(terms)
                own.update(terms)
            documents.update(own)
        if sum(len(c) for c, _ in held.values()) > HELD_TERMS:
            yield from emptied()
    yield from emptied()


def share(count: str) -> Column:
    """Smoothed share of a term with `count` occurrences among `total` of `terms` terms, in billionths."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(28, 0)) * 1000000000) div cast(nullif(total + terms, 0) as decimal(20, 0))")


def divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def rank_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The `top` terms that each source uses more than its language does."""
    group = ["lang", "source"]
    cells = counts.groupBy(*group, "occurrences", "in_lang").agg(F.count("*").alias("size")).join(groups, group)
    cells = cells.withColumn("p", share("occurrences")).withColumn("total", F.col("lang_total")).withColumn("q", share("in_lang"))
    cells = cells.where("p > q").select(*group, "occurrences", "in_lang", "size", F.expr(divergence("p", "q")).alias("value"))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    # every cell has a term, so that none below the top-th can matter
    cells = stored(cells.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top).drop("place"))
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top).drop("size")
    found = counts.join(cells.join(values, [*group, "value"]), [*group, "occurrences", "in_lang"])
    among_equals = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    found = found.withColumn("among_equals", among_equals).where(F.col("among_equals") <= top)
    rank = F.col("before") + F.col("among_equals")
    return found.where(rank <= top).select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.cast("int").alias("rank"))


def rank_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The other sources of each source's language by how much their words differ.

    A pair's sum over all terms is taken as if no term were in both, from each source's own
    shares; terms that both have then put right what they add. Terms with the same shares
    everywhere, as most rare ones have, are taken together.
    """
    shares = counts.join(groups, ["lang", "source"]).select("lang", "term", "source", share("occurrences").alias("p"), "none")
    sums = []

    def add(rows: DataFrame, source: str, item: str, value: str) -> None:
        sums.append(rows.groupBy("lang", F.col(source).alias("source"), F.col(item).alias("item")).agg(F.sum(F.expr(value)).alias("value")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("own_terms").alias("item_terms"))
    both = groups.join(others, "lang").where("source != item")
    add(both, "source", "item", f"(terms - own_terms - item_terms) * ({divergence('none', 'item_none')})")
    one = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times")).join(others, "lang").where("source != item")
    add(one, "source", "item", f"times * ({divergence('p', 'item_none')})")
    add(one, "item", "source", f"times * ({divergence('item_none', 'p')})")
    profiles = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "none"))).alias("profile"))
    profiles = profiles.where(F.size("profile") > 1).groupBy("lang", "profile").agg(F.count("*").alias("times"))
    shared = profiles.withColumn("a", F.explode("profile")).withColumn("b", F.explode("profile")).where("a.source != b.source")
    shared = shared.select("lang", "times", F.col("a.source").alias("source"), F.col("b.source").alias("item"), "a", "b")
    right = f"({divergence('a.p', 'b.p')}) - ({divergence('a.p', 'b.none')}) - ({divergence('a.none', 'b.p')}) + ({divergence('a.none', 'b.none')})"
    add(shared, "source", "item", f"times * ({right})")
    pairs = sums[0]
    for more in sums[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: how each source's words differ from others'.

    Terms are runs of the letters A-Z, in lower case, and of characters beyond ASCII. A
    language keeps the terms of at least `least_documents` of its rows. Part 'pair' has all
    other sources of the language, part 'term' the `top` terms that the source uses more
    than the language; ties go by UTF-8. Null lang, source and text count as empty; repeated
    rows count each time. Sources without terms are compared too; where a language keeps no
    terms, all values are 0. An empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_lang"),
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "occurrences")).alias("sources"),
    )
    terms = stored(terms.where(F.col("term").isNull() | (F.col("documents") >= least_documents)))
    by_source = terms.select("lang", "term", "in_lang", F.inline("sources"))
    counts = by_source.where("term is not null")
    langs = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = by_source.groupBy("lang", "source").agg(F.count("term").alias("own_terms"), F.sum("occurrences").alias("total"))
    groups = stored(groups.join(langs, "lang").withColumn("none", share("0")))
    return rank_pairs(counts, groups).unionByName(rank_terms(counts, groups, top))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """compare_sources over all documents."""
    return compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))
