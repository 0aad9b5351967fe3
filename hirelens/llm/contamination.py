"""Benchmark items that occur in documents, word for word or lightly edited.

An item may differ in one of CHARS_PER_ERROR characters. Cut into one more piece than
it has errors to spend, at least one piece must occur unchanged. All pieces are found
in one pass over a text, and Myers' bit-parallel edit distance decides about the place
around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHARS_PER_ERROR = 20
#: Items are searched for in blocks of about so many characters, one pass over the documents each.
BLOCK_CHARS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case, with one space for any run of white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str) -> list[tuple[int, str]]:
    """(start, piece) of the item cut into one piece more than the errors it may have."""
    n = len(item) // CHARS_PER_ERROR + 1
    edges = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def closest_place(item: str, text: str) -> tuple[int, int]:
    """(edit distance, end) of the part of `text` that is closest to `item`; the first of equals."""
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    full, high = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & full, more & across
        score += bool(up & high) - bool(down & high)
        up, down, same = up << 1 & full, down << 1 & full, same | less
        more, less = down | ~(same | up) & full, up & same
        if score < best[0]:
            best = (score, end)
    return best


def cuts_word(text: str, begin: int, end: int) -> bool:
    """Whether the part of the text begins or ends between two letters or digits."""
    return any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (begin, end))


class ItemFinder:
    def __init__(self, items: list[tuple[object, str]]):
        self.items = items
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for start, piece in pieces(item):
                found.setdefault(piece, []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        if items:
            self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item number, distance, end) of every item in the plain text, at its best place."""
        best: dict[int, tuple[int, int]] = {}
        checked: dict[int, int] = {}
        for last, (size, places) in self.pieces.iter(text) if self.items else ():
            for k, start in places:
                item = self.items[k][1]
                errors = len(item) // CHARS_PER_ERROR
                begin = last + 1 - size - start
                if not errors:  # the piece is the whole item
                    if k not in best and not cuts_word(text, begin, last + 1):
                        best[k] = (0, last + 1)
                    continue
                # a place is read with room for twice the errors, so hits that near the last one's are covered
                if best.get(k, (1,))[0] == 0 or k in checked and abs(begin - checked[k]) <= errors:
                    continue
                checked[k] = begin
                left = max(0, begin - 2 * errors)
                distance, end = closest_place(item, text[left : max(0, begin) + len(item) + 2 * errors])
                if distance <= errors:
                    best[k] = min(best.get(k, (distance, left + end)), (distance, left + end))
        return [(k, *place) for k, place in best.items()]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The distinct items with text as (item_id, plain text), in blocks of about BLOCK_CHARS."""
    known = items.select("item_id", "text").where("text is not null").distinct()
    blocks = (known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for k in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield sorted({(r.item_id, plain(r.text)) for r in rows if plain(r.text)}, key=str)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, distance and end of each item (item_id, text) that a whole text of `docs` holds.

    `end` is where the closest place ends in the text in lower case with single
    spaces. Items without text are in no document, and null or empty texts hold none.
    An item of fewer than CHARS_PER_ERROR characters must occur unchanged and as whole
    words, so that "no" is not found in "know". Repeated
    documents are searched one by one; repeated items count once.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    types = docs.select("doc_id").limit(0).toArrow().schema.types + items.select("item_id").limit(0).toArrow().schema.types

    def search(block: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block)
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    rows += [(doc, block[k][0], distance, end) for k, distance, end in finder.find(plain(text.as_py()))]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [*types, pa.int64(), pa.int64()], strict=True)],
                    ["doc_id", "item_id", "distance", "end"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, f"{kinds}, distance long, end long")

    return reduce(DataFrame.unionAll, map(search, item_blocks(items)))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold none of the items (see find_items).

    Rows with null or empty texts hold none and stay.
    """

    def drop(docs: DataFrame, block: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain(text.as_py())) for text in batch.column("text")], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    return reduce(drop, item_blocks(items), docs)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """find_items for all benchmark items in all documents of a folder of tables."""
    return find_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
