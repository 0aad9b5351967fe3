"""Packing of tokenized documents into training sequences of one window length.

Each task packs the documents of its partition as they come. A document's full windows
are sequences of their own; what is left of it goes where it makes the sum of the squared
numbers of equally filled windows least, which keeps all fill levels in small supply and
so finds partners that fit exactly. An array holds the number of open windows of each
level. The windows that are still open in the end are topped up with cut documents.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, END_ID, ID_BYTES = 2048, 1, 4
#: The split of a byte-level vocabulary, as its tokenizer applies it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's white space. The split never joins a character with white space after it, so texts can be cut there.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
SLICE_CHARS = 1 << 20
#: Ids are kept for so many units, and so many windows stay open, in each task; bounds on memory only.
KEPT_UNITS, OPEN_WINDOWS = 300_000, 4096
BATCH_PIECES = 2048

Piece = tuple[object, int, bytes, int]  # document, ids before it, ids, ids of the whole document


class ByteEncoder(dict):
    """Ids of texts, as 32-bit little-endian bytes; the same ids as the tokenizer file gives.

    As a dict it keeps the ids of the units that it has met.
    """

    def __init__(self, file: bytes):
        super().__init__()
        spec = json.loads(file)
        step, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or step.get("type") != "ByteLevel" or step.get("add_prefix_space") or not step.get("use_regex"):
            raise ValueError("a byte-level vocabulary without normalisation and leading space is needed")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # bytes without a printable character of their own are written as the characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(letters.__getitem__, p)): i for p, i in model["vocab"].items() if p not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(model["vocab"][m] != 256 + k for k, m in enumerate(merged)):
            raise ValueError("the ids must follow the order of the merges")
        self.library = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def __missing__(self, unit: str) -> bytes:
        if self.special.search(unit):
            ids = self.library.encode(unit, allowed_special="all")
        else:
            ids = self.library.encode_ordinary(unit)
        found = array("I", ids).tobytes()
        if len(self) < KEPT_UNITS:
            self[unit] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text of any length, which is cut into slices between units."""
        at, size, parts = 0, SLICE_CHARS, []
        while at < len(text):
            units = UNIT.findall(text, at, at + size)
            if at + size < len(text):
                if len(units) == 1:
                    size *= 2
                    continue
                units.pop()  # it may go on
            parts.append(b"".join(map(self.__getitem__, units)))
            at += sum(map(len, units))
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder(file: bytes) -> ByteEncoder:
    """One encoder for each Python worker."""
    return ByteEncoder(file)


class Packer:
    """Packs pieces into windows; gives each window's pieces when it is complete."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows by fill; always 0 at both ends
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, size: int) -> int:
        """The fill of the window to put `size` ids into, 0 for a new one; the fullest of equals."""
        now = self.levels[: self.window + 1 - size]
        change = 2 * (self.levels[size:] - now) + 2
        change[0] -= 1  # a new window leaves no level
        change[-1] -= 1  # a full one enters none
        change[1:][now[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        total = len(ids) // ID_BYTES
        rest = total % self.window
        for start in range(0, total - rest, self.window):
            yield [(doc, start, ids[start * ID_BYTES : (start + self.window) * ID_BYTES], total)]
        if not rest:
            return
        level = self.level_for(rest)
        pieces = self.open[level].pop() if level else []
        pieces.append((doc, total - rest, ids[(total - rest) * ID_BYTES :], total))
        self.levels[level] -= level > 0
        if level + rest == self.window:
            yield pieces
            return
        self.levels[level + rest] += 1
        self.open.setdefault(level + rest, []).append(pieces)
        if self.levels.sum() > OPEN_WINDOWS:
            yield from self.settle(last=False)

    def settle(self, last: bool = True) -> Iterator[list[Piece]]:
        """Fill the open windows, fullest first, with what the emptiest hold, cutting documents where needed.

        In the end less than a window is left. It becomes sequences whose lengths are powers
        of two, which need no padding; before the end it stays open.
        """
        waiting = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        self.open, self.levels[:] = {}, 0
        first, final, spare = 0, len(waiting), []
        while first < final or spare:
            pieces = []
            if first < final:
                final -= 1
                pieces = waiting[final]
            room = self.window - sum(len(p[2]) for p in pieces) // ID_BYTES
            while room and (spare or first < final):
                if not spare:
                    spare = waiting[first]
                    first += 1
                doc, start, ids, total = spare.pop()
                cut = max(0, len(ids) // ID_BYTES - room)  # the end of the piece goes, its start waits
                pieces.append((doc, start + cut, ids[cut * ID_BYTES :], total))
                room -= len(ids) // ID_BYTES - cut
                if cut:
                    spare.append((doc, start, ids[: cut * ID_BYTES], total))
            if not room:
                yield pieces
            elif last:
                yield from self.powers(pieces)
            else:
                self.levels[self.window - room] = 1
                self.open[self.window - room] = [pieces]

    def powers(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """Cut what is left into sequences whose lengths are falling powers of two."""
        left = sum(len(p[2]) for p in pieces) // ID_BYTES
        while left:
            room, taken = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, ids, total = pieces.pop()
                cut = max(0, len(ids) // ID_BYTES - room)
                taken.append((doc, start + cut, ids[cut * ID_BYTES :], total))
                room -= len(ids) // ID_BYTES - cut
                if cut:
                    pieces.append((doc, start, ids[: cut * ID_BYTES], total))
            yield taken


def pack_documents(docs: DataFrame, tokenizer: bytes, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document's ids, and the place of each in a sequence of at most `window` ids.

    A document is the ids of its whole text and END_ID; a null text counts as empty and has
    END_ID only. Each row is packed by itself, also if it is repeated or has no key. Columns:
    key, start (ids of the document before the piece), length, ids (32-bit little-endian
    numbers), doc_tokens, sequence_id and offset in the sequence. Every sequence is full or
    has a power of two as its length. An empty table gives no rows.
    """
    end = array("I", [END_ID]).tobytes()
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer, sequence, key_type = encoder(tokenizer), Packer(window), TaskContext.get().partitionId() << 40, None

        def sequences() -> Iterator[list[Piece]]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.column(0).type
                for doc, words in zip(*batch.columns, strict=True):
                    yield from packer.add(doc.as_py(), own.encode(words.as_py() or "") + end)
            yield from packer.settle()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        rows: list[tuple] = []
        try:
            for pieces in sequences():
                offset = 0
                for doc, start, ids, total in pieces:
                    length = len(ids) // ID_BYTES
                    rows.append((doc, start, length, ids, total, sequence, offset))
                    offset += length
                sequence += 1
                if len(rows) >= BATCH_PIECES:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)
        finally:
            own.clear()

    return docs.select(key, text).mapInArrow(pack, schema).withColumnRenamed("key", key)


def read_tokenizer(path: str | None = None) -> bytes:
    """The tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the ids of every document went, with a checksum of each piece."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
