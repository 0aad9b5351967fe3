"""SentencePiece encoding and decoding of whole texts.

Text is cut into units that no vocabulary piece can span: a run of spaces with
the word after it. Within a unit, adjacent symbols are merged in the order of an
agenda: the pair whose merged piece has the best score goes first, the leftmost of
equals. Short units are merged many at a time as rows of a matrix, long ones with
a heap. Units recur, so each task keeps the ids of those it has met.

The ids of every text are compared to what the sentencepiece library gives; should any
differ, those of the library count.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNIT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
NORMAL = 1
MATRIX_WIDTH = 40
SLICE_CHARS = 1 << 20
#: Ids are kept for so many units in each Python worker, then the later half is forgotten; a bound on memory only.
KEPT_UNITS = 200_000
NO_PIECE = np.iinfo(np.int64).max


class MergeEncoder:
    """Encodes like the library's processor for a merge-type model with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or spec.precompiled_charsmap:
            raise ValueError("a merge-type model without character normalisation is needed")
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must keep white space, add a leading space and fall back to bytes")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = {p: proto.pieces[i].score for p, i in self.ids.items()}
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.size = len(proto.pieces)
        self.merges = {
            (self.ids[p[:k]], self.ids[p[k:]]): (order[scores[p]], i)
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        }
        pairs = sorted((a * self.size + b, rank, i) for (a, b), (rank, i) in self.merges.items())
        self.keys, self.ranks, self.made = np.array([*pairs, (-2, NO_PIECE, -1)], np.int64).T
        self.by_point = -1 - np.arange(0x110000, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.by_point[ord(piece)] = i
        self.kept: dict[str, bytes] = {}  # ids as 32-bit numbers, which take far less room than lists

    def symbols(self, units: list[str]) -> np.ndarray:
        """A row for each of the units, which have one length, and a symbol for each character:
        its piece, or a negative code point if it has none."""
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        return self.by_point[points].reshape(len(units), -1)

    def spelled(self, symbols: list[int]) -> list[int]:
        """Characters without a piece as the ids of their UTF-8 bytes."""
        if min(symbols) >= 0:
            return symbols
        return list(chain.from_iterable([s] if s >= 0 else [self.bytes[b] for b in chr(-s - 1).encode()] for s in symbols))

    def merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Merge one unit; for any length, in n log n steps."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int) -> None:
            right = after[left] if left >= 0 else -1
            if right >= 0 and (found := self.merges.get((symbols[left], symbols[right]))):
                heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1]))

        for k in range(len(symbols)):
            propose(k)
        gone = NO_PIECE
        while agenda:
            _, left, a, b, merged = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue
            symbols[left], symbols[right] = merged, gone
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left])
            propose(left)
        return [s for s in symbols if s != gone]

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merge of each pair stands in `ranks` and `made`; the last place if there is none."""
        wanted = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, at, len(self.keys) - 1)

    def merge_together(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge units of one length, a row each; gives (row numbers, rows) as they are finished."""
        rows, ranks = np.arange(len(units)), self.ranks[self.pair(units[:, :-1], units[:, 1:])]
        while units.shape[1] > 1:
            best = ranks.argmin(1)
            done = ranks[np.arange(len(rows)), best] == NO_PIECE
            yield rows[done], units[done]
            rows, units, ranks, best = rows[~done], units[~done], ranks[~done], best[~done]
            each, width = np.arange(len(rows)), units.shape[1] - 1
            units[each, best] = self.made[self.pair(units[each, best], units[each, best + 1])]
            places = np.arange(width)[None]
            units = np.take_along_axis(units, places + (places > best[:, None]), 1)
            ranks = np.take_along_axis(ranks, places[:, :-1] + (places[:, :-1] >= best[:, None]), 1)
            for has, left in ((best > 0, best - 1), (best < width - 1, best)):
                k, at = each[has], left[has]
                ranks[k, at] = self.ranks[self.pair(units[k, at], units[k, at + 1])]
        yield rows, units

    def learn(self, units: list[str]) -> None:
        """Encode units that were not met before."""
        by_length: dict[int, list[str]] = {}
        for unit in units:
            by_length.setdefault(len(unit), []).append(unit)
        for length, same in by_length.items():
            symbols = self.symbols(same)
            if length > MATRIX_WIDTH:
                self.kept |= {u: packed(self.spelled(self.merge_with_heap(s))) for u, s in zip(same, symbols.tolist(), strict=True)}
                continue
            for rows, merged in self.merge_together(symbols):
                data, size = merged.astype(np.int32).tobytes(), 4 * merged.shape[1]
                found = [data[k : k + size] for k in range(0, len(data), size)]
                for k in np.flatnonzero((merged < 0).any(1)).tolist():
                    found[k] = packed(self.spelled(merged[k].tolist()))
                self.kept.update(zip(map(same.__getitem__, rows.tolist()), found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers."""
        if len(self.kept) > KEPT_UNITS:  # the most frequent units come early
            self.kept = dict(islice(self.kept.items(), KEPT_UNITS // 2))
        cut = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if new := [u for u in set(chain.from_iterable(cut)) if u not in self.kept]:
            self.learn(new)
        known = self.kept.__getitem__
        return [b"".join(map(known, units)) for units in cut]

    def checked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """The ids of all texts, where those of each end, and the library's own lists of them.

        Should any text differ, the library's ids count.
        """
        found, expected = self.encode(texts), self.library.encode(texts, num_threads=1)
        ends = np.cumsum([0, *map(len, expected)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(expected), np.int32, int(ends[-1]))
        ids = np.frombuffer(b"".join(found), np.int32)
        same = np.array_equal(np.cumsum([0, *map(len, found)]), 4 * ends.astype(np.int64)) and np.array_equal(ids, flat)
        return ids if same else flat, ends, expected


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def encoder(model: bytes) -> MergeEncoder:
    """One encoder for each Python worker."""
    return MergeEncoder(model)


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about SLICE_CHARS."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, ids array<int> and decoded string of every row's whole text.

    No begin or end ids are added. A null text counts as empty and has no ids.
    Repeated rows are encoded one by one. `decoded` is the library's decode(ids).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            done = 0
            for texts in slices([t or "" for t in batch.column(1).to_pylist()]):
                ids, ends, listed = own.checked(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                        pa.array(own.library.decode(listed, num_threads=1), pa.string()),
                    ],
                    ["key", "ids", "decoded"],
                )
                done += len(texts)

    kind = docs.schema[key].dataType.simpleString()
    encoded = docs.select(key, text).mapInArrow(encode, f"key {kind}, ids array<int>, decoded string")
    return encoded.withColumnRenamed("key", key)


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and of the decoded text."""
    return encode_texts(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """token_digests of every document, with the default vocabulary."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), read_model())
