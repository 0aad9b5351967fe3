import random
import zlib
from collections import defaultdict

import numpy as np
import tokenizers

from hirelens.llm import packing

# made up for the test: odd white space, control signs, the vocabulary's own end mark, very long runs
TEXTS = [
    "The quick brown fox doesn't jump over 12 lazy dogs.",
    "  two  spaces   three\n\nlines \n end \t\n x\r\n\x1c\x1d\x85 \xa0y \u2003\u2003 \u2028z\u3000\u3000w",
    "a<|endoftext|> b <|endoftext|>",
    "naïve Übergröße 東京 \U0001f600 \x00\x07",
    "long " * 9000,
    "x" * 30000,
    "",
    None,
]
SIGNS = "ab É漢1'.\n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u180e\u2003\u200b\u2028\u2029\u202f\u205f\u3000\ufeff  "


def test_pieces_hold_every_id_once_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_CHARS", 100)
    rng = random.Random(3)
    odd = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(3000))) for _ in range(300)]
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS + odd + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int").repartition(3)
    file = packing.read_tokenizer()
    library = tokenizers.Tokenizer.from_str(file.decode())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, file).collect():
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(rows)
    for i, text, *_ in rows:
        ids = []
        for start, part, total in sorted(pieces[i]):
            assert start == len(ids)
            ids += part
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
        assert total == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_slices_do_not_change_ids(monkeypatch):
    own = packing.ByteEncoder(packing.read_tokenizer())
    whole = [own.encode(t or "") for t in TEXTS]
    monkeypatch.setattr(packing, "SLICE_CHARS", 7)
    assert [own.encode(t or "") for t in TEXTS] == whole


def test_each_rest_goes_where_the_sum_of_squares_is_least(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 40)
    rng, window = random.Random(8), 50
    packer, closed, given = packing.Packer(window), [], 0
    for doc in range(2000):
        size = rng.choice([7, 13, 20, 31, 50, 120, rng.randrange(1, 50)])
        given += size
        rest, levels = size % window, packer.levels.copy()
        if rest:
            def squares(level):
                after = levels.copy()
                after[level] -= level > 0
                after[level + rest] += level + rest < window
                return int((after**2).sum())

            least = min(squares(n) for n in range(window - rest + 1) if n == 0 or levels[n])
            assert squares(packer.level_for(rest)) == least
        closed += packer.add(doc, bytes(4 * size))
    assert all(sum(len(p[2]) for p in s) == 4 * window for s in closed)
    closed += packer.settle()
    assert sum(len(p[2]) for s in closed for p in s) == 4 * given


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(5, "one two"), (6, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in packing.packed_documents(spark, str(tmp_path)).collect() if r.start == 0}
    assert got[6].ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes()) and got[6].doc_tokens == 1
