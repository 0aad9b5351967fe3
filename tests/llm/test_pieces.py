import hashlib
import random

import sentencepiece

from hirelens.llm import pieces

# made up for the test: odd white space, unknown characters, marks that look like control pieces, long runs
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two  spaces   three\n\nlines \n end ",
    "▁already escaped ▁ text▁",
    "<s> </s> <unk> <0x0A>",
    "naïve Übergröße 東京 \U0001f600\U0001f468‍\U0001f469 ﻿\x00\x07 tab\there\r\n",
    "x" * 3000 + " " * 90 + "ab" * 400,
    "",
    " ",
    "\n",
    "a",
    None,
]


def test_every_text_has_the_library_s_ids(spark):
    rng = random.Random(5)
    odd = ["".join(rng.choice("aeinrst  \n▁.,ÉßЖ漢") for _ in range(rng.randrange(400))) for _ in range(300)]
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, 0) for i, t in enumerate(TEXTS + odd + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in pieces.encode_texts(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "")
        assert (got[i].ids, got[i].decoded) == (ids, library.decode(ids)), text
    row = pieces.token_digests(docs.where("doc_id = 0"), model).first()
    ids = library.encode(TEXTS[0])
    assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(TEXTS[0].encode()).hexdigest()
    assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_the_agenda_alone_gives_the_library_s_ids():
    own = pieces.MergeEncoder(pieces.read_model())
    for unit in ("▁international", "▁▁▁▁▁▁▁", "Übergrößenträger", "漢字", "▁" + "ing" * 30):
        expected = own.library.encode("\n" + unit)[2:]
        symbols = own.symbols([unit, unit])
        assert own.spelled(own.merge_with_heap(symbols[0].tolist())) == expected
        merged = [row for _, rows in own.merge_together(symbols) for row in rows.tolist()]
        assert [own.spelled(row) for row in merged] == [expected] * 2
    own.learn(text_units := ["▁naïve", "漢x", "\n", "y" * 100])
    assert [own.kept[u] for u in text_units] == [pieces.packed(own.library.encode("\n" + u)[2:]) for u in text_units]


def test_a_single_wrong_text_is_noticed():
    own = pieces.MergeEncoder(pieces.read_model())
    texts = ["river", "house", "morning"]
    own.encode(texts)
    own.kept["▁house"] = pieces.packed([5])  # made wrong for the test
    assert own.encode(texts) != list(map(pieces.packed, own.library.encode(texts)))
    ids, ends, listed = own.checked(texts)
    assert listed == own.library.encode(texts) and ids.tolist() == sum(listed, []) and ends[-1] == len(ids)
