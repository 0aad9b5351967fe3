import random
import re

import pytest

from hirelens.llm import similar_texts
from hirelens.llm.similar_texts import group_similar_texts


def brute(rows):
    """Components over all pairs of documents."""
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize(("seed", "few"), [(1, 64), (1, 3), (2, 8)])
def test_groups_match_brute_force(spark, monkeypatch, seed, few):
    """Families of heavily and lightly edited copies, of which some have many exact copies."""
    monkeypatch.setattr(similar_texts, "FEW", few)
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(rng.randrange(1, 6)))
    line = " ".join(word() for _ in range(30))
    texts = [None, "", " \n\t", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e f", "x y", "É", "é"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 150]))]
        texts += [" ".join(base)] * rng.choice([0, 1, 9])
        for _ in range(rng.choice([2, 25])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 14)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [word()] * rng.randrange(3)
            texts.append(" ".join(copy) + (" " + line if rng.random() < 0.2 else ""))
    rng.shuffle(texts)
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, size int")
    assert {tuple(r) for r in group_similar_texts(docs).collect()} == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (0, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    assert group_similar_texts(docs.limit(0)).count() == 0
    rows = [tuple(r) for r in group_similar_texts(docs).collect()]
    assert sorted(rows, key=str) == [(0, 1, 0), (1, 1, 0), (1, 1, 0), (2, 0, 2), (None, 1, 0)]


def test_shared_shingles_are_found_by_one_python_process_a_task(spark, monkeypatch):
    plans, store = {}, similar_texts.stored

    def seen(rows):
        plans[tuple(sorted(rows.columns))] = rows._jdf.queryExecution().optimizedPlan().toString()
        return store(rows)

    monkeypatch.setattr(similar_texts, "stored", seen)
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g h"), (3, None)], "doc_id long, text string")
    assert group_similar_texts(docs).count() == 3
    assert plans["copies", "id", "place", "shingle", "size"].count("MapInArrow") == 1


def test_texts_that_share_a_few_words_only_are_not_compared(spark, monkeypatch):
    """Sketches tell unrelated texts apart, so their shingle sets are not moved between tasks."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    line, base = words(5), words(200)
    texts = [f"{line} {words(200)}" for _ in range(20)] + [f"{base} {words(10)}" for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared, with_sets = set(), similar_texts.with_sets

    def seen(docs, members):
        compared.update(x for row in members.select("hub", "id").collect() for x in row)
        return with_sets(docs, members)

    monkeypatch.setattr(similar_texts, "with_sets", seen)
    assert {tuple(r) for r in group_similar_texts(docs).collect()} == brute(enumerate(texts))
    assert compared == {20, 21, 22}
