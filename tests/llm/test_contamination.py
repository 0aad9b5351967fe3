import random

from hirelens.llm.contamination import CHARS_PER_ERROR, ItemFinder, closest_place, find_items, plain, without_items

ITEM = "The committee will meet on the second Tuesday of the month, unless the chair has asked for another day in writing."


def edit_distance(item, text):
    """Least edits that turn the item into any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(150):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(120)))
        assert closest_place(item, text)[0] == edit_distance(item, text)


def test_planted_items_are_found(spark):
    rng = random.Random(8)
    filler = lambda: " ".join(rng.choice("of the month unless chair day another meet on in has asked will a".split()) for _ in range(150))
    edited = ITEM.replace("second", "secnd").replace("chair", "chairs").upper()
    changed = ITEM.replace("committee", "board").replace("second Tuesday", "last Friday").replace("in writing", "by phone")
    texts = [ITEM, filler() + " " + ITEM + filler(), filler() + edited.replace(" ", "\n\t"), changed, filler(), "", None, ITEM[: len(ITEM) // 2], "x tiny y", ITEM]
    docs = spark.createDataFrame([(i, t, 0, "d") for i, t in enumerate(texts)], "doc_id long, text string, item_id int, distance string")
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, " "), (4, "tiny"), (None, "not there at all, is it?")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_items(docs, items).collect()}
    assert set(got) == {(0, 1), (1, 1), (2, 1), (8, 4), (9, 1)}
    for (doc, _), r in got.items():
        if r.item_id == 1:
            assert r.distance == edit_distance(plain(ITEM), plain(texts[doc]))
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0


def test_search_matches_comparing_every_item_with_every_text():
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("ab") for _ in range(rng.randrange(1, 5))) for _ in range(n))
    for _ in range(300):
        text = words(rng.randrange(0, 40))
        at, item = rng.randrange(len(text) + 1), words(rng.randrange(5, 20))
        planted = "".join(c for c in item if rng.random() > 0.03)
        text = text[:at] + planted + text[at:]
        found = {k: distance for k, distance, _ in ItemFinder([(0, item)]).find(text)}
        least = edit_distance(item, text)
        if len(item) < CHARS_PER_ERROR:
            assert bool(found) == (f" {item} " in f" {text} ")
        else:
            assert found == ({0: least} if least <= len(item) // CHARS_PER_ERROR else {})


def test_short_items_count_as_whole_words_only(spark):
    texts = ["I know", "Know? No.", "no", "NO way", "nobody", "casino", "", None, "so (no)"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, "no")], "item_id long, text string")
    assert {r.doc_id for r in find_items(docs, items).collect()} == {1, 2, 3, 8}
    kept = without_items(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4, 5, 6, 7}
    assert without_items(docs.limit(0), items).count() == 0 and without_items(docs, items.limit(0)).count() == len(texts)
