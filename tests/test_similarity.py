"""Near-duplicate adverts: what is linked, and how little is moved for it."""

import pytest

from hirelens.plans import similarity


def text(name: str, extra: str = "") -> str:
    return " ".join(f"{name}{k}" for k in range(100)) + extra


@pytest.fixture(scope="module")
def adverts(spark):
    rows = [(100 + k, text(f"other{k}x")) for k in range(30)]
    rows += [(3, text("a")), (5, text("a")), (5, text("b")), (6, text("b", " more"))]  # linked through both texts of 5
    rows += [(9, text("c")), (9, text("c", " more")), (10, text("d")), (11, text("d")), (None, text("b")), (12, None)]
    return spark.createDataFrame(rows + rows[:33], "data_job_id long, description string")


def test_clusters_follow_ids_with_several_texts(adverts):
    found = similarity.near_duplicate_clusters(adverts).collect()
    assert sorted(map(tuple, found)) == [(3, 3, 6, 3), (5, 3, 6, 3), (6, 3, 6, 3)]


def test_only_linked_texts_take_part_in_the_search_for_clusters(adverts, monkeypatch):
    seen, search = [], similarity.connected_components
    monkeypatch.setattr(similarity, "connected_components", lambda links: seen.extend(links.collect()) or search(links))
    similarity.near_duplicate_clusters(adverts).collect()
    assert {r.node for r in seen} == {3, 5, 6, 9}


def test_shingles_are_kept_for_texts_in_pairs_only(adverts, monkeypatch):
    kept, store = {}, similarity.stored_once
    monkeypatch.setattr(similarity, "stored_once", lambda rows, name: kept.setdefault(name, store(rows, name)))
    pairs = similarity.near_duplicate_postings(adverts).collect()
    assert [(r.id_a, r.id_b, round(r.similarity, 6)) for r in pairs] == [(5, 6, round(96 / 97, 6))]
    assert kept["text-shingles"].count() == 4
    assert {kind for _, kind in kept["text-buckets"].dtypes} == {"bigint", "int", "array<bigint>"}
