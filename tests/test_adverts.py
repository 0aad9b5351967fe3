"""Lifetimes, bundles and name matches on rows that are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from hirelens.plans import adverts, employer_names, jobs
from tests.conftest import data_dir
from tests.test_semantics import postings


def test_lifetimes_of_adverts(spark):
    seen = [("2023-01-01", "via A"), ("2023-01-31", "A"), ("2023-01-31", None), ("2023-03-03", "via B"), ("2023-05-01", "C")]
    rows = [{"company_name": c, "description": "d", "date": d, "via": v} for c in ("x", None) for d, v in seen]
    rows += [{"company_name": "x", "date": "2024-01-01"}, {"company_name": "x", "description": "e"}]
    got = {(r.company_name, r.first_day): tuple(r)[3:] for r in adverts.advert_lifetimes(postings(spark, rows)).collect()}
    day = dt.date
    for company in ("x", None):
        assert got.pop((company, day(2023, 1, 1))) == (day(2023, 1, 31), 31, 1, None, False)
        assert got.pop((company, day(2023, 3, 3))) == (day(2023, 3, 3), 1, 1, 31, False)
        assert got.pop((company, day(2023, 5, 1))) == (day(2023, 5, 1), 1, 1, 59, True)
    assert not got
    assert adverts.advert_lifetimes(postings(spark, rows[:0])).count() == 0


def test_bundles_equal_a_full_count(spark):
    tables = data_dir("sf0.001")
    rows = [set(re.findall("'([^']*)'", r.description_tokens or "")) for r in jobs.cleaned(spark, tables).select("description_tokens").collect()]
    single = Counter(s for r in rows for s in r)
    often = {s for s, n in single.items() if 100 * n >= len(rows)}
    counts = Counter(c for r in rows for k in range(3, len(r & often) + 1) for c in combinations(sorted(r & often), k))
    expected = {c: n for c, n in counts.items() if 100 * n >= len(rows)}
    got = jobs.skill_bundles(spark, tables).collect()
    assert len(got) == len(expected) > 0 and {tuple(r.skills): r.postings for r in got} == expected
    for r in got:
        lift = r.postings / len(rows)
        for s in r.skills:
            lift /= single[s] / len(rows)
        assert r.lift == pytest.approx(lift, rel=1e-9) and abs(r.share_perc - 100 * r.postings / len(rows)) <= 0.005 + 1e-9
    assert adverts.skill_bundles(postings(spark, [])).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_name_matches_equal_all_pairs(spark):
    rng = random.Random(4)
    names = ["Acme Health Group", "Ülker & Söhne", "abcde", "north bank", "four", "aaaaaaaaaa", "ab" * 6]
    for _ in range(250):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(1, 3)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", " ", "a", "\U0001f600"])
        names.append("".join(name))
    names += [n.upper() for n in names[:20]] + ["  acme health group \n", "", " ", None]
    own = Counter(n.strip().lower() for n in names if n and n.strip())
    expected = set()
    for a, b in combinations(sorted(own), 2):
        shorter = min(len(a), len(b))
        if (d := distance(a, b)) <= (0 if shorter < 5 else 1 if shorter < 10 else 2):
            expected.add((a, b, d, own[a], own[b]))
    got = employer_names.employer_name_matches(postings(spark, [{"company_name": n} for n in names])).collect()
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected
