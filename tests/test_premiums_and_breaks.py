"""Pay premiums against the solved normal equations, and planted changes of volume. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from hirelens.plans import skill_premium, volume_breaks

RULES = [(1, "Senior", "contains", "senior"), (2, "Analyst", "contains", "analyst")]


def listings(spark, rows):
    return spark.createDataFrame(rows, "title string, salary_standardized string, description_tokens string")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule_order int, label string, match_kind string, pattern string")


def test_premiums_solve_the_penalised_least_squares(spark, rules):
    rng, names = random.Random(2), ["sql", "c++", "a, b", "rare", *(f"skill{k}" for k in range(30))]
    rows, pays, effects = [], [], []
    for k in range(600):
        skills = [s for s in names if rng.random() < (0.002 if s == "rare" else 0.2)] + ["always"]
        title = rng.choice(["Senior Analyst", "an analyst", "Cook", None])
        pay = round(50_000 * (1.3 if "sql" in skills else 1) * (1.5 if title == "Senior Analyst" else 1) * rng.uniform(0.8, 1.2), 2)
        rows.append((title, str(pay), str(skills + skills[:1])))
        pays.append(pay)
        effects.append({*skills, {"Senior Analyst": 1, "an analyst": 2}.get(title)} - {None})
    rows += rows[:50]
    pays, effects = pays + pays[:50], effects + effects[:50]
    columns = sorted(set().union(*effects), key=str)
    x = np.array([[1.0] + [c in e for c in columns] for e in effects])
    penalty = np.diag([0.0] + [1.0] * len(columns))
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.log(pays))[1:]
    bad = [("Cook", p, "['sql', 'unpaid']") for p in (None, "0", "-5", "1e5", "about 9")]
    got = {r.skill: r for r in skill_premium.skill_pay_premium(listings(spark, rows + bad), rules).collect()}
    assert set(got) == {c for c in columns if isinstance(c, str)}
    for name, effect in zip(columns, solved, strict=True):
        if isinstance(name, str):
            assert got[name].paid_postings == sum(name in e for e in effects)
            assert got[name].premium_perc == pytest.approx(100 * np.expm1(effect), abs=1e-4)


def test_premiums_without_anything_to_learn(spark, rules):
    assert skill_premium.skill_pay_premium(listings(spark, []), rules).count() == 0
    assert skill_premium.skill_pay_premium(listings(spark, [("a", "10", None), ("b", "20", "[]")]), rules).count() == 0
    (one,) = skill_premium.skill_pay_premium(listings(spark, [("a", "10", "['sql']")]), rules).collect()
    assert tuple(one) == ("sql", 1, 0.0)


def test_planted_changes_are_found_and_steady_boards_have_none(spark):
    rng, first = np.random.default_rng(4), dt.date(2022, 11, 3)
    week = np.array([1.4, 1.3, 1.2, 1.1, 1.0, 0.6, 0.4])
    day_weights = week[(np.arange(400) + first.weekday()) % 7]
    levels = {
        "steady": np.full(400, 20.0),
        "sparse": np.full(400, 0.05),
        "halved": np.where(np.arange(400) < 150, 20.0, 10.0),
        "added": np.where(np.arange(400) < 230, 0.0, 6.0),
        "two": np.select([np.arange(400) < 100, np.arange(400) < 300], [5.0, 15.0], 5.0),
        "growing": np.linspace(8.0, 20.0, 400),
        "outage": np.where(abs(np.arange(400) - 200) < 4, 0.0, 20.0),
    }
    rows = []
    for board, level in levels.items():
        for day, count in enumerate(rng.poisson(level * day_weights)):
            rows += [(f"via {board}", f"{first + dt.timedelta(days=day)} 10:00:00")] * int(count)
    found = volume_breaks.volume_breaks(spark.createDataFrame([*rows, (None, None)], "via string, date string")).collect()
    got = {board: sorted((r.break_day - first).days for r in found if r.platform == board) for board in levels}
    planted = {"steady": [], "sparse": [], "halved": [150], "added": [230], "two": [100, 300], "growing": [], "outage": []}
    for board, days in planted.items():
        assert len(got[board]) == len(days) and all(abs(a - b) <= 4 for a, b in zip(got[board], days, strict=True)), (board, got[board])
    (added,) = (r for r in found if r.platform == "added")
    assert added.listings_before < 0.1 and added.listings_after == pytest.approx(6, abs=1)


def test_scattered_but_steady_series_have_few_breaks():
    rng = np.random.default_rng(9)
    noisy = [rng.poisson(20 * rng.gamma(3, 1 / 3, 450)) for _ in range(200)]
    assert sum(bool(volume_breaks.level_changes(x.astype(float))) for x in noisy) <= 4
