"""Days on which a job board's listing volume changes its level for good.

Such a day is more often a change of the scraper than one of the market. Listings are
counted per board and day by Spark; each board's series, one number a day, is then cut
into stretches of steady volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import without_via_prefix
from hirelens.plans.history import posting_day

#: A level must last this many days to count.
LEAST_DAYS = 28
#: How much better two levels must fit than one, in units of noise times log(days).
PENALTY = 3.0
ROUNDS = 3
OUTPUT = "platform string, break_day date, listings_before double, listings_after double, change_perc double"


def _fit(total: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Log-likelihood of Poisson counts at their best common level, up to a constant."""
    return total * np.log(np.maximum(total, 1e-300) / expected)


def steady_stretches(counts: np.ndarray, weights: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where each stretch of the best cut starts; a day is expected to have its weight times the stretch's level."""
    n = len(counts)
    total, expected = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, weights))
    best, start = np.full(n + 1, -np.inf), np.zeros(n + 1, int)
    best[0] = penalty
    for end in range(min(least, n), n + 1):
        begins = np.arange(0, max(end - least, 0) + 1)
        scores = best[begins] + _fit(total[end] - total[begins], expected[end] - expected[begins]) - penalty
        start[end] = scores.argmax()
        best[end] = scores[start[end]]
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _likelihood(counts: np.ndarray, weights: np.ndarray, columns: list[np.ndarray]) -> float:
    """Log-likelihood of Poisson counts whose logarithm follows the columns best, up to a constant."""
    x = np.column_stack([np.ones(len(counts)), *columns])
    effects = np.zeros(x.shape[1])
    effects[0] = np.log(max(counts.sum(), 0.5) / weights.sum())
    for _ in range(30):
        usual = weights * np.exp(np.clip(x @ effects, -30, 30))
        step = np.linalg.solve((x.T * usual) @ x + 1e-6 * np.eye(len(effects)), x.T @ (counts - usual))
        effects += np.clip(step, -2, 2)
    usual = weights * np.exp(np.clip(x @ effects, -30, 30))
    return float((counts * np.log(usual) - usual).sum())


def sudden_changes(counts: np.ndarray, weights: np.ndarray, cuts: list[int], penalty: float) -> list[int]:
    """The cuts without those that a gradual growth or decline explains as well.

    A cut stays if a jump still improves on a steady trend over the stretches on its two
    sides. The least needed one goes first, as the stretches beside it then join.
    """
    while len(cuts) > 1:
        gains = []
        for start, cut, end in zip(cuts[:-1], cuts[1:], [*cuts[2:], len(counts)], strict=True):
            own, time = slice(start, end), np.linspace(-1, 1, end - start)
            jump = (np.arange(start, end) >= cut).astype(float)
            gains.append(_likelihood(counts[own], weights[own], [time, jump]) - _likelihood(counts[own], weights[own], [time]))
        if min(gains) > penalty:
            break
        cuts = [c for k, c in enumerate(cuts) if k != 1 + int(np.argmin(gains))]
    return cuts


def level_changes(counts: np.ndarray, first_weekday: int = 0) -> list[tuple[int, float, float]]:
    """(day, mean before, mean after) of every lasting change of level in a series of daily counts.

    Weekdays have weights of their own, found together with the levels. Counts often
    scatter more than chance alone would have it; the penalty grows with this noise.
    """
    n, weekday = len(counts), (np.arange(len(counts)) + first_weekday) % 7
    if n < 2 * LEAST_DAYS or not counts.any():
        return []
    weights, cuts = np.ones(n), list(range(0, n - LEAST_DAYS + 1, LEAST_DAYS))
    for _ in range(ROUNDS):
        edges = [*cuts, n]
        spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        level = np.concatenate([np.full(s.stop - s.start, counts[s].sum() / weights[s].sum()) for s in spans])
        share = np.bincount(weekday, counts, 7) / np.maximum(np.bincount(weekday, level, 7), 1e-300)
        weights = np.maximum(share, 1e-3)[weekday]
        usual = np.maximum(level * weights, 1e-300)
        scatter = np.where(level > 0, (counts - usual) ** 2 / usual, 0).sum() / max(1, (level > 0).sum() - len(spans) - 6)
        penalty = PENALTY * max(1.0, scatter) * np.log(n)
        cuts = steady_stretches(counts, weights, penalty)
    # a jump beside a trend has less to explain than a jump alone
    cuts = sudden_changes(counts, weights, cuts, penalty / 3)
    edges = [*cuts, n]
    means = [float(counts[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return list(zip(cuts[1:], means[:-1], means[1:], strict=True))


def volume_breaks(jobs: DataFrame) -> DataFrame:
    """Per board, each day from which on its daily volume keeps to another level.

    ``listings_before`` and ``listings_after`` are mean listings a day in the stretches on both
    sides; ``change_perc`` is NULL after a stretch without listings. Every series spans all days of the
    table, so a board that is added or dropped has a break too. Changes within
    LEAST_DAYS days of either end can't be told from passing ones, and gradual growth is no
    break. Listings without a date are left out; those without a board
    make up a board of their own.
    """
    dated = jobs.select(without_via_prefix("via").alias("platform"), posting_day().alias("day")).where("day is not null")
    counts = dated.groupBy("platform", "day").agg(F.count("*").alias("listings"))
    first, last = counts.agg(F.min("day")).scalar(), counts.agg(F.max("day")).scalar()

    def find(board: pd.DataFrame) -> pd.DataFrame:
        first, last = board["first"].iloc[0], board["last"].iloc[0]
        series = np.zeros((last - first).days + 1)
        series[[(day - first).days for day in board["day"]]] = board["listings"]
        found = [
            (board["platform"].iloc[0], first + pd.Timedelta(days=day), before, after, 100 * (after / before - 1) if before else None)
            for day, before, after in level_changes(series, first.weekday())
        ]
        return pd.DataFrame(found, columns=["platform", "break_day", "listings_before", "listings_after", "change_perc"])

    return counts.select("*", first.alias("first"), last.alias("last")).groupBy("platform").applyInPandas(find, OUTPUT)
