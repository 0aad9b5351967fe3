import random
import re
from collections import Counter, defaultdict

from hirelens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def ranked(scored):
    return {(item, value, k + 1) for k, (item, value) in enumerate(sorted(scored, key=lambda s: (-s[1], s[0].encode())))}


def brute(rows, least, top):
    texts = defaultdict(list)
    for lang, source, text in rows:
        texts[lang or "", source or ""].append([t.translate(CAPITALS) for t in TERM.findall(text or "")])
    out = set()
    for lang in {g[0] for g in texts}:
        own = {s: Counter(t for d in docs for t in d) for (g, s), docs in texts.items() if g == lang}
        seen = Counter(t for (g, _), docs in texts.items() if g == lang for d in docs for t in set(d))
        kept = {t for t, n in seen.items() if n >= least}
        own[None] = sum(own.values(), Counter())
        totals = {s: sum(c[t] for t in kept) for s, c in own.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (totals[s] + len(kept)) for t in kept} for s, c in own.items()}
        f = lambda a, b: (a - b) ** 2 // b
        for s in own.keys() - {None}:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in own.keys() - {s, None}]
            out |= {(lang, s, "pair", *r) for r in ranked(pairs)}
            terms = [(t, f(p[s][t], p[None][t])) for t in kept if own[s][t] and p[s][t] > p[None][t]]
            out |= {(lang, s, "term", *r) for r in ranked(terms) if r[2] <= top}
    return out


def test_matches_direct_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 64)
    rng = random.Random(2)
    words = ["the", "The", "of", "Été", "été", "ÉTÉ", "漢字", "\U0001f600", "zz", "\uffff", *(f"w{chr(97 + k)}" for k in range(26))]
    words += [f"rare{chr(97 + k)}{chr(97 + n)}" for k in range(26) for n in range(9)]
    signs = [" ", ", ", "1", "\x7f", "_", "\n", "'"]
    text = lambda n: "".join(rng.choice(words[: rng.randrange(1, len(words))]) + rng.choice(signs) for _ in range(n))
    rows = [(rng.choice(["en", "de"]), rng.choice(["a", "a", "a", "b", "é", None]), text(rng.randrange(60))) for _ in range(400)]
    rows += [(None, None, None), (None, "x", "once"), ("fr", "only", "one two"), ("en", "empty", ""), ("en", "empty", None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, value int, term string")
    for least, top in ((3, 200), (1, 7), (1000, 5)):
        got = [tuple(r) for r in divergence.compare_sources(docs, least, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute(rows, least, top)
    assert divergence.compare_sources(docs.limit(0)).count() == 0
