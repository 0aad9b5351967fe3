import math
import random

from hirelens.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, x string, id int"


def brute(rows, k):
    good = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % 3 == 0):
        scored = [(-sum(map(int.__mul__, good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])}
    return out


def test_neighbours_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-64, 64) / 128 for _ in range(19)], "a", 1) for i in range(400)]
    rows += [(i, rows[7][1], "a", 1) for i in range(400, 460)]  # ties
    rows += [(460, None, "a", 1), (461, [], "a", 1), (462, [None] * 19, "a", 1), (463, [float("nan")] * 19, "a", 1)]
    rows += [(465, [float("inf")] * 19, "a", 1), (468, [0.5, 0.25], "a", 1), (469, [0.25, 0.5], None, None), (471, [1.0], "a", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = nearest(vectors, vectors.where("vec_id % 3 = 0"), 5)
    assert {tuple(r) for r in got.collect()} == brute(rows, 5)
    assert nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_large_components_keep_their_order(spark):
    rng = random.Random(5)
    sizes = (1.0, 600_000.0, 900_000.0, 3e6)
    rows = [(i, [rng.choice((-1, 1)) * rng.choice(sizes) + rng.randrange(8) for _ in range(6)], "a", 1) for i in range(200)]
    vectors = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    assert {tuple(r) for r in nearest(vectors, vectors.where("vec_id % 3 = 0"), 5).collect()} == brute(rows, 5)
    huge = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e20, 0.0]), (2, [1e30, 0.0]), (3, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    got = nearest(huge, huge.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 2**63 - 1), (1, 2**63 - 1), (3, 1 - 2**63)]
