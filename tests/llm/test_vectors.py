import random

import numpy as np
from pyspark.sql import functions as F

from readership.llm import topk


def _by_hand(rows, scale, step, k):
    usable = {}
    for vec_id, vector in rows:
        if vector is not None and all(x is not None and abs(x) < float("inf") for x in vector):
            usable[vec_id] = [int(scale * x // 1) for x in vector]
    result = set()
    for query in (i for i in usable if i % step == 0):
        scores = sorted(
            (-sum(a * b for a, b in zip(usable[query], vector)), i) for i, vector in usable.items() if i != query
        )
        result |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return result


def _search(spark, rows, k=5, step=5):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    vectors = df.select("vec_id", topk.whole_numbers(F.col("embedding"), 256).alias("vector"), "score")
    return {tuple(row) for row in topk.top_products(vectors.where(F.col("vec_id") % step == 0), vectors, k).collect()}


def test_scores_match_every_product(spark, monkeypatch):
    monkeypatch.setattr(topk, "CELL", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    monkeypatch.setattr(topk, "BUCKET", 16)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(600):
        centre, size = rng.choice(centres), rng.choice([0.1, 1, 1, 3])
        rows.append((i, [round(size * (x + rng.gauss(0, 0.2)), 2) for x in centre], "x"))
    rows += [(i + 600, rows[0][1], None) for i in range(30)]
    rows += [(700, None, ""), (705, [0.5, None], ""), (710, [float("nan")] * 8, ""), (715, [float("inf")] * 8, "")]
    rows += [(720, [], ""), (725, [2.0], ""), (730, [0.0] * 8, "")]
    exact = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in _as_floats(spark, rows)]
    assert _search(spark, rows) == _by_hand(exact, 256, 5, 5)


def _as_floats(spark, rows):
    """The vectors after their way through four-byte floats."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    return [(row[0], row[1]) for row in df.collect()]


def test_few_or_no_candidates(spark):
    assert _search(spark, []) == set()
    assert _search(spark, [(0, [1.0], "")]) == set()
    assert _search(spark, [(0, [1.0], ""), (1, [-2.0], "")]) == {(0, 1, 1, -131072)}


def test_pruning_by_coordinates_skips_no_result():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12)) * 300
    vectors = np.floor(centres[rng.integers(0, 5, 3000)] + rng.normal(size=(3000, 12)) * 20)
    ids = rng.permutation(3000)
    query, vec_id, score = topk.search(vectors[:50], ids[:50], vectors, ids, 7)
    for row in range(50):
        products = vectors @ vectors[row]
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != ids[row]][:7]
        mine = query == row
        assert sorted(zip(-score[mine], vec_id[mine])) == [(-products[i], ids[i]) for i in order]


def test_clustered_vectors_need_few_full_products(monkeypatch):
    monkeypatch.setattr(topk, "GROUP", 32)
    monkeypatch.setattr(topk, "BUCKET", 128)
    counted = []
    products = topk._products
    monkeypatch.setattr(topk, "_products", lambda a, b: counted.append(len(a) * len(b)) or products(a, b))
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 32)) * 300
    vectors = centres[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 32)) * 20
    vectors = np.floor(vectors * rng.choice([0.3, 1, 2], size=(4000, 1)))
    ids = np.arange(4000)
    query, vec_id, score = topk.search(vectors[:200], ids[:200], vectors, ids, 5)
    assert sum(counted) < 0.25 * 200 * 4000
    every = vectors[:200] @ vectors.T
    every[ids[:200], ids[:200]] = -np.inf
    best = -np.sort(-every, axis=1)[:, :5]
    assert all(sorted(-score[query == row]) == sorted(-best[row]) for row in range(200))


def test_repeated_rows_count_once(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)], "") for i in range(60)]
    again = [(i, v, "again") for i, v, _ in rows if i % 3 == 0]
    smaller = [(i, [v[0] - 1, 99.0, 99.0, 99.0], "") for i, v, _ in rows if i % 5 == 0]
    assert _search(spark, rows + again + smaller + again) == _by_hand([row[:2] for row in rows], 256, 5, 5)
