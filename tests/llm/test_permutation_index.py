"""The permutation index against exact search."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import permutation_index as pi
from ledgerline.llm.permutation_index import permutation_search

SCHEMA = "vec_id long, embedding array<float>, id string, vector long"


def exact(rows, k):
    good = [(i, np.array(v, float)) for i, v, *_ in rows if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    ids, m = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    out = {}
    for q, v in zip(ids, m):
        if q % 20 == 0:
            score = (m * v).sum(1)
            top = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
            out[int(q)] = [(int(ids[j]), float(score[j])) for j in top]
    return out


def search(spark, rows, **options):
    got = {}
    for r in permutation_search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def vectors(n, seed=3):
    r = np.random.default_rng(seed)
    v = (r.normal(size=(n, 16)) + 1.5 * r.normal(size=(8, 16))[r.integers(0, 8, n)]).astype(np.float32)
    return [(i, x.tolist(), "", 0) for i, x in enumerate(v)]


def test_exact_on_small_and_odd_tables(spark):
    nan = float("nan")
    rows = vectors(150) + [(200, None, "", 0), (201, [0.0] * 16, "", 0), (202, [1.0, None] * 8, "", 0), (203, [nan] * 16, "", 0), (220, [float("inf")] * 16, "", 0), (None, [1.0] * 16, "", 0), (240, [1.0, 2.0], "", 0), (204, [], "", 0)]
    rows += [(i, rows[7][1], "", 0) for i in range(300, 340)]  # one vector many times: ties
    assert search(spark, rows) == exact(rows, 20)
    assert len(search(spark, rows[:5])[0]) == 4
    assert search(spark, rows[150:153]) == {} and permutation_search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_recall_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pi, "BLOCK", 900)
    monkeypatch.setattr(pi, "LEAST", 50)
    rows = vectors(6000)
    want, got = exact(rows, 20), search(spark, rows)
    assert set(got) == set(want)
    assert np.mean([len(set(dict(got[q])) & set(dict(want[q]))) / 20 for q in want]) >= 0.9
