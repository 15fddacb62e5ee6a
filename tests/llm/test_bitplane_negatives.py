"""Hard negatives against scoring every pair of vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bitplane_negatives as bn
from ledgerline.llm.bitplane_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, rank string"


def expected(rows, dims):
    good = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
        if i is not None and label is not None and v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, a, label in {g[0]: g for g in good if g[0] % 10 == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, lab) for i, v, lab in good)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            hard = [(s, i) for s, i, lab in scored if lab != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())


def sample(n, dims, seed=5):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(4, dims))
    label = r.integers(0, 4, n)
    return [(i, (0.4 * centres[c] + 0.3 * r.normal(size=dims) + 0.2).astype(np.float32).tolist(), int(c)) for i, c in enumerate(label)]


@pytest.mark.parametrize("dims", [3, 8, 20])
def test_table_scores_are_inner_products(dims):
    r = np.random.default_rng(dims)
    rows, anchors = r.integers(-200, 200, (50, dims)), r.integers(-200, 200, (9, dims))
    assert (scores(subset_sums(anchors), bit_planes(rows, 9)) == rows @ anchors.T).all()


def test_exact_over_many_blocks(spark, monkeypatch):
    rows = sample(300, 12)
    want = expected(rows, 12)
    assert len(want) > 500 and found(spark, rows) == want
    monkeypatch.setattr(bn, "BLOCK", 40)
    monkeypatch.setattr(bn, "ANCHORS", 7)
    assert found(spark, rows) == want


def test_odd_rows(spark):
    nan, rows = float("nan"), sample(60, 4)
    odd = [(None, [1.0] * 4, 1), (110, None, 1), (120, [1.0, None, 0.0, 0.0], 1), (130, [nan] * 4, 1), (140, [float("inf")] * 4, 1), (150, [1.0] * 4, None), (160, [1.0], 1), (170, [], 1), (180, [0.0] * 4, 2)]
    same = [(i, rows[3][1], i % 3) for i in range(200, 230)]  # one vector many times: ties
    assert found(spark, rows + odd + same) == expected(rows + odd + same, 4)
    assert found(spark, []) == [] == found(spark, odd[:6]) == found(spark, rows[1:9])
    assert found(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1)]) == []  # no other label
    with pytest.raises(ValueError, match="64 bits"):
        found(spark, [(0, [1e12, 0.0], 1), (1, [1.0, 0.5], 1)])
