"""Ranked search against scoring every document for every item in plain Python."""

import math
import re
from collections import Counter

import numpy as np

from ledgerline.llm import shared_terms_search as sts
from ledgerline.llm.shared_terms_search import add_up, ranked_documents, shared_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, id string, score string, terms string"
ITEMS = "item_id long, text string, rank string, doc_id string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=20):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c, _ in held) + 1)))
    out = []
    for item, text in items:
        weights = {t: weight(t) for t in set(terms(text))}
        scores = []
        for i, c, n in held:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(weights[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items, **options):
    found = ranked_documents(spark.createDataFrame([(i, t, "", "", "") for i, t in docs], DOCS), spark.createDataFrame([(i, t, "", "") for i, t in items], ITEMS), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in found.collect())


def sample(n, length, seed, words=400):
    r = np.random.default_rng(seed)
    return [(i, " ".join(f"w{int(k)}" for k in r.zipf(1.3, r.integers(1, length)) % words)) for i in range(n)]


def test_shared_sums_equal_separate_ones():
    r = np.random.default_rng(4)
    queries = [{int(t): int(r.integers(1, 3)) for t in r.zipf(1.4, 30) % 60} for _ in range(50)]
    plan, impacts = shared_sums(queries), r.integers(0, 1000, (60, 7))
    want = np.array([sum(impacts[t] * n for t, n in q.items()) for q in queries])
    assert (add_up(plan, impacts) == want).all()
    separate = sum(len(q) - 1 for q in queries)
    assert sum(len(a) for a, _ in plan.levels) + sum(len(n) - 1 for n in plan.rest) < 0.8 * separate


def test_ranking_matches_plain_scores(spark, monkeypatch):
    docs, items = sample(400, 80, 1), sample(40, 30, 2)
    want = expected(docs, items)
    assert ranked(spark, docs, items) == want
    monkeypatch.setattr(sts, "CELLS", 2000)  # few documents at a time
    monkeypatch.setattr(sts, "QUERIES", 15)  # several turns
    assert ranked(spark, docs, items) == want


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?! --"), (4, "Été ÉTÉ été x1"), (5, "a_b a-b A"), (6, "a"), (7, "a"), (8, "a"), (8, "a"), (None, "a été"), (9, "word " * 200_000 + "a"), (10, "tab\tnull\x00byte joined \u0085x")]
    items = [(1, "a A b été"), (2, None), (3, "..."), (4, "nowhere"), (None, "a"), (5, "a"), (5, "a"), (6, "byte joined \u0085x")]
    want = expected(docs, items[:1] + items[5:6] + items[7:])
    assert ranked(spark, docs, items) == want and len(want) > 8
    assert ranked(spark, [], items) == [] == ranked(spark, docs, []) == ranked(spark, docs[:3], items)
    assert len(ranked(spark, docs, items[:1], k=2)) == 2
