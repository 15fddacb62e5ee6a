"""Groups of similar sets against comparing all pairs, and how much is compared."""

import numpy as np
import pytest

from ledgerline.llm import similar_sets
from ledgerline.llm.similar_sets import linked_groups


def made_up_sets(seed, n=120):
    """Random sets, many of them an earlier one with a few elements changed."""
    r, sets = np.random.default_rng(seed), []
    for i in range(n):
        s = set(r.integers(0, 1 << 63, r.choice([0, 1, 2, 6, 40])).tolist()) if i % 2 or not sets else set(sets[r.integers(0, len(sets))])
        for _ in range(r.integers(0, 4)):
            if s:
                s.pop()
            s.add(int(r.integers(0, 1 << 63)))
        sets.append(s)
    return sets


def run(sets, group, percent):
    counts = np.array([len(s) for s in sets], int)
    return linked_groups(np.array([x for s in sets for x in sorted(s)], np.uint64), counts, np.array(group, int), percent).tolist()


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_equals_all_pairs(percent):
    sets = made_up_sets(percent) + [{1 << 40}, set(), {1 << 40}, set()]
    group = sorted(i % 3 for i in range(len(sets)))
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] == group[j] and a | b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((want[i], want[j]))
                want = [x if w == y else w for w in want]
    assert run(sets, group, percent) == want
    assert run([], [], percent) == []


def test_common_passages_cost_no_comparisons(monkeypatch):
    """Sets that have 40 % in common, but no rare element, meet only the first of them."""
    compared, overlaps = [], similar_sets.overlaps
    monkeypatch.setattr(similar_sets, "overlaps", lambda e, s, c, x, y: compared.append(len(x)) or overlaps(e, s, c, x, y))
    r = np.random.default_rng(1)
    common = r.integers(0, 1 << 63, 40).tolist()
    sets = [{*common, *r.integers(0, 1 << 63, 60).tolist()} for _ in range(2000)]
    assert run(sets, [0] * 2000, 80) == list(range(2000)) and sum(compared) < 2000
