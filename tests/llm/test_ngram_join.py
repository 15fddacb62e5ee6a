"""The n-gram join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from ledgerline.llm import ngram_join as nj
from ledgerline.llm.ngram_join import ngram_join

SCHEMA = "doc_id long, text string, id string, tile string"


def expected(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    ids, label = sorted(sets), {i: i for i in sets}
    for i in ids:
        for j in ids:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def made_up_texts(seed):
    """Random words, with groups of edited copies, repeats and odd white space."""
    r = random.Random(seed)
    texts = [[f"w{r.randrange(400)}" for _ in range(r.choice([1, 2, 3, 8, 30, 90, 200]))] for _ in range(60)]
    for _ in range(160):
        copy = list(r.choice(texts))
        for _ in range(r.choice([0, 0, 1, 1, 2, 4, 9])):
            copy[r.randrange(len(copy))] = r.choice(["New", "é", "w1"])
        texts.append(copy)
    return [r.choice([" ", "\n", "\t "]).join(t).upper() if r.random() < 0.2 else " ".join(t) for t in texts]


@pytest.mark.parametrize("n,percent,tile", [(3, 90, None), (5, 80, None), (5, 80, 300), (1, 70, None)])
def test_equals_all_pairs(spark, monkeypatch, n, percent, tile):
    if tile:  # groups far larger than a tile
        monkeypatch.setattr(nj, "TILE_NGRAMS", tile)
    rows = list(enumerate(made_up_texts(n + percent))) + [(900, None), (901, ""), (902, " \n "), (903, " ")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = ngram_join(df, n, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, n, percent)


def test_nulls_repeats_and_empty_table(spark):
    text = "one two three four five six"
    df = spark.createDataFrame([(5, text, "", ""), (5, text, "", ""), (3, text, "", ""), (None, text, "", ""), (None, "alone", "", "")], SCHEMA)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in ngram_join(df).collect()) == [(-1, -1), (-1, 3), (3, 3), (5, 3), (5, 3)]
    assert ngram_join(df.limit(0)).count() == 0


def test_column_blocks_outnumber_differences():
    r = np.random.default_rng(2)
    for size in (1, 4, 9, 20, 300):
        base = np.unique(r.integers(0, 2**63, size, dtype=np.uint64))
        for _ in range(30):
            other = base.copy()
            for k in range(len(base)):
                swapped = np.unique(np.concatenate([np.delete(other, 0), r.integers(0, 2**63, 1, dtype=np.uint64)]))
                if 100 * len(np.intersect1d(base, swapped)) < 80 * len(np.union1d(base, swapped)):
                    break
                other = swapped
            a, b = (set(nj.block_keys(x, np.array([len(x)]), 80)[0].tolist()) for x in (base, other))
            assert a & b


def test_rows_with_a_common_passage_have_too_few_equal_blocks():
    r = np.random.default_rng(3)
    draw = lambda n: r.integers(0, 2**63, n, dtype=np.uint64)
    for size in (40, 300, 2000):
        passage, swapped = draw(size), size // 10
        for mine, other, linked in ((draw(size), draw(size), False), (draw(swapped), draw(swapped), True)):
            sets = [np.unique(np.concatenate([passage, rest])) for rest in (mine, other)]
            keys, _, many, needed = nj.block_keys(sets[0], np.array([len(sets[0])]), 80)
            found = np.isin(keys, nj.block_keys(sets[1], np.array([len(sets[1])]), 80)[0])
            equal = np.add.reduceat(found, np.cumsum(many) - many, dtype=np.int64)
            assert (equal >= needed).any() == linked
