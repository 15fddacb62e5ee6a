"""SimHash groups against comparing every pair of documents."""

import re

import numpy as np
import pytest
import xxhash

from ledgerline.llm.simhash_tiles import simhash_groups

SCHEMA = "doc_id long, text string, print string, component string"


def fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(rows, radius=4):
    prints, label = [fingerprint(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius or rows[i][0] is not None and rows[i][0] == rows[j][0]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    return sorted(((i, f"{p:016x}", least.get(x)) for (i, _), p, x in zip(rows, prints, label)), key=str)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in simhash_groups(docs, **options).select("doc_id", "fingerprint", "component_id").collect()), key=str)


def texts(n, length, seed=1):
    """Invented documents, most of them with a few changed words of an earlier one."""
    r = np.random.default_rng(seed)
    out = []
    for i in range(n):
        if i % 3 and out:
            words = out[r.integers(0, len(out))].split(" ")
            words[r.integers(0, len(words))] = f"w{r.integers(0, 500)}"
        else:
            words = [f"w{k}" for k in r.integers(0, 500, length)]
        out.append(" ".join(words))
    return list(enumerate(out))


@pytest.mark.parametrize("part", [32_768, 40])
def test_groups_match_all_pairs(spark, part):
    rows = texts(150, 120) + [(1000 + i, t) for i, t in texts(150, 5, seed=2)]  # short texts have few shingles and many bits apart
    assert len({c for _, _, c in grouped(rows)}) < len(rows)
    assert found(spark, rows, part=part) == grouped(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"n{i % 7919}" for i in range(300_000))
    rows = [(7, None), (3, ""), (9, " \t\r\n"), (4, "One"), (5, "oNE\x0b"), (6, "É one"), (8, "é one"), (2, "a b c d e"), (2, "a b c d e"), (11, "x y z"), (11, "p q r"), (11, "s t u v"), (12, "p q r")]
    rows += [(None, "a b c d e"), (None, "alone with a null id")]
    assert found(spark, rows) == grouped(rows)
    assert found(spark, []) == []
    assert found(spark, [(1, long_text), (2, long_text + " end")])[1][2] == 1
