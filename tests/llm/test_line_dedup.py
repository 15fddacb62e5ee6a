"""Line deduplication against a comparison of all pairs of lines."""

import random
import re

import pytest

from ledgerline.llm import line_dedup
from ledgerline.llm.line_dedup import SHINGLE, drop_similar_lines

SCHEMA = "doc_id long, text string, line string, at int, n_removed string"


def shingles(line):
    return {line[m.start() : m.start() + SHINGLE] for m in re.finditer(r"\S", line)}


def expected(docs):
    """Union of all pairs of lines with a similarity of at least 0.8; each group's first line stays."""
    lines = [(i, k, x.strip().lower()) for i, t in sorted(docs, key=lambda d: d[0]) for k, x in enumerate((t or "").split("\n")) if x.strip()]
    group, sets = list(range(len(lines))), [shingles(x) for *_, x in lines]
    for a in range(len(lines)):
        for b in range(a):
            if lines[a][2] == lines[b][2] or 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    gone = {(i, k) for n, (i, k, _) in enumerate(lines) if group[n] != n}
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) if t is not None else None for i, t in docs}


@pytest.mark.parametrize("part", [None, 5])
def test_equals_all_pairs(spark, monkeypatch, part):
    """Made-up lines: nearly equal ones differ in one or two of sixty words, so that they all but certainly share a band."""
    if part:  # bands with far more lines than a task holds
        monkeypatch.setattr(line_dedup, "PART", part)
    r = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("river", "stone", "cloud", "light", "green") for b in range(60)]
    fresh = lambda: [r.choice(vocabulary) for _ in range(60)]
    known, docs = [fresh() for _ in range(12)], []
    for i in range(90):
        lines = []
        for _ in range(r.randrange(1, 6)):
            words = list(r.choice(known)) if r.random() < 0.5 else fresh()
            if r.random() < 0.6:
                words[r.randrange(60)] = "CHANGED"
            lines.append(r.choice(["", " ", "\t"]) + " ".join(words))
        docs.append((i, "\n".join(lines + [""] * (i % 3))))
    docs += [(200, None), (201, ""), (202, "Yes."), (203, "yes. \nNo."), (204, "中文字符没有空格也可以比较这一行文字")]
    df = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], SCHEMA)
    out = drop_similar_lines(df)
    assert sorted(out.columns) == sorted(df.columns)
    got = {r.doc_id: r for r in out.collect()}
    want = expected(docs)
    assert {i: r.text for i, r in got.items()} == want
    assert got[202].text == "Yes." and got[203].text == "No." and got[203].n_removed == 1


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a line"), (4, "a line\nmore"), (4, "a line\nmore"), (3, "more")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_similar_lines(df).collect()) == [(0, "a line"), (3, "more"), (4, ""), (4, "")]
    assert drop_similar_lines(df.limit(0)).count() == 0


def test_long_words_and_tabs_are_compared_whole(spark):
    """Made-up links, table rows and identifiers that begin alike but differ, and one that nearly repeats another."""
    lines = [
        "https://www.example.org/a", "https://www.wikipedia.org/wiki/x", "2024-01-15\t17\tapples and pears", "2024-01-15\t94\tcopper wire, thick",
        "identifier_of_the_first_warehouse", "identifier_of_another_customer", "see also: 中文字符没有空格也可以比较", "see also: 中文字符另外一行完全不同的内容",
    ]
    path = "https://files.example.net/" + "/".join(f"part{i * 7919}" for i in range(30))
    df = spark.createDataFrame(list(enumerate([*lines, path, path + "?"])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_similar_lines(df).collect()}
    assert [got[i] for i in range(len(lines) + 2)] == [*lines, path, ""]
