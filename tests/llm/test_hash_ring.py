"""Shards of the hash ring: even, gapless and stable."""

import pytest

from ledgerline.llm.hash_ring import ring_shards

SHARDS = 12


def place(spark, ids, shards=SHARDS):
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    return ring_shards(df, shards, ["doc_id", "text"]).collect()


def test_even_gapless_and_repeatable(spark):
    rows = place(spark, range(5003))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 5003 and set(slots) == set(range(SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.doc_id, r.shard, r.slot) for r in place(spark, range(5002, -1, -1))} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_one_more_shard_moves_a_small_part(spark):
    before, after = ({r.doc_id: r.shard for r in place(spark, range(20_000), n)} for n in (SHARDS, SHARDS + 1))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert moved < 0.35  # dealing by remainder would move 12 of 13


@pytest.mark.parametrize("ids", [[], [1], [None] * 30, [4] * 100 + [None, 5]])
def test_few_repeated_and_null_keys(spark, ids):
    rows = place(spark, ids)
    counts = [sum(r.shard == s for r in rows) for s in range(SHARDS)]
    assert len(rows) == len(ids) and max(counts) - min(counts) <= 1
