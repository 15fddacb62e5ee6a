"""The source mix: targets, takes and the schedule's evenness."""

from ledgerline.llm.mixing import mix_sources, mixed_documents, reshared_targets, schedule

SCHEMA = "doc_id long, text string, source string, block long, size string"


def corpus(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "big" if i % 3 else "a", 0, "") for i in range(900)]
    rows += [(1000 + i, "x\ty " * 20, "tiny", 0, "") for i in range(5)] + [(2000 + i, "z " * 30, None, 0, "") for i in range(40)]
    return spark.createDataFrame(rows + [(3000, None, "a", 0, ""), (3001, " ", None, 0, ""), (None, "q q", "é", 0, "")], SCHEMA)


def test_targets_are_reshared_until_none_is_above():
    assert reshared_targets([100, 100], [1, 3], 3) == [50, 150]
    assert reshared_targets([10, 1000, 90], [10, 1, 1], 3) == [30, 800, 270]
    assert reshared_targets([0, 0], [1, 2], 3) == [0, 0]


def test_takes_match_targets(spark):
    df = corpus(spark)
    for slots in (1 << 20, 3000):
        rows = mix_sources(df, slots=slots).collect()
        assert len(rows) == df.count()
        block = max(1, -(-sum(r["size"] for r in rows) // slots))
        for s in {r.source for r in rows}:
            mine = [r for r in rows if r.source == s]
            assert mine[0].source_size == sum(r["size"] for r in mine)
            assert abs(sum(r.taken for r in mine) - mine[0].target) <= 5 * block + 3
        assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
        assert sorted(map(str, rows)) == sorted(map(str, mix_sources(df.repartition(7), slots=slots).collect()))


def test_tiny_sources_beside_a_huge_one_meet_their_targets(spark):
    rows = [(i, "w " * 1000, "huge") for i in range(400)] + [(1000 + i, "x " * 10, f"tiny{i % 4}") for i in range(20)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=500).collect()
    for s in {r.source for r in found} - {"huge"}:
        mine = [r for r in found if r.source == s]
        assert sum(r.taken for r in mine) == mine[0].target == 150 and {r.copies for r in mine} == {3}


def test_every_stretch_of_the_schedule_is_mixed(spark):
    rows = schedule(spark, [10.0, 20.0, 70.0], 2000).orderBy("slot").collect()
    for at in range(0, 2000, 100):
        part = [r.source_no for r in rows[at : at + 100]]
        assert abs(part.count(0) - 10) <= 3 and abs(part.count(2) - 70) <= 4
    turns = [r.turn for r in rows if r.source_no == 2]
    assert turns == list(range(len(turns)))


def test_mixed_documents_repeat_and_leave_out(spark):
    df = corpus(spark)
    copies = {(r.doc_id): r.copies for r in mix_sources(df).collect()}
    got = mixed_documents(df)
    assert got.columns == df.columns
    counts = {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in copies.items() if v}
    assert mixed_documents(df.limit(0)).count() == 0 and mix_sources(df.where("text IS NULL")).collect()[0].taken == 0
