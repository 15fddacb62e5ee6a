"""Behaviour of the jobs: reruns, partial rewrites, exactly-once landing, stream restarts."""

import hashlib
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions

from ledgerline import catalog
from ledgerline import catalog_sql as q
from ledgerline.operators import quality
from ledgerline.plans import incremental, layers
from ledgerline.sources import sinks, tables
from tests.frames import duck_rows, spark_rows


def _digests(folder: str) -> dict[str, str]:
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, folder)] = hashlib.md5(fh.read()).hexdigest()
    return out


def _month_of(rel: str) -> str:
    return "/".join(rel.split("/")[:2])


def test_bronze_and_gold_reruns_replace(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        r = layers.build_bronze(lines, f"{out}/bronze")
        assert r["records_read"] == r["records_written"] == lines.count()
    bronze = layers.read_bronze(spark, f"{out}/bronze")
    assert bronze.count() == lines.count()
    first = layers.build_gold(bronze, f"{out}/gold")
    second = layers.build_gold(bronze, f"{out}/gold")
    assert first["records_cleaned"] == second["records_cleaned"]
    other = layers.build_gold(bronze, f"{out}/gold_b", rows_per_file=50)
    cmp = quality.compare_datasets(layers.read_gold(spark, f"{out}/gold"), layers.read_gold(spark, f"{out}/gold_b")).first()
    assert cmp.identical and cmp.rows_a == first["records_cleaned"]
    # a small file bound gives several files per month, never a file with two months
    files = _digests(f"{out}/gold_b")
    assert len(files) > len({_month_of(f) for f in files})


def _revision_subset(src: str, folder: str, year: int) -> str:
    t = pq.read_table(f"{src}/invoice_line_revisions.parquet")
    years = pc.year(t["date"])
    keep = pc.fill_null(pc.equal(years, year), False)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "invoice_line_revisions.parquet")
    pq.write_table(t.filter(keep), path)
    return path


def test_refresh_months_keeps_other_partitions_byte_for_byte(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bronze = catalog.ensure_bronze(spark, sf001)
    layers.build_gold(bronze, f"{out}/gold")
    before = _digests(f"{out}/gold")
    # changes of lines sold in one year only, so most months are untouched
    subset_dir = f"{out}/changes"
    path = _revision_subset(sf001, subset_dir, 2016)
    lines = tables.invoice_lines(spark, sf001)
    revs = tables.read_revisions(spark, path)
    state = incremental.refresh_gold_months(spark, f"{out}/gold", lines, revs, f"{out}/work")
    touched = {f"year={m['year']}/month={m['month']}" for m in state["rewritten_months"]}
    assert touched and all(t.startswith("year=") for t in touched)
    after = _digests(f"{out}/gold")
    for rel, digest in before.items():
        if _month_of(rel) not in touched:
            assert after.get(rel) == digest, rel
    views = {"invoice_lines": f"{sf001}/invoice_lines.parquet", "invoice_line_revisions": path, "category_codes": f"{sf001}/category_codes.parquet"}
    cols, expected = duck_rows(q.MERGE_REVISIONS_INTO_GOLD_SQL, views)
    assert spark_rows(layers.read_gold(spark, f"{out}/gold")) == expected
    # the merge over the same changes and a fresh gold gives the same table, twice over
    layers.build_gold(bronze, f"{out}/gold_m")
    for _ in range(2):
        incremental.merge_revisions_into_gold(spark, f"{out}/gold_m", revs, f"{out}/work_m")
        assert spark_rows(layers.read_gold(spark, f"{out}/gold_m")) == expected


def _delivery_folder(src: str, splits: list[tuple[int, int]]) -> str:
    """A source folder whose change table arrives as several delivery files (by delivery year)."""
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    os.symlink(f"{src}/invoice_lines.parquet", f"{folder}/invoice_lines.parquet")
    os.symlink(f"{src}/category_codes.parquet", f"{folder}/category_codes.parquet")
    t = pq.read_table(f"{src}/invoice_line_revisions.parquet")
    years = pc.year(t["delivered_at"])
    for lo, hi in splits:
        part = t.filter(pc.and_(pc.greater_equal(years, lo), pc.less_equal(years, hi)))
        pq.write_table(part, f"{folder}/invoice_line_revisions_{lo}_{hi}.parquet")
    return folder


def _add_delivery(folder: str, src: str, lo: int, hi: int, name: str | None = None) -> None:
    t = pq.read_table(f"{src}/invoice_line_revisions.parquet")
    years = pc.year(t["delivered_at"])
    part = t.filter(pc.and_(pc.greater_equal(years, lo), pc.less_equal(years, hi)))
    pq.write_table(part, f"{folder}/invoice_line_revisions_{name or f'{lo}_{hi}'}.parquet")


STREAMS = {
    "stream_dedupe_revisions": q.STREAM_DEDUPE_REVISIONS_SQL,
    "stream_monthly_totals": q.STREAM_MONTHLY_TOTALS_SQL,
    "stream_delivery_daily_counts": q.STREAM_DELIVERY_DAILY_COUNTS_SQL,
    "stream_gold_lines": q.STREAM_GOLD_LINES_SQL,
    "land_revisions": q.LAND_REVISIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_resume_across_deliveries(spark, sf001, name):
    folder = _delivery_folder(sf001, [(2010, 2017), (2018, 2020)])
    fn = getattr(catalog, name)
    fn(spark, folder).count()
    _add_delivery(folder, sf001, 2021, 2030)
    # the same deliveries sent again under another file name add nothing
    _add_delivery(folder, sf001, 2018, 2020, name="resent")
    got = fn(spark, folder)
    views = {
        "invoice_lines": f"{sf001}/invoice_lines.parquet",
        "invoice_line_revisions": f"{folder}/invoice_line_revisions_*.parquet",
        "category_codes": f"{sf001}/category_codes.parquet",
    }
    cols, expected = duck_rows(STREAMS[name], views)
    assert got.columns == cols
    assert spark_rows(got) == expected


def test_delivery_days_start_at_midnight_in_any_zone(spark, sf001):
    folder = _delivery_folder(sf001, [(2010, 2030)])
    views = {"invoice_line_revisions": f"{folder}/invoice_line_revisions_*.parquet"}
    _, expected = duck_rows(q.STREAM_DELIVERY_DAILY_COUNTS_SQL, views)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert spark_rows(catalog.stream_delivery_daily_counts(spark, folder)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_window_totals_drop_only_late_changes(spark, sf001):
    single = _delivery_folder(sf001, [(2010, 2030)])
    full = catalog.stream_late_window_totals(spark, single).toPandas()
    views = {"invoice_line_revisions": f"{single}/invoice_line_revisions_*.parquet"}
    _, ups = duck_rows(
        "WITH " + q.VALID_UPSERTS_CTE + " SELECT COUNT(*) FROM ups WHERE date IS NOT NULL", views
    )
    # one micro-batch: nothing is late, every valid upsert with a date is counted
    assert full.changes.sum() == ups[0][0]
    split = _delivery_folder(sf001, [(y, y) for y in range(2014, 2027)])
    staged = catalog.stream_late_window_totals(spark, split).toPandas()
    assert staged.changes.sum() <= full.changes.sum()
    merged = staged.merge(full, on="window_start", suffixes=("_s", "_f"))
    assert (merged.changes_s <= merged.changes_f).all()
    # every change missing from the staged totals was dropped as late, and reported
    import json

    sink = catalog._stream_paths(spark, split, "late_window_totals")[0]
    report = json.loads(open(sink.replace("file:", "") + "_report/report.json").read())
    assert report["rows_dropped_by_watermark"] >= full.changes.sum() - staged.changes.sum()
    assert staged.changes.sum() < full.changes.sum()


@pytest.mark.parametrize("name", sorted(STREAMS) + ["stream_late_window_totals"])
def test_streams_before_any_delivery(spark, sf001, name):
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    os.symlink(f"{sf001}/invoice_lines.parquet", f"{folder}/invoice_lines.parquet")
    got = getattr(catalog, name)(spark, folder)
    assert got.count() == 0
    # the first delivery is then picked up from the same checkpoint
    _add_delivery(folder, sf001, 2010, 2030)
    assert getattr(catalog, name)(spark, folder).count() > 0


def test_deleting_a_whole_month_empties_it(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bronze = catalog.ensure_bronze(spark, sf001)
    lines = tables.invoice_lines(spark, sf001)
    # change records built for the test: delete every line sold in March 2016
    from pyspark.sql import functions as F

    march = lines.where((F.year("date") == 2016) & (F.month("date") == 3))
    deletes = march.select(
        F.monotonically_increasing_id().alias("revision_id"),
        F.lit("2016-06-01 00:00:00").cast("timestamp_ntz").alias("delivered_at"),
        F.lit("delete").alias("change_kind"),
        *lines.columns,
    )
    changes = f"{out}/changes/invoice_line_revisions.parquet"
    deletes.write.parquet(changes)
    revs = tables.read_revisions(spark, changes)
    views = {"invoice_lines": f"{sf001}/invoice_lines.parquet", "invoice_line_revisions": changes, "category_codes": f"{sf001}/category_codes.parquet"}
    _, expected = duck_rows(q.MERGE_REVISIONS_INTO_GOLD_SQL, views)
    for job in ("merge", "refresh"):
        layers.build_gold(bronze, f"{out}/gold_{job}")
        if job == "merge":
            state = incremental.merge_revisions_into_gold(spark, f"{out}/gold_{job}", revs, f"{out}/work_{job}")
        else:
            state = incremental.refresh_gold_months(spark, f"{out}/gold_{job}", lines, revs, f"{out}/work_{job}")
        assert state["emptied_months"] == [{"year": 2016, "month": 3}]
        gold = layers.read_gold(spark, f"{out}/gold_{job}")
        assert gold.where("year = 2016 AND month = 3").count() == 0
        assert spark_rows(gold) == expected


def test_reports_side_by_side_build_gold_once(spark, sf001):
    from concurrent.futures import ThreadPoolExecutor

    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    for t in ("invoice_lines", "invoice_line_revisions", "category_codes"):
        os.symlink(f"{sf001}/{t}.parquet", f"{folder}/{t}.parquet")
    names = ["gold_top_categories", "gold_summary", "weekday_totals", "top_items"]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda n: getattr(catalog, n)(spark, folder).collect(), names))
    assert all(results)
    serial = catalog.gold_summary(spark, folder).collect()
    assert results[1] == serial


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_one_delivery_per_batch(spark, sf001, name):
    folder = _delivery_folder(sf001, [(y, y) for y in range(2014, 2027)])
    got = getattr(catalog, name)(spark, folder, files_per_batch=1)
    views = {
        "invoice_lines": f"{sf001}/invoice_lines.parquet",
        "invoice_line_revisions": f"{folder}/invoice_line_revisions_*.parquet",
        "category_codes": f"{sf001}/category_codes.parquet",
    }
    cols, expected = duck_rows(STREAMS[name], views)
    assert got.columns == cols
    assert spark_rows(got) == expected


def _three_lines(spark, sf001, out):
    """Gold of a January, a February and an undated line, and a made-up change that deletes the January one."""
    from pyspark.sql import functions as F

    valid = tables.invoice_lines(spark, sf001).where("sale_dollars > 0 AND bottles_sold > 0 AND volume_sold_liters > 0")
    valid.orderBy("invoice_line_id").dropDuplicates(["invoice_line_id"]).limit(3).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    ids = sorted(r[0] for r in lines.select("invoice_line_id").collect())
    day = F.when(F.col("invoice_line_id") == ids[0], "2020-01-05").when(F.col("invoice_line_id") == ids[1], "2020-02-05")
    lines = lines.withColumn("date", day.cast("date"))
    layers.build_gold(layers.bronze_rows(lines), f"{out}/gold")
    lines.where(F.col("invoice_line_id") == ids[0]).select(
        F.lit(1).cast("long").alias("revision_id"), F.lit("2020-03-01 00:00:00").cast("timestamp_ntz").alias("delivered_at"), F.lit("delete\t").alias("change_kind"), *lines.columns
    ).write.parquet(f"{out}/changes")
    return lines, tables.read_revisions(spark, f"{out}/changes"), ids


@pytest.mark.parametrize("job", ["merge", "refresh"])
def test_emptied_month_leaves_other_rows_and_files(spark, sf001, job):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, revs, ids = _three_lines(spark, sf001, out)
    before = {k: v for k, v in _digests(f"{out}/gold").items() if "month=1" not in k}
    if job == "merge":
        incremental.merge_revisions_into_gold(spark, f"{out}/gold", revs, f"{out}/work")
    else:
        incremental.refresh_gold_months(spark, f"{out}/gold", lines, revs, f"{out}/work")
    assert sorted(r[0] for r in layers.read_gold(spark, f"{out}/gold").select("invoice_line_id").collect()) == ids[1:]
    after = _digests(f"{out}/gold")
    assert before and all(after[k] == v for k, v in before.items())


def test_interrupted_merge_is_finished_by_the_next(spark, sf001, monkeypatch):
    """The first run stops after a month's folder is gone and before the new one is in place."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, revs, ids = _three_lines(spark, sf001, out)
    changed = revs.withColumn("change_kind", functions.lit("upsert"))

    def stop(*args, **kwargs):
        os.rename(f"{out}/gold/year=2020/month=1", f"{out}/lost")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(layers, "write_gold_files", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_revisions_into_gold(spark, f"{out}/gold", changed, f"{out}/work")
    assert layers.read_gold(spark, f"{out}/gold").count() == 2
    incremental.merge_revisions_into_gold(spark, f"{out}/gold", changed, f"{out}/work")
    assert sorted(r[0] for r in layers.read_gold(spark, f"{out}/gold").select("invoice_line_id").collect()) == ids


def test_landing_after_a_first_write_that_stopped(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{out}/log/_temporary/0")
    revs = tables.revisions(spark, sf001)
    assert incremental.land_batch(revs, f"{out}/log") == revs.select("revision_id").distinct().count()


def test_failed_export_check_raises(spark, sf001):
    from ledgerline.plans import checks

    folder = _delivery_folder(sf001, [(2014, 2026)])
    catalog.build_bronze(spark, folder).limit(5).write.parquet(f"{folder}/short")
    os.rename(catalog.workspace(spark, folder).bronze, f"{folder}/whole")
    os.rename(f"{folder}/short", catalog.workspace(spark, folder).bronze)
    with pytest.raises(checks.ExportValidationError):
        catalog.validate_export(spark, folder)


def test_late_window_state_has_few_partitions(spark, sf001):
    folder = _delivery_folder(sf001, [(2014, 2019), (2020, 2026)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert catalog.stream_late_window_totals(spark, folder).count() > 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = catalog._stream_paths(spark, folder, "late_window_totals")[1].replace("file:", "") + "/state/0"
    assert len([p for p in os.listdir(state) if p.isdigit()]) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", ["merge_revisions_into_gold", "refresh_gold_months"])
def test_first_changed_gold_is_written_once(spark, sf001, job, monkeypatch):
    folder = _delivery_folder(sf001, [])
    revs = pq.read_table(f"{sf001}/invoice_line_revisions.parquet")
    # Changes of some years' lines only, so that other months come from the gold as it was.
    pq.write_table(revs.filter(pc.less(pc.year(revs["date"]), 2017)), f"{folder}/invoice_line_revisions.parquet")
    catalog.ensure_gold(spark, folder)
    written = []
    with monkeypatch.context() as m:
        for write in ("write_partitioned", "export_parquet"):
            m.setattr(sinks, write, lambda df, path, *a, _write=getattr(sinks, write), **k: (written.append(path), _write(df, path, *a, **k)))
        first = spark_rows(getattr(catalog, job)(spark, folder))
    assert len(written) == 1
    views = {t: f"{folder}/{t}.parquet" for t in ("invoice_lines", "invoice_line_revisions", "category_codes")}
    assert first == duck_rows(q.MERGE_REVISIONS_INTO_GOLD_SQL, views)[1]
    assert spark_rows(getattr(catalog, job)(spark, folder)) == first
