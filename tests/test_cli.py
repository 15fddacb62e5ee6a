"""The command-line runner."""

import tempfile

from ledgerline.__main__ import main, reports


def test_lists_every_report(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "gold_top_categories" in listed and "stream_gold_lines" in listed
    assert set(listed) == set(reports())


def test_runs_a_report_with_parameters(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["top_categories", sf001, "--out", f"{out}/top"])
    assert spark.read.parquet(f"{out}/top").count() == 10
    main(["large_ticket_classifier", sf001, "--param", "threshold=200", "--out", f"{out}/cls"])
    assert spark.read.parquet(f"{out}/cls").first().train_records > 0
