"""The whole chain from raw lines: bronze, export check, gold, both model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import checks, layers, modeling
from ledgerline.sources import tables
from ledgerline.sources.workspace import Workspace


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    label: str = "main",
    model_gold_label: str | None = None,
    gbt_mode: str = "subset",
    min_year: int = 2022,
) -> DataFrame:
    """Run every stage in order, each reading what the previous one wrote.

    ``label`` names the gold folder this run writes; the model stages read the
    gold of ``model_gold_label`` (default: this run's). Every output is
    replaced, so a rerun after a stop leaves one consistent set.
    """
    ws = Workspace(spark, source_dir)
    lines = tables.invoice_lines(spark, source_dir)
    layers.build_bronze(lines, ws.bronze, ws.report("bronze"))
    validation = checks.validate_export(spark, lines, ws.bronze)
    checks.require_passed(validation)
    bronze = layers.read_bronze(spark, ws.bronze)
    layers.build_gold(bronze, ws.gold(label), ws.report(f"gold_{label}"), label=label)
    gold = layers.read_gold(spark, ws.gold(model_gold_label or label))
    linear = modeling.save_report(modeling.linear_job(gold).report, ws.report("model_linear"))
    gbt = modeling.save_report(
        modeling.gbt_job(gold, mode=gbt_mode, min_year=min_year).report,
        ws.report(f"model_gbt_{'subset' if gbt_mode == 'subset' else 'full'}"),
    )
    extra = [f for f in modeling.GBT_REPORT_SCHEMA.fields if f.name not in linear.columns]
    linear_row = linear.select(*linear.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return linear_row.unionByName(gbt)
