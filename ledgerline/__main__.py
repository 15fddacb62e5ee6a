"""Command line: run one named report over a source folder.

    python -m ledgerline REPORT SOURCE_DIR [--param NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

REPORT is a function name of ``ledgerline.catalog`` (see ``--list``);
``--param`` passes its keyword arguments, such as ``mode=full`` for
``run_gbt``, ``gold_label=other`` for ``run_linear`` or ``by=store_number``
for ``monthly_sales_forecast``. With
``--out`` the result is written as Parquet, replacing PATH; otherwise the first
rows are printed. Outputs of the jobs themselves (bronze, gold, logs, reports)
go to the session's work folder: ``ledgerline.work.dir`` or
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline import catalog, session


def reports() -> dict:
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"] and name not in ("ensure_bronze", "ensure_gold", "workspace"):
            out[name] = fn
    return out


def _params(fn, pairs: list[str]) -> dict:
    """NAME=VALUE pairs, converted to the type of the parameter's default."""
    sig = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in sig:
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        default = sig[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)) and default is not None:
            out[name] = type(default)(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    p.add_argument("report", nargs="?")
    p.add_argument("source_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--list", action="store_true")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    a = p.parse_args(argv)
    known = reports()
    if a.list or not a.report:
        print("\n".join(sorted(known)))
        return
    builder = SparkSession.builder.appName(f"ledgerline-{a.report}")
    if a.master:
        builder = builder.master(a.master)
    spark = session.configure(builder).getOrCreate()
    df = known[a.report](spark, a.source_dir, **_params(known[a.report], a.param))
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
