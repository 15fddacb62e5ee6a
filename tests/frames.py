"""Comparison of result frames as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return Approx(v)
    if isinstance(v, int):
        return Approx(float(v))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    import decimal

    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    return v


class Approx(float):
    """A float that equals another within a relative 1e-9 (or 1e-9 absolute near zero).

    Its ``repr`` is rounded, so rows sort the same way in both engines.
    """

    def __eq__(self, other):
        if not isinstance(other, float):
            return NotImplemented
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        eq = self.__eq__(other)
        return eq if eq is NotImplemented else not eq

    __hash__ = float.__hash__

    def __repr__(self):
        return f"{float(self):.6g}"


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, views: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def table_views(source_dir: str) -> dict[str, str]:
    return {
        t: f"{source_dir}/{t}.parquet"
        for t in ("invoice_lines", "invoice_line_revisions", "category_codes")
    }
