"""Normalised forms of free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _trimmed(x) -> Column:
    return F.btrim(_c(x), F.lit(" \t\n\x0b\f\r\u00a0"))


def change_kind(x="change_kind") -> Column:
    """'UPSERT ' and ' Upsert' are 'upsert': trimmed and lower-cased."""
    return F.lower(_trimmed(x))


def city_key(x="city") -> Column:
    """A city compared without case or surrounding white space; inner spaces and accents count."""
    return F.upper(_trimmed(x))


def category_code(x="category") -> Column:
    """A category value with surrounding white space and one trailing '.0' removed."""
    return F.regexp_replace(_trimmed(x), r"\.0$", "")
