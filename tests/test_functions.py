"""Column functions: exact sums and means, ratios, text keys, split buckets."""

import math

from pyspark.sql import functions as F

from ledgerline.functions import exact_avg, exact_sum, unit_price
from ledgerline.functions.text import category_code, change_kind, city_key

INF = float("inf")
NAN = float("nan")


def test_exact_sum_semantics(spark):
    rows = [
        ("cents", 0.1), ("cents", 0.2), ("cents", None),
        ("nulls", None),
        ("nan", 1.0), ("nan", NAN),
        ("inf", 1.0), ("inf", INF),
        ("both", INF), ("both", -INF),
    ]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum("x").alias("s"), exact_avg("x").alias("m")).collect()}
    assert got["cents"] == (0.3, 0.15)  # a plain double sum gives 0.30000000000000004
    assert got["nulls"] == (None, None)
    assert math.isnan(got["nan"][0]) and got["inf"][0] == INF and math.isnan(got["both"][0])


def test_exact_sum_ignores_order(spark):
    values = [(i % 7, round(0.01 * (i * 37 % 1000), 2)) for i in range(2000)]
    df = spark.createDataFrame(values, "k int, x double")
    a = df.repartition(1).agg(exact_sum("x")).first()[0]
    b = df.repartition(13, "k").agg(exact_sum("x")).first()[0]
    assert a == b


def test_ratios_and_keys(spark):
    df = spark.createDataFrame([(10.0, 0, " UPSERT ", " alder ", "1031100.0 "), (9.0, 3, "Delete", "ALDER", "1031100")],
                               "a double, q bigint, kind string, city string, cat string")
    r = df.select(unit_price("a", "q").alias("p"), change_kind("kind").alias("k"), city_key("city").alias("c"),
                  category_code("cat").alias("code")).collect()
    assert r[0].p is None and r[1].p == 3.0
    assert [x.k for x in r] == ["upsert", "delete"]
    assert {x.c for x in r} == {"ALDER"} and {x.code for x in r} == {"1031100"}


def test_exact_sum_of_tiny_and_huge_amounts(spark):
    df = spark.createDataFrame([("tiny", 1e-7)] * 3 + [("huge", 1e33), ("huge", 1.0), ("plain", 0.1), ("plain", 0.2)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert math.isclose(got["tiny"], 3e-7) and got["huge"] == 1e33 and got["plain"] == 0.3


def test_all_white_space_around_keys_is_trimmed(spark):
    row = spark.createDataFrame([("\tAlder\r\n", "1031100.0\t", "\nUpsert ")], "city string, category string, change_kind string")
    assert row.select(city_key(), category_code(), change_kind()).first()[:] == ("ALDER", "1031100", "upsert")
