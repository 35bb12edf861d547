"""Hand-worked cases for the column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordenia.functions import expressions as X


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_concat_text_treats_null_as_empty(spark):
    assert one(spark, X.concat_text(F.lit("MX"), F.lit(" - "), F.col("x"))) == "MX - "


def test_null_below(spark):
    df = spark.createDataFrame([(-1,), (0,), (3,), (None,)], "v int")
    got = [r[0] for r in df.select(X.null_below("v", 1)).collect()]
    assert got == [None, None, 3, None]
    got0 = [r[0] for r in df.select(X.null_below("v", 0)).collect()]
    assert got0 == [None, 0, 3, None]


def test_natural_key_orders_numbers_by_value(spark):
    df = spark.createDataFrame([("# 10",), ("# 9",), ("B",), ("a",), ("# 100",)], "x string")
    got = [r[0] for r in df.orderBy(X.natural_key("x")).collect()]
    assert got == ["# 9", "# 10", "# 100", "a", "B"]


def test_leading_id(spark):
    assert one(spark, X.leading_id(F.lit("123?type=order"))) == 123
    assert one(spark, X.leading_id(F.lit("abc"))) is None


def test_format_and_parse_dmy(spark):
    d = dt.datetime(2024, 3, 5, 17, 30)
    assert one(spark, X.format_dmy(F.lit(d).cast("timestamp_ntz"))) == "05/03/2024"
    assert one(spark, X.parse_dmy(F.lit("5/3/2024"))) == dt.date(2024, 3, 5)


def test_date_range_is_inclusive_by_day(spark):
    rows = [(dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 3, 31, 23, 59),), (dt.datetime(2024, 4, 1),)]
    df = spark.createDataFrame(rows, "f timestamp_ntz")
    assert df.where(X.date_range("f", "2024-03-01", "2024-03-31")).count() == 2
    assert X.date_range("f", None, "2024-03-31") is None


def test_local_now_is_utc_minus_five(spark):
    assert one(spark, X.local_now(dt.datetime(2025, 6, 30, 17, 0))) == dt.datetime(2025, 6, 30, 12, 0)


def test_like_wildcards_and_classes(spark):
    df = spark.createDataFrame([("OC-123",), ("oc_5",), ("Almacén",), ("x[a]",)], "x string")

    def hits(term):
        return sorted(r[0] for r in df.where(X.like_contains("x", term)).collect())

    assert hits("oc-") == ["OC-123"]
    assert hits("oc_") == ["OC-123", "oc_5"]
    assert hits("[0-9]2") == ["OC-123"]
    assert hits("almacen") == []
    assert hits("ALMACÉN") == ["Almacén"]
    assert hits("%") == ["Almacén", "OC-123", "oc_5", "x[a]"]


def test_tokens_follow_letters_and_digits(spark):
    got = one(spark, X.tokens(F.col("x")), value="S.A. de C.V.  TEBÉ-12ab")
    assert got == ["s", "a", "de", "c", "v", "tebé", "12ab"]
    assert X.query_tokens("sa  de, cv") == ["sa", "de", "cv"]
    assert X.query_tokens("TEBÉ") == ["tebé"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_day_range_keeps_both_ends_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2024-03-09 23:59:59", "2024-03-10 00:00:00", "2024-03-11 22:00:00", "2024-03-12 00:00:00"]
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t"), F.col("t").cast("timestamp_ntz").alias("at"))
        assert [r.t for r in df.where(X.date_range("at", "2024-03-10", "2024-03-11")).collect()] == times[1:3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_natural_key_orders_long_numbers(spark):
    texts = ["# 9", "# 10", "# 0011", "# " + "9" * 24, "# 1" + "0" * 24, "a"]
    df = spark.createDataFrame([(t,) for t in reversed(texts)], "x string")
    assert [r.x for r in df.orderBy(X.natural_key("x")).collect()] == texts
