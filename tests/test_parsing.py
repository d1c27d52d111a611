"""Boundary cases of the typing, time-of-day and rounding rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from earnedflow.functions import numeric as N
from earnedflow.functions import parsing as P
from earnedflow.functions import timeofday as D


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", [
    ("1,5", Decimal("1.5")), ("1.5", Decimal("1.5")), ("1.234,5", None), ("0,25", Decimal("0.25")),
])
def test_decimal_comma(spark, text, expected):
    assert one(spark, text, P.try_decimal_comma("v")) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.234,5", Decimal("1234.5")), ("1.5", Decimal("15")), ("346.000,00", Decimal("346000")),
])
def test_grouped_decimal(spark, text, expected):
    assert one(spark, text, P.try_grouped_decimal("v")) == expected


@pytest.mark.parametrize("text,expected", [("12.500", 12500), ("1,5", None), ("7", 7)])
def test_grouped_int(spark, text, expected):
    assert one(spark, text, P.try_grouped_int("v")) == expected


@pytest.mark.parametrize("text,expected", [("1.000,00", 1000), ("10,5", None), ("750,00", 750)])
def test_integral_decimal(spark, text, expected):
    got = one(spark, text, P.try_integral_decimal("v"))
    assert (None if got is None else int(got)) == expected


@pytest.mark.parametrize("text,expected", [("2.445", 2445), ("-", None), ("n/d", None), ("#", None)])
def test_lenient_int(spark, text, expected):
    assert one(spark, text, P.lenient_int("v")) == expected


@pytest.mark.parametrize("text,expected", [("100001201", 201), ("12", 12), (None, 0), ("20X", 0), ("00865F601", 601)])
def test_stage_suffix(spark, text, expected):
    assert one(spark, text, P.stage_suffix("v")) == expected


@pytest.mark.parametrize("text,expected", [
    ("1/2/2024-6:05", dt.datetime(2024, 2, 1, 6, 5)),
    ("30/01/2024-06:00", dt.datetime(2024, 1, 30, 6, 0)),
    ("31/02/2024-06:05", None),
    ("01/02/2024-24:00", None),
    ("00/00/0000-00:00", None),
    ("junk", None),
    (None, None),
])
def test_timestamps(spark, text, expected):
    assert one(spark, text, P.timestamp_dmy_hm("v")) == expected


def test_timestamps_ignore_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2017-10-15 00:30 did not exist in that zone; the wall-clock time must survive
        assert one(spark, "15/10/2017-00:30", P.timestamp_dmy_hm("v")) == dt.datetime(2017, 10, 15, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text,expected", [("1/2/2024", dt.date(2024, 2, 1)), ("00/00/0000", None), ("31/02/2024", None)])
def test_dates(spark, text, expected):
    assert one(spark, text, P.date_dmy("v")) == expected


@pytest.mark.parametrize("text,ok", [
    ("123456", True), ("123456a", True), ("12345", False), ("1234567", False), ("123456AB", False),
    (None, False), (" 123456", False), ("OS123456", False),
])
def test_valid_order(spark, text, ok):
    assert one(spark, text, P.valid_order("v", r"^[0-9]{6}[A-Za-z]?\z")) is ok


def test_null_tokens(spark):
    rows = [("NA",), ("N/A",), ("NULL",), ("nan",), ("None",), ("",), ("Ana",), (" NA",)]
    got = [r["x"] for r in spark.createDataFrame(rows, "v string").select(P.null_tokens("v").alias("x")).collect()]
    assert got == [None] * 6 + ["Ana", " NA"]


def test_strict_rule_fails_the_job(spark):
    df = spark.createDataFrame([("1,5",), ("1.234,5",)], "v string").select(P.decimal_comma("v", "hours"))
    with pytest.raises(Exception, match="T1"):
        df.collect()


TS = "v timestamp_ntz"


@pytest.mark.parametrize("value,expected", [
    (dt.datetime(2024, 3, 1, 6, 34), dt.date(2024, 2, 29)), (dt.datetime(2024, 3, 1, 6, 35), dt.date(2024, 3, 1)),
])
def test_business_date(spark, value, expected):
    assert one(spark, value, D.business_date("v"), TS) == expected


@pytest.mark.parametrize("hm,expected", [
    ((5, 59), "3 Turno"), ((6, 0), "1 Turno"), ((13, 59), "1 Turno"), ((14, 0), "2 Turno"),
    ((21, 59), "2 Turno"), ((22, 0), "3 Turno"),
])
def test_shift_by_start(spark, hm, expected):
    assert one(spark, dt.datetime(2024, 1, 2, *hm), D.shift_by_start("v"), TS) == expected


def test_shift_of_missing_start(spark):
    assert one(spark, None, D.shift_by_start("v"), TS) == "Sem Registro"


@pytest.mark.parametrize("hm,minutes,expected", [
    ((5, 59), 30, "3 Turno"), ((5, 59), 31, "Sem Registro"), ((22, 0), 5, "Sem Registro"), ((13, 0), 10, "1 Turno"),
])
def test_short_run_shift(spark, hm, minutes, expected):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, *hm), float(minutes))], "s timestamp_ntz, m double")
    assert df.select(D.short_run_shift("s", "m").alias("x")).first()["x"] == expected


@pytest.mark.parametrize("hm,expected", [((5, 59), 0), ((6, 0), 0), ((13, 59), 479), ((23, 30), 90)])
def test_minutes_since_boundary(spark, hm, expected):
    assert one(spark, dt.datetime(2024, 1, 2, *hm), D.minutes_since_boundary("v"), TS) == expected


@pytest.mark.parametrize("value,expected", [(0.5015, 0.501), (0.0625, 0.062), (2.0 / 3.0, 0.667), (0.0005, 0.0)])
def test_round_half_even_like_numpy(spark, value, expected):
    assert one(spark, value, N.round_half_even("v"), "v double") == expected


def test_exact_sum_is_order_independent(spark):
    values = [(0.1,), (0.2,), (0.3,)] * 100
    a = spark.createDataFrame(values, "v double").agg(N.sum0("v").alias("s")).first()["s"]
    b = spark.createDataFrame(values[::-1], "v double").repartition(7).agg(N.sum0("v").alias("s")).first()["s"]
    assert a == b == 60.0


def test_time_differences_ignore_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2017-10-15 00:00-01:00 did not exist in that zone; zone-less times must still be an hour apart
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2017, 10, 15, 1, 30, 0, 250000))],
                                   "s timestamp_ntz, e timestamp_ntz")
        r = df.select(D.seconds_between("s", "e").alias("d"), D.duration_minutes("s", "e").alias("m"),
                      D.hour_start("s").alias("h")).first()
        assert float(r.d) == 3600.25 and abs(r.m - 60.0041666) < 1e-6
        assert r.h == dt.datetime(2017, 10, 15, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
