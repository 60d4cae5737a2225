"""Scalar expressions: time parsing, labels, codes, calendar, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kerbside.functions import (
    duration_label,
    folder_name_for,
    iso_weekday,
    normalize_category,
    parse_day_first,
    ratio_half_up,
    report_week,
    stable_code,
    town_of,
    town_of_sql,
    week_label,
    week_start,
    whole_minutes,
)
from kerbside.schemas import PAYMENT_MAPPING

TIMES = [
    ("08/01/2024 09:30", dt.datetime(2024, 1, 8, 9, 30)),
    ("8/1/2024 9:30", dt.datetime(2024, 1, 8, 9, 30)),
    ("08/01/2024 9:5", dt.datetime(2024, 1, 8, 9, 5)),
    ("29/02/2024 00:00", dt.datetime(2024, 2, 29, 0, 0)),
    ("31/02/2024 10:00", None),
    ("15/13/2024 12:00", None),
    ("08/01/2024 24:00", None),
    ("08/01/2024 23:60", None),
    ("2024-01-08T09:30:00", None),
    ("008/01/2024 09:30", None),
    ("08/01/24 09:30", None),
    (" 08/01/2024 09:30", None),
    ("08/01/2024  09:30", None),
    ("n/a", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_day_first(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [want for _, want in TIMES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("31/03/2024 01:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
        assert df.select(parse_day_first("t")).first()[0] == dt.datetime(2024, 3, 31, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("seconds,minutes,label", [
    (3600, 60, "1 h 0 m"), (3599, 59, "0 h 59 m"), (-1, -1, "-1 h -1 m"), (0, 0, "0 h 0 m"),
    (None, None, "0 h 0 m"), (90061, 1501, "25 h 1 m"), (59, 0, "0 h 0 m"),
])
def test_duration_label_and_minutes(spark, seconds, minutes, label):
    df = spark.createDataFrame([(seconds,)], "s int")
    r = df.select(whole_minutes("s").alias("m"), duration_label("s").alias("l")).first()
    assert (r["m"], r["l"]) == (minutes, label)


def test_stable_codes(spark):
    towns = {"Dublin": 3734, "Cork": 1044, "Galway": 8797, "Wicklow": 9541, "Sligo": 6566,
             "Ballyvorrin": 4546}
    df = spark.createDataFrame([(f"IRL_{t}",) for t in towns], "p string")
    got = {r["t"]: r["c"] for r in df.select(town_of("p").alias("t"), stable_code(town_of_sql("p")).alias("c"))
           .collect()}
    assert got == towns


def test_town_keeps_text_without_prefix(spark):
    df = spark.createDataFrame([("irl_Cork",), ("Cork ",)], "p string")
    assert [r[0] for r in df.select(town_of("p")).collect()] == ["irl_Cork", "Cork "]


def test_normalize_category(spark):
    raw = ["CARD", "card", "Card", "COINS", "coins", " CARD", "COINS ", "App", None]
    df = spark.createDataFrame([(r,) for r in raw], "m string")
    got = [r[0] for r in df.select(normalize_category("m", PAYMENT_MAPPING)).collect()]
    assert got == ["Card", "Card", "Card", "Coins", "Coins", " CARD", "COINS ", "App", None]


@pytest.mark.parametrize("total,count,places,want", [
    ("1.005", 1, 2, "1.01"), ("2.01", 2, 2, "1.01"), ("10.00", 3, 2, "3.33"), ("-2.01", 2, 2, "-1.01"),
    ("39", 2, 0, "20"), ("179", 2, 0, "90"), ("1", 3, 2, "0.33"), ("2", 3, 2, "0.67"),
    ("0.004999", 1, 2, "0.00"), ("0.014999", 3, 3, "0.005"), ("5", 0, 2, None),
])
def test_ratio_half_up_is_exact(spark, total, count, places, want):
    df = spark.createDataFrame([(Decimal(total), count)], "t decimal(20,9), n bigint")
    got = df.select(ratio_half_up("t", "n", places)).first()[0]
    assert (None if got is None else str(got)) == want


def test_report_week_and_labels(spark):
    assert report_week("2024-01-15") == (dt.date(2024, 1, 8), dt.date(2024, 1, 15))
    assert report_week(dt.date(2024, 6, 19)) == (dt.date(2024, 6, 10), dt.date(2024, 6, 17))
    assert report_week("2024-01-14") == (dt.date(2024, 1, 1), dt.date(2024, 1, 8))
    assert folder_name_for(dt.date(2024, 1, 8)) == "week_08012024_14012024/"
    df = spark.createDataFrame([(dt.date(2024, 1, 14),)], "d date")
    r = df.select(week_start("d").alias("w"), iso_weekday("d").alias("i")).first()
    assert (r["w"], r["i"]) == (dt.date(2024, 1, 8), 7)
    assert df.select(week_label("d")).first()[0] == "week_14012024_20012024/"


def test_report_week_every_day_of_2024(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    from kerbside.functions import previous_week_start

    got = [r[0] for r in df.select(previous_week_start("d")).collect()]
    for d, monday in zip(days, got):
        assert report_week(d)[0] == monday
        assert monday.weekday() == 0 and 7 <= (d - monday).days <= 13


def test_values_out_of_bounds_are_null_and_long_ids_keep_their_digits(spark):
    from kerbside.functions.money import cents_sql
    from kerbside.functions.times import parse_day_first_sql
    from kerbside.operators.cleaning import conform_bronze

    row = spark.createDataFrame([("08/01/2024 10:00\n", 123456789.0, "9007199254740993")], "t string, a double, system_id string")
    got = row.selectExpr(f"{parse_day_first_sql('t')} AS t", f"{cents_sql('a')} AS a").first()
    assert got["t"] is None and got["a"] is None
    assert conform_bronze(row).first()["system_id"] == 9007199254740993
