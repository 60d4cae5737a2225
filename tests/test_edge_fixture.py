"""The six-row fixture through Silver, the weekly summary and the star schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kerbside.operators import cleaning, marts
from kerbside.schemas import SILVER_COLUMNS
from tests import fixtures

LOAD = dt.datetime(2024, 1, 16, 6, 0)


def test_silver_keeps_every_row(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    assert silver.columns == SILVER_COLUMNS
    rows = silver.collect()
    assert len(rows) == 6
    assert (rows[0]["total_duration"], rows[0]["paid_duration"]) == ("1 h 0 m", "0 h 59 m")
    assert (rows[4]["total_duration"], rows[4]["total_duration_in_mins"]) == ("0 h 0 m", None)
    assert [r["payment_mean"] for r in rows] == ["Card", "Card", "Coins", "Coins", "App", None]
    assert {(r["type"], r["product_name"], r["user_name"]) for r in rows} == {("", "", "")}


def test_weekly_summary(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    got = [tuple(r) for r in marts.weekly_summary(silver, "2024-01-15").collect()]
    assert got == [("IRL_B", 10.0, 2, 3.33, 20.0, 0, 1), ("IRL_A", 2.01, 2, 1.01, 90.0, 2, 0)]


def test_shifted_week_takes_tuesday_to_monday(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    got = {r["park"]: r["total_revenue_eur"] for r in marts.shifted_week_summary(silver, "2024-01-15").collect()}
    assert got == {"IRL_A": 9.0, "IRL_B": 10.0}


def test_staging_spine_and_dimensions(spark):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark)))
    assert sorted(r["system_id"] for r in staged.collect()) == [1, 2, 3, 4]
    assert staged.first()["amount"] == Decimal("1.00")
    spine = marts.date_spine(staged)
    dates = marts.dim_dates(spine).collect()
    assert len(dates) == 8
    assert sum(1 for r in dates if r["day_type"] == "Weekend") == 2
    keys = sorted(r["terminal_pk"] for r in marts.dim_terminals(staged, LOAD).collect())
    assert keys == ["1-1001", "1-1002", "2-1001"]


def test_payment_facts(spark):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark)))
    got = sorted(tuple(r) for r in marts.daily_payment_facts(staged).collect())
    assert got == [
        (dt.date(2024, 1, 8), "Card", 2, Decimal("2.01"), Decimal("1.01"), 90.0),
        (dt.date(2024, 1, 14), "Coins", 1, Decimal("5.00"), Decimal("5.00"), 30.0),
        (dt.date(2024, 1, 15), "Coins", 1, Decimal("9.00"), Decimal("9.00"), 0.0),
    ]


def test_partials_roll_up_to_the_direct_facts(spark):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark)))
    models = marts.star_schema(staged, marts.daily_partials(staged), LOAD)
    for name, direct in [("daily_park_facts", marts.daily_park_facts(staged, LOAD)),
                         ("daily_terminal_facts", marts.daily_terminal_facts(staged, LOAD)),
                         ("daily_payment_facts", marts.daily_payment_facts(staged)),
                         ("dim_parks", marts.dim_parks(staged, LOAD)),
                         ("dim_terminals", marts.dim_terminals(staged, LOAD))]:
        assert sorted(models[name].collect()) == sorted(direct.collect()), name
