"""Reporting and audit queries on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from kerbside.operators import analytics, cleaning, marts
from tests import fixtures

LOAD = dt.datetime(2024, 1, 16, 6, 0)


def _code(town: str) -> int:
    return int(hashlib.md5(town.encode()).hexdigest()[:4], 16) % 9000 + 1000


def test_park_code_collisions(spark):
    # Made-up towns: Town234 and Town286 share a stable code (found by search).
    assert _code("Town234") == _code("Town286")
    rows = fixtures.six_rows()
    rows = fixtures.replace(rows, 0, park_name="IRL_Town234")
    rows = fixtures.replace(rows, 1, park_name="IRL_Town286")
    rows = fixtures.replace(rows, 2, park_name="IRL_Town286")
    got = sorted(tuple(r) for r in analytics.park_code_collisions(fixtures.bronze(spark, rows)).collect())
    assert got == [(_code("Town234"), "Town234", 2, 1), (_code("Town234"), "Town286", 2, 2)]


def test_card_id_reuse(spark):
    # Made-up card ids: one reused on two transactions, one repeated on the same transaction.
    rows = fixtures.six_rows()
    rows = fixtures.replace(rows, 0, card_trans_id="aaaaaaaaaaaa")
    rows = fixtures.replace(rows, 1, card_trans_id="aaaaaaaaaaaa")
    rows = fixtures.replace(rows, 2, card_trans_id="bbbbbbbbbbbb")
    rows = rows + [rows[2]]
    got = [tuple(r) for r in analytics.card_id_reuse(fixtures.bronze(spark, rows)).collect()]
    assert got == [("aaaaaaaaaaaa", 2, 2, dt.datetime(2024, 1, 8, 0, 0), dt.datetime(2024, 1, 8, 9, 30))]


def _facts(spark, rows=None):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark, rows)))
    return staged, marts.daily_park_facts(staged, LOAD), marts.daily_terminal_facts(staged, LOAD)


def test_fact_reconciliation_matches(spark):
    _, park, terminal = _facts(spark)
    got = analytics.fact_reconciliation(park, terminal).collect()
    assert len(got) == 3 and all(r["matches"] for r in got)
    broken = terminal.withColumn("total_transactions", terminal["total_transactions"] + 1)
    assert not any(r["matches"] for r in analytics.fact_reconciliation(park, broken).collect())


def test_idle_days_and_top_terminals(spark):
    staged, park, terminal = _facts(spark)
    parks = marts.dim_parks(staged, LOAD)
    idle = analytics.idle_park_days(analytics.active_park_days(staged), parks, marts.date_spine(staged)).collect()
    assert len(idle) == 8 * 2 - 3
    top = analytics.top_terminals_weekly(terminal).orderBy("week_start", "park_id", "rank").collect()
    assert [(r["park_id"], r["rank"], r["terminal_id"], r["revenue"]) for r in top] == [
        (1001, 1, 1, Decimal("2.01")), (1002, 1, 1, Decimal("5.00")), (1001, 1, 2, Decimal("9.00"))]


def test_trend_and_day_types(spark):
    staged, park, _ = _facts(spark)
    trend = {(r["park_id"], r["week_start"]): (r["revenue"], r["prev_revenue"], r["change_pct"])
             for r in analytics.park_revenue_trend(park).collect()}
    assert trend[(1001, dt.date(2024, 1, 15))] == (Decimal("9.00"), Decimal("2.01"), 347.8)
    assert trend[(1001, dt.date(2024, 1, 8))] == (Decimal("2.01"), None, None)
    dates = marts.dim_dates(marts.date_spine(staged))
    by_type = {(r["park_id"], r["day_type"]): (r["active_days"], r["revenue"], r["avg_daily_revenue"])
               for r in analytics.revenue_by_day_type(park, dates).collect()}
    assert by_type[(1002, "Weekend")] == (1, Decimal("5.00"), Decimal("5.00"))
    assert by_type[(1001, "Weekday")] == (2, Decimal("11.01"), Decimal("5.51"))


def test_approximations_on_exact_small_groups(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    terminals = {(r["park_code"], r["week_start"]): r["active_terminals"]
                 for r in analytics.approx_active_terminals(silver).collect()}
    assert terminals[(1001, dt.date(2024, 1, 8))] == 1
    q = {(r["park_code"], r["week_start"]): (r["n"], r["p50"], r["p90"])
         for r in analytics.approx_paid_minutes_quantiles(silver).collect()}
    assert q[(1001, dt.date(2024, 1, 8))] == (2, 59, 120)


def test_approx_active_terminals_within_tolerance(spark, odd_dir):
    from kerbside.plans import queries as q

    silver = q.silver_transactions(spark, odd_dir)
    approx = {(r[0], r[1]): r[2] for r in analytics.approx_active_terminals(silver).collect()}
    dated = analytics._dated_silver(silver).filter("park_code IS NOT NULL AND terminal_code IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in dated.selectExpr("park_code", "week_start", "terminal_code").distinct()
             .groupBy("park_code", "week_start").count().collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, odd_dir):
    import math

    from kerbside.plans import queries as q

    silver = q.silver_transactions(spark, odd_dir)
    got = {(r["park_code"], r["week_start"]): r for r in analytics.approx_paid_minutes_quantiles(silver).collect()}
    rows = (analytics._dated_silver(silver).filter("park_code IS NOT NULL AND paid_duration_in_mins IS NOT NULL")
            .select("park_code", "week_start", "paid_duration_in_mins").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert groups.keys() == got.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            v = got[key][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, p, v)


def test_weekly_daily_gap_comes_from_rows_missing_an_id(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    weekly = marts.weekly_summary(silver, "2024-01-15")
    daily = marts.daily_park_facts(cleaning.stage_transactions(silver), LOAD)
    got = {r["park"]: (r["weekly_revenue"], r["daily_revenue"], r["revenue_gap"])
           for r in analytics.weekly_daily_reconciliation(weekly, daily, dt.date(2024, 1, 8),
                                                          dt.date(2024, 1, 15)).collect()}
    assert got == {"IRL_A": (2.01, 2.01, 0.0), "IRL_B": (10.0, 5.0, 5.0)}


def test_correction_impact_counts_superseded_versions(spark):
    from kerbside.operators import deliveries

    rows = fixtures.six_rows()
    fixed = fixtures.replace(rows, 0, amount=1.5, source_file="incoming/a/2024-01-22/fix.csv")[0]
    files = fixtures.manifest(spark).unionByName(spark.createDataFrame(
        [("incoming/a/2024-01-22/fix.csv", "a", dt.date(2024, 1, 22), dt.datetime(2024, 1, 22, 6), [])],
        fixtures.manifest(spark).schema))
    bronze = fixtures.bronze(spark, rows + [fixed])
    merged = deliveries.latest_versions(deliveries.with_delivery(bronze, files)).drop("delivered_at")
    got = [tuple(r) for r in deliveries.correction_impact(cleaning.to_silver(bronze),
                                                          cleaning.to_silver(merged)).collect()]
    assert got == [(dt.date(2024, 1, 8), 1001, 3, 2, 3.51, 2.51, 1.0)]


def test_park_use_on_known_stays(spark):
    # Made-up stays: park 1001 has two at once on the 8th from 09:30, and one that passes midnight.
    rows = fixtures.six_rows()
    times = [("08/01/2024 09:00", "08/01/2024 10:00"), ("08/01/2024 09:30", "08/01/2024 11:00"),
             ("08/01/2024 10:00", "08/01/2024 10:30"), ("15/01/2024 23:00", "16/01/2024 01:00")]
    stays = [fixtures.replace(rows, 0, system_id=i, meter_date=begins, end_date=ends, paid_duration=3600)[0]
             for i, (begins, ends) in enumerate(times)]
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark, stays)))
    assert sorted(tuple(r) for r in analytics.peak_occupancy(staged).collect()) == [
        (1001, dt.date(2024, 1, 8), 2, dt.datetime(2024, 1, 8, 9, 30)),
        (1001, dt.date(2024, 1, 15), 1, dt.datetime(2024, 1, 15, 23, 0)),
        (1001, dt.date(2024, 1, 16), 1, dt.datetime(2024, 1, 16, 0, 0))]
    use = analytics.park_weekly_utilisation(analytics.terminal_weeks(staged))
    assert sorted(tuple(r) for r in use.collect()) == [
        (dt.date(2024, 1, 8), 1001, 1, 168, 3.0, 3 / 168), (dt.date(2024, 1, 15), 1001, 1, 24, 1.0, 1 / 24)]


def test_forecast_uses_only_the_weeks_before(spark):
    facts = spark.createDataFrame([(1, dt.date(2024, 1, 1), Decimal(10)), (1, dt.date(2024, 1, 15), Decimal(20)),
                                   (2, dt.date(2024, 1, 9), None)],
                                  "park_id long, transaction_date date, total_revenue decimal(20,2)")
    weeks = analytics.forecast_weeks(facts)
    got = {(r["park_id"], r["week_start"].day): (r["forecast_revenue"], r["actual_revenue"]) for r in weeks.collect()}
    assert [got[1, d] for d in (1, 8, 15, 22)] == [(0.0, 10), (10.0, 0), (5.0, 20), (10.0, None)]
    assert got[2, 22] == (0.0, None) and len(got) == 8
    assert analytics.forecast_error(weeks) == (100 + 225) / (100 + 400)


def test_terminal_sketches_merge_over_days(spark):
    # Made-up payments of two terminals that both pay on two days of one month, and one more in the next.
    rows = [fixtures.row(k, "A", meter, when, "CARD", 1.0, 60, 60) for k, (meter, when) in enumerate(
        [(1, "08/01/2024 00:00"), (2, "08/01/2024 00:00"), (1, "09/01/2024 00:00"), (2, "10/01/2024 00:00"), (3, "01/02/2024 00:00")])]
    sketches = analytics.daily_terminal_sketches(cleaning.to_silver(fixtures.bronze(spark, rows)))
    assert {(r.period_start.month, r.active_terminals) for r in analytics.active_terminals(sketches).collect()} == {(1, 2), (2, 1)}
    assert [r.active_terminals for r in analytics.active_terminals(sketches, "year").collect()] == [3]


def test_as_of_carries_the_last_change_over_days(spark):
    from kerbside.operators.deliveries import as_of

    day = dt.datetime(2024, 1, 1)
    changes = [day + dt.timedelta(hours=h) for h in (30, 31, 200)]
    events = [day + dt.timedelta(hours=h) for h in (0, 29, 30, 30, 32, 100, 199, 200, 999)]
    got = as_of(spark.createDataFrame([(k, e) for k, e in enumerate(events)], "k int, at timestamp_ntz"), "at",
                spark.createDataFrame([(c,) for c in changes], "since timestamp_ntz"), "since").collect()
    assert {r.k: r.since for r in got} == {k: max((c for c in changes if c <= e), default=None) for k, e in enumerate(events)}
