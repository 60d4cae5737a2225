"""Outages, terminal history and recovered codes on made-up payments with known answers."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from kerbside.operators import cleaning, terminals
from kerbside.plans import jobs
from kerbside.sources.storage import materialize
from tests import fixtures
from tests.compare import sort_rows

START = dt.datetime(2024, 1, 1)


def payments(spark, rows):
    """Staged payments from (terminal_id, minutes after the start, stay in minutes, amount) of one park."""
    return spark.createDataFrame(
        [(1, t, START + dt.timedelta(minutes=at), START + dt.timedelta(minutes=at + stay), Decimal(amount)) for t, at, stay, amount in rows],
        "park_id long, terminal_id long, terminal_timestamp timestamp_ntz, end_timestamp timestamp_ntz, amount decimal(10,2)")


def outages(spark, staged):
    return terminals.terminal_outages(materialize(terminals.silences(staged), "silences"))


def found(df):
    return [(r.terminal_id, int((r.silent_from - START).total_seconds() // 60), r.silent_until is None, r.silent_minutes, r.usual_minutes)
            for r in df.orderBy("terminal_id", "silent_from").collect()]


def test_an_outage_needs_five_silences_and_three_times_the_longest(spark):
    rows = [(1, m, 10, 1) for m in (0, 10, 20, 30, 40, 50, 80, 171, 171)]  # the sixth silence is exactly three times as long
    rows += [(2, m, 10, 1) for m in (0, 10, 20, 30, 40, 140)]  # only four before the long one
    rows += [(3, m, 10, 1) for m in (0, 10, 20, 30, 40, 50)]  # silent until the end
    assert found(outages(spark, payments(spark, rows))) == [(1, 80, False, 91, 30), (3, 50, True, 121, 10)]


def test_only_the_last_56_days_are_compared(spark):
    day = 1440
    # A silence of four days begins a few minutes after the start; later ones last one day, and the last one ten days.
    for first, usual in ((7, 4 * day), (6, day)):  # it began exactly 56 days before the last silence, or a minute more
        rows = [(1, m, 10, 1) for m in (first, *range(7 + 4 * day, 7 + 56 * day + 1, day), 7 + 70 * day)]
        assert (1, 7 + 56 * day, False, 14 * day, usual) in found(outages(spark, payments(spark, rows)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_outages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for terminal in range(6):
        at = 0
        while at < 150 * 1440:
            rows.append((terminal, at, 30, 1))
            at += rng.choice([60, 400, 1440, 1440, 2000, 3 * 1440 + 1] + [30 * 1440] * (rng.random() < 0.03) + [9 * 1440] * (rng.random() < 0.1))
    last, want = max(r[1] for r in rows), []
    for terminal in range(6):
        own = sorted(r[1] for r in rows if r[0] == terminal)
        quiet = [(a, b, b - a) for a, b in zip(own, own[1:])] + [(own[-1], None, last - own[-1])]
        for a, b, length in quiet:
            earlier = [m for s, _, m in quiet if a - 56 * 1440 <= s < a]
            if len(earlier) >= 5 and length > 3 * max(earlier):
                want.append((terminal, a, b is None, length, max(earlier)))
    assert want and found(outages(spark, payments(spark, rows))) == want


def test_revenue_elsewhere_counts_each_stay_once(spark):
    quiet = payments(spark, [(1, m, 1, 1) for m in (0, 10, 20, 30, 40, 50, 150)])
    stays = [(1, 45, 30, 99), (2, 0, 1000, 1), (2, 40, 10, 2), (2, 149, 5, 4), (3, 150, 5, 8), (3, 60, 5, 16), (3, 60, 5, 16), (2, 70, 0, 32)]
    got = terminals.revenue_during_outages(outages(spark, quiet), payments(spark, stays)).collect()
    assert [(r.terminal_id, r.other_stays, r.other_revenue, r.before_stays, r.before_revenue) for r in got] == [(1, 4, 37, 2, 3)]


def _changes(rows):
    return [fixtures.row(k, "A", 1, when, "CARD", 1.0, 600, 600, address=address) for k, (when, address) in enumerate(rows, 1)]


def test_texts_that_return_start_a_new_version(spark, scratch):
    rows = _changes([("08/01/2024 09:00", "Old"), ("08/01/2024 10:00", "New"), ("08/01/2024 10:00", "Newer"), ("08/01/2024 11:00", "Newer"),
                     ("09/01/2024 09:00", "Old"), ("10/01/2024 09:00", "Old"), ("10/01/2024 10:00", None)])
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark, rows)))
    facts = jobs.terminal_history(spark, staged, os.path.join(scratch, "history")).orderBy("transaction_date", "valid_from").collect()
    assert [(r.transaction_date.day, r.valid_from.hour, r.address, r.total_transactions, r.total_revenue) for r in facts] == [
        (8, 9, "Old", 1, 1), (8, 10, "Newer", 3, 3), (9, 9, "Old", 1, 1), (10, 9, "Old", 1, 1), (10, 10, None, 1, 1)]
    versions = spark.read.parquet(os.path.join(scratch, "history", "terminal_versions")).orderBy("valid_from").collect()
    assert [v.valid_to for v in versions] == [*[v.valid_from for v in versions[1:]], None] and len(versions) == 4


def test_codes_are_recovered_only_when_certain(spark, scratch):
    rows = [fixtures.row(1, "A", 1, "08/01/2024 09:00", "CARD", 1.0, 600, 600)]
    lost = fixtures.row(2, "A", 1, "08/01/2024 09:30", "CARD", 2.0, 600, 600)
    rows += fixtures.replace([lost], 0, meter_code=None) + fixtures.replace([lost], 0, system_id=3, park_code=None, meter_code=None)
    rows += fixtures.replace([lost], 0, system_id=4, park_code=7, meter_code=None)  # another park's code
    rows += fixtures.replace([lost], 0, system_id=5, meter_code=None, meter_desc="")
    silver = cleaning.to_silver(fixtures.bronze(spark, rows))
    got = jobs.recover_transactions(spark, silver, os.path.join(scratch, "recovered"), START)
    assert sorted((r.system_id, r.park_code, r.terminal_code or 0, r.recovered) for r in got.collect()) == [
        (2, 1001, 1, True), (3, 1001, 1, True), (4, 7, 0, False), (5, 1001, 0, False)]
    facts = spark.read.parquet(os.path.join(scratch, "recovered", "daily_park_facts")).collect()
    assert [(r.total_transactions, r.total_revenue) for r in facts] == [(3, 5)]


def test_withdrawn_files_are_undone(spark, scratch):
    rows = fixtures.six_rows()
    # Made up: ids 1 and 3 are corrected, id 3 into another week, and a new payment and one without an id come along.
    late = [fixtures.replace(rows, 0, amount=4.0, source_file="late.csv")[0],
            fixtures.replace(rows, 2, meter_date="22/01/2024 10:00", source_file="late.csv")[2],
            fixtures.row(9, "B", 2, "01/02/2024 10:00", "CARD", 1.0, 60, 60, source_file="late.csv"),
            fixtures.replace(rows, 4, source_file="late.csv")[4]]
    files = fixtures.manifest(spark).unionByName(spark.createDataFrame(
        [("late.csv", "a", dt.date(2024, 1, 22), dt.datetime(2024, 1, 22, 6), [])], fixtures.manifest(spark).schema))
    everything, silver, facts = fixtures.bronze(spark, rows + late), os.path.join(scratch, "silver"), os.path.join(scratch, "facts")

    def state():
        return [sort_rows(x.collect()) for x in (jobs.silver_io.merged_rows(spark, silver), jobs.read_park_facts(spark, facts))]

    jobs.merge_into_silver(spark, fixtures.bronze(spark, rows), files, silver)
    jobs.write_park_facts(spark, silver, facts, START)
    before = state()
    jobs.merge_into_silver(spark, everything, files, silver)
    jobs.write_park_facts(spark, silver, facts, START)
    assert state() != before
    late_file = files.where("file_name = 'late.csv'")
    changes = jobs.withdraw_deliveries(spark, everything, files, late_file, silver, facts, START)
    assert sorted((r.system_id or 0, r.copies_before, r.copies_after) for r in changes.collect()) == [
        (0, 2, 1), (1, 0, 1), (1, 1, 0), (3, 0, 1), (3, 1, 0), (9, 1, 0)]
    assert state() == before
    assert jobs.withdraw_deliveries(spark, everything, files, late_file, silver, facts, START).count() == 0
    assert state() == before


def test_closed_months_stay_as_posted(spark, scratch):
    def delivered(name, month, rows):
        return (name, "a", dt.date(2024, month, 1), dt.datetime(2024, month, 9), []), [
            fixtures.row(k, "A", 1, when, "CARD", amount, 60, 60, source_file=name) for k, when, amount in rows]

    parts = [delivered("1.csv", 1, [(1, "02/01/2024 10:00", 5.0), (2, "03/01/2024 10:00", 1.0)]),
             delivered("2.csv", 2, [(1, "02/01/2024 10:00", 3.0), (3, "04/01/2024 10:00", 2.0), (2, "03/01/2024 10:00", 1.0)]),
             delivered("4.csv", 4, [(3, "04/03/2024 10:00", 2.0)])]
    files = spark.createDataFrame([f for f, _ in parts], fixtures.manifest(spark).schema)
    bronze = fixtures.bronze(spark, [r for _, rows in parts for r in rows])
    want = [(1, 1, 6, 2, False), (1, 2, 0, 1, True), (1, 4, -2, -1, True), (3, 4, 2, 1, True)]
    for name, closes in (("monthly", (2, 2, 3, 4, 5, 5)), ("at once", (5,))):
        for month in closes:
            ledger = jobs.close_books(spark, bronze, files, os.path.join(scratch, name), dt.date(2024, month, 1))
            got = sorted((r.revenue_month.month, r.posted_month.month, r.amount, r.transactions, r.is_adjustment) for r in ledger.collect())
            assert got == [w for w in want if w[1] < month], (name, month)
