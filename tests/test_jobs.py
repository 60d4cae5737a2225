"""The batch jobs on the made-up fixture: writes, gates, pointers, refreshes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kerbside.operators import cleaning, deliveries, marts
from kerbside.plans import jobs
from kerbside.schemas import BRONZE_HEADER
from kerbside.sources import reports
from tests import fixtures
from tests.compare import sort_rows

LOAD = dt.datetime(2024, 1, 16, 6, 0)


def test_quarantine_sets_bad_rows_aside(spark, scratch):
    rows = fixtures.replace(fixtures.six_rows(), 0, amount=-1.0)
    rows = fixtures.replace(rows, 1, total_duration=10, paid_duration=20)
    headers = {fixtures.FILE_A: list(BRONZE_HEADER), fixtures.FILE_B: [h for h in BRONZE_HEADER if h != "ZONE_DESC"]}
    result = jobs.silver_with_quarantine(spark, fixtures.bronze(spark, rows), fixtures.manifest(spark, headers),
                                         os.path.join(scratch, "s"), os.path.join(scratch, "q"))
    held = {r["system_id"]: sorted(r["broken_rules"]) for r in result.quarantine.collect()}
    assert held[1] == ["negative_value"] and held[2] == ["paid_over_total"]
    assert held[3] == ["bad_header"] and held[6] == ["bad_header"]
    assert result.silver.count() + result.quarantine.count() == result.input_rows == 6


def test_weekly_report_folder_and_pointer(spark, scratch):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    out = jobs.silver_to_weekly_report(spark, silver, scratch, dt.date(2024, 1, 15))
    assert [r["park"] for r in out.collect()] == ["IRL_B", "IRL_A"]
    name, back = reports.read_latest(spark, scratch)
    assert name == "week_08012024_14012024/"
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in out.collect()]
    files = os.listdir(os.path.join(scratch, "week_08012024_14012024"))
    assert len([f for f in files if f.endswith(".csv")]) == 1
    with open(os.path.join(scratch, "week_08012024_14012024", [f for f in files if f.endswith(".csv")][0]),
              encoding="utf-8") as f:
        assert f.readline().strip() == ("park,Total Revenue (EUR),Total Transactions,Avg Transaction Value (EUR),"
                                        "Avg Paid Duration (mins),Card Transactions,Coin Transactions")
    empty = jobs.silver_to_weekly_report(spark, silver, scratch, dt.date(2024, 3, 4))
    assert empty.count() == 0
    assert os.path.isdir(os.path.join(scratch, "week_08012024_14012024"))
    name, _ = reports.read_latest(spark, scratch)
    assert name == "week_26022024_03032024/"


def test_bad_pointer_raises(spark, scratch):
    spark.createDataFrame([('{"folder": "week_08012024_14012024/"}',)], "value string") \
        .write.mode("overwrite").text(os.path.join(scratch, reports.POINTER_NAME))
    with pytest.raises(deliveries.PointerError):
        reports.read_latest(spark, scratch)
    with pytest.raises(deliveries.PointerError):
        reports.read_latest(spark, os.path.join(scratch, "nothing-here"))


def test_pointer_rules(spark):
    # Made-up pointer bodies: valid, pretty-printed with an extra key, cut off,
    # wrong key, not a Monday, Sunday not six days on, a number, and NULL.
    bodies = ['{"folder_name": "week_08012024_14012024/"}',
              '{\n  "folder_name": "week_08012024_14012024/", "rows": 3\n}',
              '{"folder_name": "week_0801', '{"folder": "week_08012024_14012024/"}',
              '{"folder_name": "week_09012024_15012024/"}', '{"folder_name": "week_08012024_15012024/"}',
              '{"folder_name": 5}', None]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 8, i), b) for i, b in enumerate(bodies)],
                               "written_at timestamp_ntz, body string")
    audit = deliveries.pointer_audit(df).orderBy("written_at").collect()
    assert [r["valid"] for r in audit] == [True, True, False, False, False, False, False, False]
    assert [r["write_number"] for r in audit[:2]] == [1, 2]
    assert [r["in_force"] for r in audit] == [False] * 7 + [True]
    with pytest.raises(deliveries.PointerError):
        deliveries.pointer_in_force(df)
    assert deliveries.pointer_in_force(df.filter("body IS NOT NULL").limit(2)).first()["week_start"] == dt.date(2024, 1, 8)


def test_backfill_week_equals_weekly_summary(spark, scratch):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    back = jobs.weekly_backfill(spark, silver, scratch)
    week = back.filter("week_start = DATE'2024-01-08'").drop("week_start", "folder_name")
    assert sort_rows(week.collect()) == sort_rows(marts.weekly_summary(silver, "2024-01-15").collect())
    assert {r["folder_name"] for r in back.collect()} == {"week_08012024_14012024/", "week_15012024_21012024/"}


def test_star_schema_job(spark, scratch):
    path = os.path.join(scratch, "silver")
    jobs.bronze_to_silver(spark, fixtures.bronze(spark), fixtures.manifest(spark), path)
    checks = jobs.silver_to_star_schema(spark, path, os.path.join(scratch, "star"), LOAD).collect()
    assert len(checks) == 22 and all(r["passed"] for r in checks)
    assert spark.table("daily_park_facts").count() == 3
    assert {r["loaded_at"] for r in spark.table("daily_park_facts").collect()} == {LOAD}
    assert spark.table("staged_transactions").count() == 4


def test_scheduled_run_resumes(spark, scratch):
    b, m = fixtures.bronze(spark), fixtures.manifest(spark)
    first = [tuple(r) for r in jobs.weekly_scheduled_run(spark, b, m, scratch, dt.date(2024, 1, 15), LOAD).collect()]
    again = [tuple(r) for r in jobs.weekly_scheduled_run(spark, b, m, scratch, dt.date(2024, 1, 15), LOAD).collect()]
    assert first == again
    assert [r[0] for r in first] == ["IRL_B", "IRL_A"]


def test_merge_keeps_latest_version_and_is_idempotent(spark):
    rows = fixtures.six_rows()
    resent = fixtures.replace(rows, 0, amount=1.5, source_file="incoming/a/2024-01-22/fix.csv")[0]
    files = fixtures.manifest(spark).unionByName(spark.createDataFrame(
        [("incoming/a/2024-01-22/fix.csv", "a", dt.date(2024, 1, 22), dt.datetime(2024, 1, 22, 6), [])],
        fixtures.manifest(spark).schema))
    older = deliveries.with_delivery(fixtures.bronze(spark, rows), files)
    newer = deliveries.with_delivery(fixtures.bronze(spark, [resent]), files)
    merged = deliveries.merge_resent(older, newer)
    assert merged.count() == 6
    assert merged.filter("system_id = 1").first()["amount"] == 1.5
    assert sort_rows(deliveries.merge_resent(merged, newer).collect()) == sort_rows(merged.collect())
    assert sort_rows(deliveries.merge_resent(newer, older).collect()) == sort_rows(merged.collect())
    assert merged.filter("system_id IS NULL").count() == 1


def full_schema(spark):
    return marts.daily_terminal_facts(cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark))),
                                      LOAD).schema


def test_incremental_refresh_equals_full_build(spark, scratch):
    rows = fixtures.six_rows()
    late = fixtures.replace(rows, 0, system_id=7, amount=4.0, source_file="incoming/a/2024-01-22/late.csv")[0]
    files = fixtures.manifest(spark).unionByName(spark.createDataFrame(
        [("incoming/a/2024-01-22/late.csv", "a", dt.date(2024, 1, 22), dt.datetime(2024, 1, 22, 6), [])],
        fixtures.manifest(spark).schema))
    everything = fixtures.bronze(spark, rows + [late])
    early_files = files.filter("delivered_at < TIMESTAMP_NTZ'2024-01-20 00:00:00'")
    table, applied = os.path.join(scratch, "facts"), os.path.join(scratch, "applied")
    jobs.build_terminal_fact_table(spark, fixtures.bronze(spark, rows), early_files, table, applied, LOAD)
    later = LOAD + dt.timedelta(days=7)
    out = spark.createDataFrame(jobs.refresh_terminal_fact_table(spark, everything, files, table, applied,
                                                                 later).collect(), full_schema(spark))
    full = marts.daily_terminal_facts(cleaning.stage_transactions(cleaning.to_silver(everything)), LOAD)
    assert sort_rows(out.drop("loaded_at").collect()) == sort_rows(full.drop("loaded_at").collect())
    stamps = {r["transaction_date"]: r["loaded_at"] for r in out.collect()}
    assert stamps[dt.date(2024, 1, 8)] == later and stamps[dt.date(2024, 1, 14)] == LOAD
    again = jobs.refresh_terminal_fact_table(spark, everything, files, table, applied, later + dt.timedelta(days=1))
    assert sort_rows(again.collect()) == sort_rows(out.collect())


def test_scheduled_run_resumes_after_a_stop_between_stages(spark, scratch):
    b, m = fixtures.bronze(spark), fixtures.manifest(spark)
    jobs.bronze_to_silver(spark, b, m, os.path.join(scratch, "silver"), by_week=True)
    out = [tuple(r) for r in jobs.weekly_scheduled_run(spark, b, m, scratch, dt.date(2024, 1, 15), LOAD).collect()]
    assert [r[0] for r in out] == ["IRL_B", "IRL_A"]
    assert reports.read_latest(spark, os.path.join(scratch, "reports"))[0] == "week_08012024_14012024/"
    assert spark.table("dim_terminals").count() == 3


def test_late_arrival_delays_ignore_the_session_zone(spark):
    rows = fixtures.six_rows()
    files = spark.createDataFrame(
        [(fixtures.FILE_A, "a", dt.date(2024, 3, 25), dt.datetime(2024, 4, 1, 8, 0), []),
         (fixtures.FILE_B, "b", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 7, 59), [])],
        fixtures.manifest(spark).schema)
    march = [fixtures.replace(rows, i, meter_date="20/03/2024 10:00")[i] for i in range(2)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
        got = deliveries.late_arrivals(fixtures.bronze(spark, march + rows[2:]), files).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r["week_start"], r["late_rows"], r["max_delay_days"]) for r in got) == [
        (dt.date(2024, 1, 15), 1, 70), (dt.date(2024, 3, 18), 2, 7)]


def test_backfill_replaces_the_reports_that_the_pointer_names(spark, scratch):
    rows = fixtures.six_rows()
    jobs.silver_to_weekly_report(spark, cleaning.to_silver(fixtures.bronze(spark, rows)), scratch, dt.date(2024, 1, 15))
    late = cleaning.to_silver(fixtures.bronze(spark, rows + [fixtures.replace(rows, 0, system_id=70, amount=50.0)[0]]))
    jobs.weekly_backfill(spark, late, scratch)
    assert sort_rows(reports.read_latest(spark, scratch)[1].collect()) == sort_rows(
        marts.weekly_summary(late, "2024-01-15").collect())


def test_a_week_folder_without_a_report_is_an_error(spark, scratch):
    reports.publish_latest(spark, scratch, "week_08012024_14012024/")
    os.makedirs(os.path.join(scratch, "week_08012024_14012024"))
    with pytest.raises(deliveries.PointerError):
        reports.read_latest(spark, scratch)


LATE_FILE = "incoming/a/2024-01-16/meters.csv"


def _with_late_file(spark, amount):
    """The fixture and one more file of 16 January, holding a payment of the 9th."""
    late = fixtures.row(7, "A", 1, "09/01/2024 10:00", "CARD", amount, 600, 600, source_file=LATE_FILE)
    files = fixtures.manifest(spark)
    extra = files.limit(1).selectExpr(f"'{LATE_FILE}' AS file_name", "city", "delivery_week",
                                      "TIMESTAMP_NTZ'2024-01-16 06:00:00' AS delivered_at", "header")
    return fixtures.bronze(spark, [*fixtures.six_rows(), late]), files.union(extra)


def test_conformed_star_schema_sets_rows_aside(spark, scratch):
    rows = [fixtures.row(1, "A", 1, "08/01/2024 09:00", "CARD", 1.0, 60, 60, address="Old Street"),
            fixtures.row(2, "A", 1, "09/01/2024 09:00", None, 2.0, 60, 60, park_name="IRL_a", address="New Street"),
            fixtures.row(3, "A", 1, "09/01/2024 10:00", "App", 4.0, 60, 60),
            fixtures.row(4, "B", 1, "31/02/2024 10:00", "COINS", None, 60, 60)]
    out = jobs.conformed_star_schema(spark, cleaning.to_silver(fixtures.bronze(spark, rows)), scratch, LOAD)
    facts = out["daily_terminal_facts"].orderBy("transaction_date").collect()
    assert [(r["park_name"], r["address"], float(r["total_revenue"])) for r in facts] == [
        ("IRL_a", "New Street", 1.0), ("IRL_a", "New Street", 2.0)]
    assert {r["system_id"]: r["reasons"] for r in out["set_aside"].collect()} == {
        3: ["unknown payment_method"], 4: ["no terminal_timestamp", "no amount"]}
