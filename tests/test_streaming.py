"""Streaming jobs over made-up deliveries, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
import os

from kerbside.operators import cleaning, marts
from kerbside.schemas import BRONZE_COLUMNS, BRONZE_HEADER
from kerbside.streaming import alerts, facts, ingest, missing
from tests import fixtures
from tests.compare import sort_rows
from tests.test_sources import write_file

LOAD = dt.datetime(2024, 1, 16, 6, 0)


def deliveries(spark, root):
    """Made-up deliveries: the six fixture rows in three files over two weeks.

    One file lacks ZONE_DESC and one uses a lower-case header: the Silver load
    rejects both, the park facts read both.
    """
    rows = fixtures.six_rows()
    plan = [
        ("in/a/2024-01-15/one.csv", list(BRONZE_HEADER), rows[:3], dt.datetime(2024, 1, 15, 6)),
        ("in/b/2024-01-15/two.csv", [h for h in BRONZE_HEADER if h != "ZONE_DESC"], rows[3:4],
         dt.datetime(2024, 1, 15, 7)),
        ("in/b/2024-01-22/three.csv", [h.lower() for h in BRONZE_HEADER], rows[4:], dt.datetime(2024, 1, 22, 6)),
    ]
    txns = []
    for name, header, chunk, _ in plan:
        text = []
        for r in chunk:
            values = dict(zip(BRONZE_HEADER, ["" if v is None else str(v) for v in r[:21]]))
            text.append({h: values[h.upper()] for h in header})
            txns.append(r[:21] + (name,))
        write_file(root, name, header, text)
    manifest = spark.createDataFrame(
        [(n, "x", (d - dt.timedelta(days=d.weekday())).date(), d, h) for n, h, _, d in plan],
        "file_name string, city string, delivery_week date, delivered_at timestamp_ntz, header array<string>")
    return manifest, fixtures.bronze(spark, txns)


def land(manifest, landing, week):
    manifest.filter(f"delivery_week = DATE'{week}'").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(landing, f"week={week}"))


def run_twice(spark, manifest, landing, start):
    land(manifest, landing, "2024-01-15")
    start().awaitTermination()
    land(manifest, landing, "2024-01-22")
    start().awaitTermination()
    start().awaitTermination()


def test_streaming_from_stored_rows_keeps_empty_text(spark, scratch):
    manifest, txns = deliveries(spark, os.path.join(scratch, "files"))
    table, landing = os.path.join(scratch, "bronze"), os.path.join(scratch, "landing")
    txns.join(manifest.selectExpr("file_name AS source_file", "delivery_week"), "source_file").write.partitionBy(
        "delivery_week").parquet(table)
    silver, held, cp = (os.path.join(scratch, p) for p in ("silver", "quarantine", "checkpoint"))
    run_twice(spark, manifest, landing,
              lambda: ingest.start_silver_ingest(spark, landing, ingest.stored_rows(spark, table), silver, held, cp))
    accepted = cleaning.to_silver(txns.where("source_file LIKE '%one.csv'"), keep=["source_file"])
    got = ingest.read_ingested_silver(spark, silver).collect()
    assert sort_rows(got) == sort_rows(accepted.collect()) and {r["banking_id"] for r in got} == {""}


def test_streaming_park_facts_equal_batch(spark, scratch):
    root, landing = os.path.join(scratch, "files"), os.path.join(scratch, "landing")
    manifest, txns = deliveries(spark, root)
    fact_root, cp = os.path.join(scratch, "facts"), os.path.join(scratch, "checkpoint")
    run_twice(spark, manifest, landing,
              lambda: facts.start_park_fact_stream(spark, landing, ingest.csv_rows(spark, root, accept_all=True), fact_root, cp))
    got = facts.read_park_facts(spark, fact_root)
    batch = marts.daily_park_facts(cleaning.stage_transactions(cleaning.to_silver(txns)), LOAD)
    assert sort_rows(got.drop("loaded_at").collect()) == sort_rows(batch.drop("loaded_at").collect())
    assert got.columns == batch.columns
    assert set(BRONZE_COLUMNS) <= set(txns.columns)


def _forget_last_commit(checkpoint):
    """Simulate a crash after a batch's writes but before its commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_batches_apply_once(spark, scratch):
    root, landing = os.path.join(scratch, "files"), os.path.join(scratch, "landing")
    manifest, txns = deliveries(spark, root)
    silver, held, cp = (os.path.join(scratch, p) for p in ("silver", "quarantine", "cp_silver"))
    fact_root, cp_facts = os.path.join(scratch, "facts"), os.path.join(scratch, "cp_facts")
    land(manifest, landing, "2024-01-15")
    land(manifest, landing, "2024-01-22")
    ingest.start_silver_ingest(spark, landing, ingest.csv_rows(spark, root), silver, held, cp).awaitTermination()
    facts.start_park_fact_stream(spark, landing, ingest.csv_rows(spark, root, accept_all=True), fact_root, cp_facts).awaitTermination()
    before_silver = sort_rows(ingest.read_ingested_silver(spark, silver).collect())
    before_facts = sort_rows(facts.read_park_facts(spark, fact_root).drop("loaded_at").collect())
    _forget_last_commit(cp)
    _forget_last_commit(cp_facts)
    ingest.start_silver_ingest(spark, landing, ingest.csv_rows(spark, root), silver, held, cp).awaitTermination()
    facts.start_park_fact_stream(spark, landing, ingest.csv_rows(spark, root, accept_all=True), fact_root, cp_facts).awaitTermination()
    assert sort_rows(ingest.read_ingested_silver(spark, silver).collect()) == before_silver
    assert sort_rows(facts.read_park_facts(spark, fact_root).drop("loaded_at").collect()) == before_facts


def _payments(times):
    """Made-up payments of terminal 1, received at these minutes of 8 January."""
    stamp = [(dt.datetime(2024, 1, 8) + dt.timedelta(minutes=m)).strftime("%d/%m/%Y %H:%M") for m in times]
    return [fixtures.row(k, "A", 1, when, "CARD", 1.0, 60, 60) for k, when in enumerate(stamp)]


def test_alerts_are_raised_cleared_and_corrected(spark, scratch):
    landing, found, cp = (os.path.join(scratch, p) for p in ("landing", "alerts", "checkpoint"))
    schema = fixtures.bronze(spark, []).schema

    def after(part, rows):
        fixtures.bronze(spark, rows).write.parquet(os.path.join(landing, f"part={part}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        alerts.start_alert_stream(spark, stream, found, cp).awaitTermination()
        return [(r.terminal_id, r.last_payment_at.minute, r.alert_at.hour * 60 + r.alert_at.minute, r.cleared_at and r.cleared_at.hour)
                for r in alerts.read_alerts(spark, found).collect()]

    other = fixtures.row(99, "A", 2, "08/01/2024 01:20", "CARD", 1.0, 60, 60)
    assert after(0, _payments((0, 10, 20, 30, 40, 50))) == []
    assert after(1, [other]) == []  # terminal 1 has been silent for exactly three times its longest silence
    assert after(2, [fixtures.row(98, "A", 2, "08/01/2024 01:21", "CARD", 1.0, 60, 60)]) == [(1, 50, 80, None)]
    assert after(3, _payments((120,))) == [(1, 50, 80, 2)]
    assert after(4, _payments((70, 95))) == []  # late payments show that it was not silent for so long


def test_missing_files_are_reported_until_they_come(spark, scratch):
    monday = dt.date(2024, 1, 8)
    files = [(f"{city}{week}{k}.csv", city, monday + dt.timedelta(days=7 * week), dt.datetime(2024, 1, 8 + 7 * week, hour), [])
             for city, week, k, hour in (("a", 0, 0, 7), ("b", 0, 0, 8), ("a", 1, 0, 6), ("a", 1, 1, 9), ("b", 2, 0, 7), ("a", 2, 0, 7))]
    manifest = spark.createDataFrame(files, fixtures.manifest(spark).schema)
    rows = fixtures.bronze(spark, [fixtures.row(k, "A", 1, "08/01/2024 00:00", "CARD", 1.0, 60, 60, source_file=name)
                                   for k, name in enumerate(["a00.csv", "a00.csv", "b00.csv", "a11.csv", "b20.csv", "a20.csv"])])
    path = {k: os.path.join(scratch, k) for k in ("files", "rows", "watch", "checkpoint")}
    for part in range(2):  # the later files first
        manifest.where(f"(delivery_week > DATE'2024-01-14') = {part == 0}").write.parquet(f"{path['files']}/part={part}")
        rows.where(f"system_id % 2 = {part}").write.parquet(f"{path['rows']}/part={part}")
        for query in missing.start_delivery_watch(*[spark.readStream.schema(t.schema).parquet(path[k]) for k, t in (("files", manifest), ("rows", rows))],
                                                  path["watch"], path["checkpoint"]):
            query.awaitTermination()
    want = {("b", 0): (8, 0), ("a", 1): (9, 1), ("b", 1): (None, 0)}
    got = missing.missing_deliveries(spark, path["watch"]).collect()
    assert {(r.city, (r.delivery_week - monday).days // 7): (r.filled_at and r.filled_at.hour, r.empty_files) for r in got} == want
    early = missing.missing_deliveries(spark, path["watch"], dt.datetime(2024, 1, 15, 7, 59))
    assert [r.city for r in early.collect()] == ["b"]
