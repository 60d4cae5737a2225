"""The batch jobs: Bronze to Silver, weekly report, star schema, refreshes.

Each job takes its inputs as DataFrames and its outputs as folders. Checks run
before anything is written; writes replace whole folders (or, for
partitioned tables, only the partitions written), so a rerun after a stop
converges to the same outputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import day_of_sql, report_week, week_start_sql
from kerbside.operators import cleaning, deliveries, marts, quality, terminals
from kerbside.schemas import PAYMENT_METHODS, SILVER_COLUMNS
from kerbside.sources import bronze as bronze_io, catalog, reports, silver as silver_io
from kerbside.sources.storage import is_done, mark_done, materialize, readable_table


class RowCountMismatch(RuntimeError):
    """A written table does not hold as many rows as its input."""


# Bronze to Silver.

def bronze_to_silver(spark: SparkSession, bronze: DataFrame, files: DataFrame, silver_path: str,
                     fmt: str = "parquet", by_week: bool = False,
                     before_write: Callable[[], None] = lambda: None) -> DataFrame:
    """Gate, then replace Silver at ``silver_path``; returns Silver read back.

    Every gate rule is evaluated before the write; when one fails the job
    raises and the earlier Silver stays as it was. Silver holds exactly one
    row per input row, which is verified after the write. ``before_write`` is
    called once the gate has passed.
    """
    _, rows = quality.quality_gate(bronze, files)
    before_write()
    silver_io.write_silver(cleaning.to_silver(bronze), silver_path, fmt, by_week=by_week)
    out = silver_io.read_silver(spark, silver_path, fmt)
    written = out.count()
    if written != rows:
        raise RowCountMismatch(f"Silver holds {written} rows for {rows} input rows")
    return out


def csv_folder_to_silver(spark: SparkSession, folder: str, silver_path: str, pattern: str = "*.csv") -> DataFrame:
    """Load every CSV file under ``folder``, at any depth, into Silver, stored as CSV with a header.

    Columns are found by each file's own header, in any order, and unknown ones are dropped. A file that lacks a
    standard column fails the gate, so nothing is written.
    """
    files = materialize(bronze_io.folder_headers(spark, folder, pattern), "headers")
    rows = bronze_io.read_delivered_csv(spark, folder, files, pattern=pattern)
    return bronze_to_silver(spark, rows, files, silver_path, "csv")


QUARANTINE_RULES = ["bad_header", "negative_value", "paid_over_total"]


def tag_row_rules(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Bronze rows with ``broken_rules``: the quarantine rules each row breaks.

    A row whose file is missing from the manifest or fails header validation
    breaks ``bad_header``. The manifest is joined by file name (one row per
    file).
    """
    checked = deliveries.header_validation(files).select(
        F.col("file_name").alias("source_file"), F.col("accepted").alias("_accepted"))
    typed = cleaning.conform_bronze(bronze, keep=["source_file"])
    rows = typed.join(checked, "source_file", "left")
    flags = F.array(
        F.when(~F.coalesce(F.col("_accepted"), F.lit(False)), F.lit("bad_header")),
        F.when(quality.negative_condition(quality.NON_NEGATIVE_COLUMNS), F.lit("negative_value")),
        F.when(quality.greater_condition("paid_duration", "total_duration"), F.lit("paid_over_total")),
    )
    return rows.select(*typed.columns, F.filter(flags, lambda x: x.isNotNull()).alias("broken_rules"))


@dataclass
class QuarantineResult:
    silver: DataFrame
    quarantine: DataFrame
    input_rows: int


def silver_with_quarantine(spark: SparkSession, bronze: DataFrame, files: DataFrame,
                           silver_path: str, quarantine_path: str) -> QuarantineResult:
    """Silver from rows passing the row rules; the rest set aside with reasons.

    The table-level rules (not empty, some row with an id) still stop the job
    before any write. Good plus quarantined rows equal the input, verified
    after the writes.
    """
    rules, extras = quality.rule_rows(cleaning.conform_bronze(bronze), [
        ("not_empty", "meter_txns", quality.not_empty()),
        ("any_ids", "meter_txns", quality.any_row_has_any(quality.BRONZE_ID_COLUMNS)),
    ], [F.count(F.lit(1)).alias("rows")])
    failed = [r for r in rules if r[2] != 0]
    if failed:
        raise quality.QualityGateError(failed)
    tagged = tag_row_rules(bronze, files)
    good = cleaning.to_silver(tagged.filter(F.size("broken_rules") == 0))
    silver_io.write_silver(good, silver_path)
    tagged.filter(F.size("broken_rules") > 0).write.mode("overwrite").parquet(quarantine_path)
    out = silver_io.read_silver(spark, silver_path)
    held = spark.read.parquet(quarantine_path)
    if out.count() + held.count() != extras["rows"]:
        raise RowCountMismatch("Silver plus quarantine does not equal the input row count")
    return QuarantineResult(out, held, int(extras["rows"]))


# Silver that holds one version of each transaction.

def merge_into_silver(spark: SparkSession, bronze: DataFrame, files: DataFrame, path: str) -> None:
    """Merge delivered rows into the Silver table at ``path``, which the first merge creates.

    Each transaction id keeps the version delivered last; rows without an id are all kept. The order of merges
    does not matter, and merging the same files again changes nothing. The table is partitioned by meter week.
    Of the weeks that no merged row belongs to or replaces a row of, only ids and delivery times are read.
    Weeks are swapped when all are written; Parquet folders have no atomic swap, so if the job dies in that
    moment, merge all files into a new table.
    """
    week, version = silver_io.WEEK_COLUMN, F.struct("delivered_at", "source_file")
    newest = deliveries.latest_versions(deliveries.with_delivery(bronze, files))
    new = materialize(silver_io.with_week(cleaning.to_silver(newest, keep=["delivered_at", "source_file"])), "delivered")
    if readable_table(spark, path):
        stored = silver_io.merged_rows(spark, path)
        met = materialize(stored.select("system_id", week, version.alias("old")).join(
            new.select("system_id", version.alias("new")), "system_id").selectExpr("system_id", week, "old > new AS stays"),
            "stored_versions")
        new = new.join(met.where("stays"), "system_id", "left_anti").select(*new.columns)
        touched = new.select(week).union(met.where("NOT stays").select(week)).distinct()
        # One row per week of the calendar.
        weeks = [r[0] for r in touched.collect()]
        again = new.where("system_id IS NULL").select("source_file", F.lit(True).alias("no_id")).distinct()
        kept = (stored.where(silver_io.in_weeks_sql(weeks))
                .join(new.select("system_id"), "system_id", "left_anti")
                .withColumn("no_id", F.col("system_id").isNull())
                .join(again, ["source_file", "no_id"], "left_anti").select(*new.columns))
        # Only weeks with rows are replaced, so each gets a blank row that readers skip: all its others may have moved.
        new = new.unionByName(kept).unionByName(touched, allowMissingColumns=True)
    (new.repartitionByRange(week, "system_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(week).parquet(path))


def withdraw_deliveries(spark: SparkSession, bronze: DataFrame, files: DataFrame, withdrawn: DataFrame, path: str,
                        facts_path: str, load_time: dt.datetime) -> DataFrame:
    """Take the files in ``withdrawn`` (file_name) back out of merged Silver at ``path`` and of its daily park facts.

    A transaction that they corrected returns to its latest other version, found in ``bronze``; one that only
    they held goes. Only the weeks that lose or regain a row are read and written. Returns each distinct Silver
    row whose number of copies changed, with the number before and after. Withdrawing again changes nothing.
    """
    week = silver_io.WEEK_COLUMN
    stored = silver_io.merged_rows(spark, path)
    names = withdrawn.select(F.col("file_name").alias("source_file")).distinct()
    gone = materialize(stored.join(names, "source_file", "left_semi").select("system_id", week), "withdrawn_rows")
    others = bronze.join(names, "source_file", "left_anti").join(gone.select("system_id"), "system_id", "left_semi").select(*bronze.columns)
    back = materialize(silver_io.with_week(cleaning.to_silver(
        deliveries.latest_versions(deliveries.with_delivery(others, files)), keep=["delivered_at", "source_file"])), "returned_rows")
    touched = gone.select(week).union(back.select(week)).distinct()
    # One row per week of the calendar.
    weeks = [r[0] for r in touched.collect()]
    before = stored.where(silver_io.in_weeks_sql(weeks))
    after = materialize(before.join(names, "source_file", "left_anti").select(*back.columns).unionByName(back), "rows_left")
    states = before.selectExpr(*SILVER_COLUMNS, "1L AS old", "0L AS new").unionByName(after.selectExpr(*SILVER_COLUMNS, "0L AS old", "1L AS new"))
    changes = materialize(states.groupBy(*SILVER_COLUMNS).agg(F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after")).where(
        "copies_before <> copies_after").select("copies_before", "copies_after", *SILVER_COLUMNS), "silver_changes")
    if weeks:
        _replace_weeks(after, weeks, path)
        write_park_facts(spark, path, facts_path, load_time, weeks)
    return changes


def _replace_weeks(rows: DataFrame, weeks: list[dt.date | None], path: str) -> None:
    """Replace these weeks of a week-partitioned table. Each gets a blank row that readers skip, as all its others may have gone."""
    week = silver_io.WEEK_COLUMN
    blank = rows.sparkSession.createDataFrame([(w,) for w in weeks], f"{week} date")
    (rows.unionByName(blank, allowMissingColumns=True).repartitionByRange(week, rows.columns[0]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(week).parquet(path))


def write_park_facts(spark: SparkSession, silver_path: str, facts_path: str, load_time: dt.datetime,
                     weeks: list[dt.date | None] | None = None) -> None:
    """Daily park facts of merged Silver, stored by week; given ``weeks``, only theirs are replaced."""
    silver = silver_io.merged_rows(spark, silver_path)
    if weeks is None:
        weeks = [r[0] for r in silver.select(silver_io.WEEK_COLUMN).distinct().collect()]
    rows = silver.where(silver_io.in_weeks_sql(weeks))
    facts = marts.daily_park_facts(cleaning.stage_transactions(rows), load_time)
    _replace_weeks(facts.withColumn(silver_io.WEEK_COLUMN, F.expr(week_start_sql("transaction_date"))), weeks, facts_path)


def read_park_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The daily park facts that ``write_park_facts`` stored."""
    return spark.read.parquet(facts_path).where("transaction_date IS NOT NULL").drop(silver_io.WEEK_COLUMN)


# Revenue ledger.

def close_books(spark: SparkSession, bronze: DataFrame, files: DataFrame, ledger_path: str, close: dt.date) -> DataFrame:
    """Post every month that ends by ``close`` (the first of a month) and is not in the ledger yet; returns the ledger.

    Posted months stay as they are, so closing again posts nothing twice. Of what was delivered before the new
    months, only the transactions that they bring again are read.
    """
    posted = spark.read.parquet(ledger_path).agg(F.max("posted_month")).first()[0] if readable_table(spark, ledger_path) else None
    rows = deliveries.with_delivery(bronze, files, "inner").where(F.col("delivered_at") < F.lit(close))
    if posted:
        since = F.add_months(F.lit(posted), 1)
        new, old = rows.where(F.col("delivered_at") >= since), rows.where(F.col("delivered_at") < since)
        rows = old.join(new.select("system_id"), "system_id", "left_semi").select(*rows.columns).unionByName(new)
    postings = deliveries.ledger_postings(rows)
    if posted:
        postings = postings.where(F.col("posted_month") > F.lit(posted))
    (postings.repartition("posted_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("posted_month").parquet(ledger_path))
    return spark.read.schema(postings.schema).parquet(ledger_path).select(*postings.columns)


# Weekly report.

def silver_to_weekly_report(spark: SparkSession, silver: DataFrame, reports_root: str,
                            as_of: dt.date) -> DataFrame:
    """Summarise last week, replace that week's folder, then publish the pointer.

    Returns the rows written; the file itself cannot tell an empty park name from a missing one.
    """
    monday, _ = report_week(as_of)
    summary = materialize(marts.weekly_summary(silver, as_of), "weekly_summary")
    name = reports.write_weekly(summary, reports_root, monday)
    reports.publish_latest(spark, reports_root, name)
    return reports.weekly_order(summary)


def weekly_backfill(spark: SparkSession, silver: DataFrame, reports_root: str) -> DataFrame:
    """Rebuild the report of every week in its own folder, as ``silver_to_weekly_report`` names and writes it.

    All weeks are summarised in one pass; the small result is then written
    week by week, several at once. Weeks without rows keep their folders, and
    the pointer stays. Returns the rows written.
    """
    rows = materialize(marts.weekly_backfill(silver), "weekly_backfill")
    _write_reports(rows, rows, reports_root)
    return rows


def _write_reports(rows: DataFrame, named: DataFrame, reports_root: str) -> None:
    """Replace the report folder of every week in ``named`` by its part of ``rows``."""
    weeks = [r[0] for r in named.select("week_start").distinct().collect()]
    with ThreadPoolExecutor(8) as writers:
        list(writers.map(lambda monday: reports.write_weekly(
            rows.where(F.col("week_start") == F.lit(monday)), reports_root, monday), weeks))


# Stands before every week that can have been reported.
NO_WEEK = dt.date(1900, 1, 1)


def replay_weekly_runs(spark: SparkSession, bronze: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Every Monday's 08:00 run of the period that ``bronze`` covers, each on what had been delivered by then.

    Returns the reports as sent. A run whose gate fails writes and sends nothing. Files are loaded by the first run
    that sees them and passes: Silver under ``root`` is partitioned by that Monday, so a run adds its new files
    to the rows before them instead of writing all again, and gates and reports take one scan each for all runs.
    After a stop, runs go on behind the week that the pointer names.
    """
    base = root.rstrip("/")
    silver_path, reports_root = f"{base}/silver", f"{base}/reports"
    monday_run = f"date_add({week_start_sql('CAST(delivered_at - INTERVAL 8 HOURS AS DATE)')}, 7)"
    files = files.selectExpr("*", f"{monday_run} AS seen_by")
    landed = materialize(bronze.join(files.selectExpr("file_name AS source_file", "seen_by"), "source_file")
                         .repartitionByRange("seen_by", "system_id"), "landed", "seen_by")
    gates = quality.gate_history(landed, files, "seen_by")
    silver = silver_io.with_week(cleaning.to_silver(landed, keep=["seen_by"]))
    summaries = materialize(marts.weekly_backfill(
        silver.where(f"seen_by <= date_add({silver_io.WEEK_COLUMN}, 7)")), "reports_as_sent")
    week, last = bronze.selectExpr(f"{week_start_sql(day_of_sql('meter_date'))} AS week").agg(
        F.min("week"), F.max("week")).first()
    reported, stored, sent = _last_reported(spark, reports_root), NO_WEEK, []
    while week and week <= last:
        run = week + dt.timedelta(days=7)
        failed = next((rules for seen_by, rules in reversed(gates) if seen_by <= run), ["not_empty"])
        if not failed:
            if week > reported:
                new = cleaning.to_silver(landed.where(F.col("seen_by").between(stored + dt.timedelta(days=1), run)),
                                         keep=["seen_by"])
                (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("seen_by").parquet(silver_path))
                name = reports.write_weekly(summaries.where(F.col("week_start") == F.lit(week)), reports_root, week)
                reports.publish_latest(spark, reports_root, name)
            stored = run
            sent.append(week)
        week = run
    return summaries.where(F.col("week_start").isin(sent))


def _last_reported(spark: SparkSession, reports_root: str) -> dt.date:
    """Monday of the week that the pointer names; ``NO_WEEK`` when there is no pointer."""
    try:
        return dt.datetime.strptime(reports.latest_folder(spark, reports_root)[5:13], "%d%m%Y").date()
    except deliveries.PointerError:
        return NO_WEEK


def restate_reports(sent: DataFrame, silver: DataFrame, reports_root: str) -> DataFrame:
    """Replace the folders of the weeks whose reports no longer match Silver; returns the parks that changed.

    ``sent`` holds the reports as sent. Other folders and the pointer stay as they are.
    """
    current = materialize(marts.weekly_backfill(silver), "current_reports")
    changed = materialize(marts.report_changes(sent, current), "changed_reports")
    _write_reports(current, changed, reports_root)
    return changed


# Star schema.

STAR_TABLES = ["dim_dates", "dim_parks", "dim_terminals", "daily_payment_facts",
               "daily_park_facts", "daily_terminal_facts"]


def terminal_history(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Write the terminal dimension with history and the daily terminal fact by version; returns the fact with the texts.

    The tables are ``terminal_versions`` and ``daily_version_facts`` under ``path``; a rerun replaces them.
    """
    moments = materialize(terminals.versioned_moments(staged), "terminal_moments")
    written = {}
    for name, table in (("terminal_versions", terminals.terminal_versions(moments)), ("daily_version_facts", terminals.version_facts(moments))):
        table.write.mode("overwrite").parquet(f"{path}/{name}")
        written[name] = spark.read.parquet(f"{path}/{name}")
    keys = [*terminals.TERMINAL, "valid_from"]
    return written["daily_version_facts"].join(written["terminal_versions"], keys).select(
        "transaction_date", *keys, "valid_to", *terminals.TERMINAL_TEXTS, "total_revenue", "total_transactions")


def recover_transactions(spark: SparkSession, silver: DataFrame, path: str, load_time: dt.datetime) -> DataFrame:
    """Write staging and the daily park facts with the payments whose missing codes can be told from their terminal's others.

    The tables are ``staged_transactions`` and ``daily_park_facts`` under ``path``. Returns the Silver rows
    without codes, with those found and whether they were.
    """
    found = materialize(terminals.with_recovered_codes(silver), "recovered_codes")
    staged = cleaning.stage_transactions(silver.unionByName(found.where("recovered").drop("recovered")))
    staged.write.mode("overwrite").parquet(f"{path}/staged_transactions")
    marts.daily_park_facts(spark.read.parquet(f"{path}/staged_transactions"), load_time).write.mode("overwrite").parquet(
        f"{path}/daily_park_facts")
    return found


def build_star_schema(spark: SparkSession, silver: DataFrame, load_time: dt.datetime) -> dict[str, DataFrame]:
    """Staging, spine, dimensions and facts over one Silver.

    The daily partial aggregate is materialised once in the shared
    checkpoint folder; every mart rolls up from it.
    """
    staged = cleaning.stage_transactions(silver)
    partials = materialize(marts.daily_partials(staged), "daily_partials")
    return {**marts.star_schema(staged, partials, load_time), "daily_partials": partials}


def silver_to_star_schema(spark: SparkSession, silver_path: str, root: str, load_time: dt.datetime,
                          fmt: str = "parquet") -> DataFrame:
    """Register Silver, publish staging and spine views, replace the six marts, test them.

    One load time stamps every table of the run. The 22 model tests run on
    the written tables and are reported, never raised.
    """
    silver = catalog.register_table(spark, "silver", silver_path, fmt, schema=silver_io.SILVER_SCHEMA)
    models = build_star_schema(spark, silver, load_time)
    staged = catalog.publish_view(models["staged_transactions"], "staged_transactions")
    catalog.publish_view(models["date_spine"], "date_spine")
    written = {name: catalog.publish_table(models[name], name, f"{root.rstrip('/')}/{name}")
               for name in STAR_TABLES}
    return quality.model_checks({"staged_transactions": staged, **written}, partials=models["daily_partials"])


class ModelTestError(RuntimeError):
    """A table of the star schema fails one of its declared tests."""


CONFORMED_KEYS = ["transaction_date", "park_id", "terminal_id", "park_name", "terminal_description", "address",
                  "zone_name", "circuit_type"]


def conformed_star_schema(spark: SparkSession, silver: DataFrame, root: str, load_time: dt.datetime) -> dict[str, DataFrame]:
    """The star schema with one row per transaction, park and terminal, so that all its declared tests pass.

    ``silver`` holds one version of each transaction. Rows without a time, amount, park name or terminal
    description, or with an unknown payment method, go to ``set_aside`` with their reasons. Writes that table
    and the six marts under ``root`` and returns them; a failed test raises.
    """
    needed = ["terminal_timestamp", "amount", "park_name", "terminal_description"]
    reasons = F.array_compact(F.array(
        *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in needed],
        F.when(~F.col("payment_method").isin(PAYMENT_METHODS), F.lit("unknown payment_method"))))
    staged = materialize(cleaning.stage_transactions(silver).withColumn("reasons", reasons), "staged")
    good = staged.where(F.size("reasons") == 0).drop("reasons")
    partials = materialize(marts.conformed_partials(good), "conformed_partials")
    models = marts.star_schema(good, partials, load_time)
    models["daily_terminal_facts"] = marts.facts_from(partials, CONFORMED_KEYS, load_time)
    models["set_aside"] = staged.where(F.size("reasons") > 0)
    written = {}
    for name in [*STAR_TABLES, "set_aside"]:
        path = f"{root.rstrip('/')}/{name}"
        models[name].write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    failed = quality.model_checks({"staged_transactions": good, **written}).where("NOT passed").collect()
    if failed:
        raise ModelTestError(", ".join(f"{r['test']} on {r['model']}.{r['column_name']}" for r in failed))
    return written


def weekly_scheduled_run(spark: SparkSession, bronze: DataFrame, files: DataFrame, root: str,
                         as_of: dt.date, load_time: dt.datetime) -> DataFrame:
    """The Monday run: Silver with its gate, weekly report and pointer, star schema, read-back.

    Silver is written partitioned by meter week, so the report reads only
    the reported week. Outputs live under ``root``. Each stage records which run (the
    reported week and the exact input) wrote its outputs last, so a rerun after a stop
    resumes where it stopped, while another week or changed input is gated and computed afresh.
    """
    base = root.rstrip("/")
    silver_path, reports_root = f"{base}/silver", f"{base}/reports"
    monday, _ = report_week(as_of)
    run = f"{monday:%Y%m%d}-{_content_id(bronze)}-{_content_id(files)}"
    if not is_done(spark, base, "silver", run):
        bronze_to_silver(spark, bronze, files, silver_path, by_week=True,
                         before_write=lambda: mark_done(spark, base, "silver", ""))
        mark_done(spark, base, "silver", run)
    if not is_done(spark, base, "report", run):
        mark_done(spark, base, "report", "")
        silver_to_weekly_report(spark, silver_io.read_silver_weeks(spark, silver_path, [monday]), reports_root, as_of)
        mark_done(spark, base, "report", run)
    if not is_done(spark, base, "star_schema", run):
        mark_done(spark, base, "star_schema", "")
        silver_to_star_schema(spark, silver_path, f"{base}/star", load_time).collect()
        mark_done(spark, base, "star_schema", run)
    _, report = reports.read_latest(spark, reports_root)
    return report


def _content_id(df: DataFrame) -> str:
    """A number for the rows of ``df`` in any order: how many there are, and the sum of their hashes."""
    row = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    return f"{rows}-{total or 0}"


# Incremental refresh of the terminal fact.

def _terminal_facts_for(bronze: DataFrame, load_time: dt.datetime) -> DataFrame:
    staged = cleaning.stage_transactions(cleaning.to_silver(bronze))
    return marts.daily_terminal_facts(staged, load_time)


def _write_days(facts: DataFrame, table_path: str) -> None:
    (facts.repartition("transaction_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("transaction_date").parquet(table_path))


def read_terminal_fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The day-partitioned terminal fact table, columns in their published order."""
    return spark.read.parquet(table_path).select(*marts.TERMINAL_FACT_KEYS, *marts.FACT_MEASURES, "loaded_at")


def build_terminal_fact_table(spark: SparkSession, bronze: DataFrame, files: DataFrame, table_path: str,
                              history_path: str, load_time: dt.datetime) -> None:
    """Build the terminal fact from the rows of the given files.

    ``history_path`` then holds the rows as Silver, by load and meter week, and the log of the files applied.
    """
    silver = silver_io.with_week(cleaning.to_silver(bronze)).withColumn("load", F.lit(0))
    (silver.repartitionByRange(silver_io.WEEK_COLUMN, "system_id").write.mode("overwrite")
     .partitionBy("load", silver_io.WEEK_COLUMN).parquet(f"{history_path}/rows"))
    _write_days(_terminal_facts_for(bronze, load_time), table_path)
    files.select("file_name", F.lit(0).alias("load")).distinct().write.mode("overwrite").parquet(f"{history_path}/files")


def refresh_terminal_fact_table(spark: SparkSession, bronze: DataFrame, files: DataFrame, table_path: str,
                                history_path: str, load_time: dt.datetime) -> DataFrame:
    """Apply newly delivered files, recomputing only the days their rows touch.

    ``bronze`` holds at least the rows of the new files; files already in the log are skipped. The new
    rows are stored as one more load, then the touched days are recomputed from the stored weeks that hold
    them, and every other day keeps its rows and load time. The log is appended last, so after a stop
    before it the next run replaces the unfinished load.
    """
    applied = spark.read.parquet(f"{history_path}/files")
    load = (applied.agg(F.max("load")).first()[0] or 0) + 1
    new_files = materialize(files.select("file_name").distinct().join(applied, "file_name", "left_anti"), "new_files")
    new_rows = bronze.join(new_files.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")
    silver_io.write_silver(cleaning.to_silver(new_rows), f"{history_path}/rows/load={load}", by_week=True)
    added = spark.read.parquet(f"{history_path}/rows").where(F.col("load") == load)
    # Weeks and days: bounded by the time span, not by the number of rows.
    weeks = [r[0] for r in added.select(silver_io.WEEK_COLUMN).distinct().collect() if r[0]]
    if weeks:
        touched = marts.dated_staging(cleaning.stage_transactions(added)).select("transaction_date").distinct()
        staged = cleaning.stage_transactions(silver_io.read_silver_weeks(spark, f"{history_path}/rows", weeks))
        facts = marts.daily_terminal_facts(staged, load_time)
        _write_days(facts.join(F.broadcast(touched), "transaction_date", "left_semi"), table_path)
    new_files.select("file_name", F.lit(load).alias("load")).write.mode("append").parquet(f"{history_path}/files")
    return read_terminal_fact_table(spark, table_path)
