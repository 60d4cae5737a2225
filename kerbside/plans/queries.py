"""Named queries over a folder of meter tables.

Each query takes a Spark session and the folder holding ``meter_txns``,
``meter_files`` and ``report_pointers`` as Parquet, and returns a DataFrame.
Queries that publish files write them to a fresh folder under the cluster's
shared checkpoint folder (see ``kerbside.sources.storage``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import (
    cents_sql,
    day_of_sql,
    duration_label,
    normalize_category,
    previous_week_start_sql,
    stable_code_sql,
    town_of_sql,
    week_label_sql,
    whole_minutes,
)
from kerbside.functions import report_week
from kerbside.operators import analytics, cleaning, deliveries, marts, quality, terminals
from kerbside.schemas import PAYMENT_MAPPING, SILVER_COLUMNS
from kerbside.plans import jobs
from kerbside.sources import tables
from kerbside.sources.storage import materialize, run_folder

log = logging.getLogger(__name__)

# Run date the weekly queries report on when the session does not set
# ``kerbside.as_of``: its previous week is 10 to 16 June 2024.
DEFAULT_AS_OF = dt.date(2024, 6, 19)
AS_OF_CONF = "kerbside.as_of"
LOAD_TIME_CONF = "kerbside.load_time"


def as_of_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The run date: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def load_time(spark: SparkSession, at: dt.datetime | str | None = None) -> dt.datetime:
    """One load time for a run: the argument, else the session setting, else now."""
    if at is None:
        at = spark.conf.get(LOAD_TIME_CONF, None) or dt.datetime.now().replace(microsecond=0)
    return dt.datetime.fromisoformat(at) if isinstance(at, str) else at


# Bronze to Silver.

def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every delivered row: renamed, typed, labelled, normalised."""
    return cleaning.to_silver(tables.meter_txns(spark, data_dir))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter, server and end times parsed from day-first text; NULL when invalid."""
    return cleaning.parsed_times(tables.meter_txns(spark, data_dir))


def stable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable code of the town in every distinct park name."""
    names = tables.meter_txns(spark, data_dir).select("park_name").filter(
        F.col("park_name").isNotNull()).distinct()
    town = town_of_sql("park_name")
    return names.selectExpr("park_name", f"{town} AS town", f"{stable_code_sql(town)} AS code")


def week_bounds(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Reported week, its end, the next Monday and the folder label per run date.

    Rows cover the given run date and every meter day in the data.
    """
    day = as_of_date(spark, as_of)
    days = cleaning.parsed_times(tables.meter_txns(spark, data_dir)).select(
        F.col("meter_day").alias("as_of")).filter(F.col("as_of").isNotNull())
    run = spark.range(1).select(F.lit(day).alias("as_of"))
    dates = days.unionByName(run).distinct()
    start = previous_week_start_sql("as_of")
    return dates.selectExpr(
        "as_of",
        f"{start} AS week_start",
        f"date_add({start}, 6) AS week_end",
        f"date_add({start}, 7) AS next_start",
        f"{week_label_sql(start)} AS folder_name",
    )


def duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stay length in seconds with whole minutes and its label."""
    txns = tables.meter_txns(spark, data_dir)
    seconds = txns.select(F.explode(F.array("total_duration", "paid_duration")).alias("seconds")).distinct()
    return seconds.select(
        F.col("seconds").cast("int"),
        whole_minutes("seconds").cast("long").alias("minutes"),
        duration_label("seconds").alias("label"),
    )


def normalized_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payment text, its Silver value and how many rows carry it."""
    counts = tables.meter_txns(spark, data_dir).groupBy(F.col("payment_mean").alias("raw")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.select("raw", normalize_category("raw", PAYMENT_MAPPING).alias("normalized"), "rows")


def display_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver content with NULL placeholders, Silver column names kept."""
    return cleaning.to_display_export(silver_transactions(spark, data_dir))


# Weekly report.

def weekly_summary(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What each park name earned in the week before the run date's week."""
    return marts.weekly_summary(silver_transactions(spark, data_dir), as_of_date(spark, as_of))


def shifted_week_summary(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """The weekly summary over Tuesday to Monday, for comparison with old reports."""
    return marts.shifted_week_summary(silver_transactions(spark, data_dir), as_of_date(spark, as_of))


# Star schema.

def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging of Silver: parsed times, decimal amounts, rows with all ids."""
    return cleaning.stage_transactions(silver_transactions(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last transaction day."""
    return marts.date_spine(staged_transactions(spark, data_dir))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the date spine."""
    return marts.dim_dates(date_spine(spark, data_dir))


def dim_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park dimension: distinct park id and name pairs, with the load time."""
    return marts.dim_parks(staged_transactions(spark, data_dir), load_time(spark))


def dim_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal dimension: distinct attribute combinations per terminal key."""
    return marts.dim_terminals(staged_transactions(spark, data_dir), load_time(spark))


def daily_payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and payment method: count, total and mean amount, mean stay."""
    return marts.daily_payment_facts(staged_transactions(spark, data_dir))


def daily_park_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and park: revenue, counts, value per transaction, mean stays."""
    return marts.daily_park_facts(staged_transactions(spark, data_dir), load_time(spark))


def daily_terminal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and terminal: the park-fact measures with the terminal's attributes."""
    return marts.daily_terminal_facts(staged_transactions(spark, data_dir), load_time(spark))


def star_models(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Staging, spine, dimensions and facts from one materialised partial aggregate.

    The partial aggregate is returned too, under ``daily_partials``.
    """
    staged = staged_transactions(spark, data_dir)
    partials = materialize(marts.daily_partials(staged), "daily_partials")
    return {**marts.star_schema(staged, partials, load_time(spark, at)), "daily_partials": partials}


# Quality.

def ingest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bronze input checks, one row per rule."""
    return quality.ingest_checks(tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir))


def silver_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver output checks, one row per rule."""
    return quality.silver_output_checks(silver_transactions(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All input and output checks; raises naming every failed rule."""
    txns = tables.clean_txns(spark, data_dir)
    rows, _ = quality.quality_gate(txns, tables.clean_files(spark, data_dir))
    return spark.createDataFrame(
        [(r, t.replace("meter_", "clean_"), n, n == 0) for r, t, n in rows],
        "rule string, table_name string, failures bigint, passed boolean")


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 declared tests over staging, dimensions and facts."""
    m = star_models(spark, data_dir)
    return quality.model_checks(m, partials=m["daily_partials"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows per Bronze column, with the table's row count."""
    return quality.null_counts(tables.meter_txns(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids in more than one Bronze row, with rows and versions."""
    return quality.duplicate_keys(tables.meter_txns(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payment methods other than Card and Coins, with row counts."""
    return quality.unaccepted_values(silver_transactions(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal-dimension rows whose park is absent from the park dimension."""
    staged = staged_transactions(spark, data_dir)
    stamp = load_time(spark)
    terms = marts.dim_terminals(staged, stamp)
    parks = marts.dim_parks(staged, stamp)
    return quality.orphans(terms, "park_id", parks, "park_id").select(
        "terminal_pk", "terminal_id", "park_id")


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Bronze row and row rule it breaks, with its file."""
    return quality.row_rule_violations(tables.meter_txns(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows delivered more than once with identical content."""
    return quality.exact_duplicate_rows(tables.meter_txns(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that dominate each Bronze column, with about how many rows hold them."""
    return quality.frequent_values(tables.meter_txns(spark, data_dir))


# Reconciliation and reporting.

def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily park facts against the sum of their terminal facts."""
    m = star_models(spark, data_dir)
    return analytics.fact_reconciliation(m["daily_park_facts"], m["daily_terminal_facts"])


def weekly_daily_reconciliation(spark: SparkSession, data_dir: str,
                                as_of: dt.date | str | None = None) -> DataFrame:
    """The weekly report against the daily park facts of the same week."""
    day = as_of_date(spark, as_of)
    silver = silver_transactions(spark, data_dir)
    weekly = marts.weekly_summary(silver, day)
    facts = marts.daily_park_facts(cleaning.stage_transactions(silver), load_time(spark))
    start, end = report_week(day)
    return analytics.weekly_daily_reconciliation(weekly, facts, start, end)


def idle_park_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine days on which a park recorded no transaction."""
    m = star_models(spark, data_dir)
    active = m["daily_partials"].filter("transaction_date IS NOT NULL").selectExpr(
        "park_id", "transaction_date AS date_day")
    return analytics.idle_park_days(active, m["dim_parks"], m["date_spine"])


def terminal_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal keys with more than one dimension row."""
    return analytics.terminal_attribute_conflicts(dim_terminals(spark, data_dir))


def park_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park codes seen under several exact name texts."""
    return analytics.park_name_variants(tables.meter_txns(spark, data_dir))


def park_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and name pairs whose code is not the town's stable code."""
    return analytics.park_code_mismatches(tables.meter_txns(spark, data_dir))


def park_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns sharing their stable park code with another town."""
    return analytics.park_code_collisions(tables.meter_txns(spark, data_dir))


def card_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-network ids seen on more than one transaction id."""
    return analytics.card_id_reuse(tables.meter_txns(spark, data_dir))


def zone_circuit_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and activity per zone colour and circuit."""
    return analytics.zone_circuit_daily_revenue(daily_terminal_facts(spark, data_dir))


def revenue_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday versus weekend revenue per park."""
    m = star_models(spark, data_dir)
    return analytics.revenue_by_day_type(m["daily_park_facts"], m["dim_dates"])


def monthly_park_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, transactions and payment mix per park."""
    return analytics.monthly_park_revenue(daily_park_facts(spark, data_dir))


def hourly_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per park, ISO weekday and hour."""
    return analytics.hourly_transaction_profile(staged_transactions(spark, data_dir))


def top_terminals_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-earning terminals of each park in each week."""
    return analytics.top_terminals_weekly(daily_terminal_facts(spark, data_dir))


def park_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per park with the previous week's and the change."""
    return analytics.park_revenue_trend(daily_park_facts(spark, data_dir))


def approx_active_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct terminals per park and week."""
    return analytics.approx_active_terminals(silver_transactions(spark, data_dir))


def approx_paid_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of paid minutes per park and week."""
    return analytics.approx_paid_minutes_quantiles(silver_transactions(spark, data_dir))


def park_weekly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid hours sold per park and week against the hours its terminals were active."""
    weeks = materialize(analytics.terminal_weeks(staged_transactions(spark, data_dir)), "terminal_weeks")
    return analytics.park_weekly_utilisation(weeks)


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most paid stays running at once in each park on each day; a re-sent ticket counts once."""
    return analytics.peak_occupancy(merged_staging(spark, data_dir))


def weekly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each park's expected revenue next week, beside forecasts and results of the last eight weeks.

    Logs how the forecasts did in those weeks against repeating the week before.
    """
    facts = materialize(daily_park_facts(spark, data_dir), "daily_park_facts")
    weeks = materialize(analytics.forecast_weeks(facts), "forecast_weeks")
    log.info("squared error over that of repeating the week before: %s", analytics.forecast_error(weeks))
    return weeks.drop("previous_revenue")


def unusual_park_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a park took far more or less than on the same weekday of the eight weeks before."""
    m = star_models(spark, data_dir)
    return analytics.unusual_park_days(m["daily_park_facts"], m["date_spine"])


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, park, zone and circuit, with all subtotals."""
    return analytics.revenue_subtotals(daily_terminal_facts(spark, data_dir))


def monthly_active_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct terminals per park and month, merged from stored daily sketches."""
    sketches = materialize(analytics.daily_terminal_sketches(silver_transactions(spark, data_dir)), "terminal_sketches")
    return analytics.active_terminals(sketches)


# Terminals over time.

def terminal_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a terminal took no payment for far longer than is usual for it."""
    return terminals.terminal_outages(materialize(terminals.silences(staged_transactions(spark, data_dir)), "silences"))


def revenue_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the park's other terminals took during each outage, beside the equally long time before."""
    outages = materialize(terminal_outages(spark, data_dir), "outages")
    return terminals.revenue_during_outages(outages, merged_staging(spark, data_dir))


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily terminal revenue under the description, address, zone and circuit valid at the time."""
    return jobs.terminal_history(spark, merged_staging(spark, data_dir), run_folder(spark, "terminal_history"))


def recovered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without a park or terminal code, with the codes found from the terminal's other payments."""
    found = jobs.recover_transactions(spark, silver_transactions(spark, data_dir), run_folder(spark, "recovered"), load_time(spark))
    return found.selectExpr(
        "system_id", "terminal_description", "park_code AS park_id", "terminal_code AS terminal_id", "recovered",
        f"{day_of_sql('terminal_date')} AS transaction_date", f"{cents_sql('amount')} AS amount")


# Deliveries and pointers.

def deliveries_after_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered file, the report in force when it landed and what that report missed of it."""
    return deliveries.deliveries_after_report(tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir),
                                              tables.report_pointers(spark, data_dir))


def file_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header against the 21 required names."""
    return deliveries.header_validation(tables.meter_files(spark, data_dir))


def pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every write of the latest-report pointer, validated."""
    return deliveries.pointer_audit(tables.report_pointers(spark, data_dir))


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week the pointer in force names; raises on a bad pointer."""
    return deliveries.pointer_in_force(tables.report_pointers(spark, data_dir))


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The park summary of the week the pointer in force names."""
    pointer = deliveries.pointer_in_force(tables.report_pointers(spark, data_dir), check_sunday=False)
    monday = pointer.first()["week_start"]
    return marts.summarize_week(silver_transactions(spark, data_dir), monday)


def unreported_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with transactions that no readable pointer named."""
    audit = deliveries.pointer_audit(tables.report_pointers(spark, data_dir))
    return deliveries.unreported_weeks(tables.meter_txns(spark, data_dir), audit)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing after their week's Monday 08:00 run, per week and park."""
    return deliveries.late_arrivals(tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, meter-time range and bad rows."""
    return deliveries.file_load_report(tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir))


def merged_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with re-sent transactions resolved to their latest delivery.

    Only rows with a transaction id meet the file manifest; rows without one
    are all kept as they are.
    """
    txns = tables.meter_txns(spark, data_dir)
    keyed = deliveries.with_delivery(txns.filter("system_id IS NOT NULL"), tables.meter_files(spark, data_dir))
    latest = deliveries.latest_versions(keyed).drop("delivered_at")
    return latest.unionByName(txns.filter("system_id IS NULL"))


def merged_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging with each re-sent transaction once."""
    return cleaning.stage_transactions(cleaning.to_silver(merged_bronze(spark, data_dir)))


# Deliveries before this time build the tables that later ones are merged into.
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def _delivered_before(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """The files delivered before ``cutoff``, and their names as ``source_file``."""
    at = (cutoff or DEFAULT_CUTOFF).isoformat(sep=" ")
    early = tables.meter_files(spark, data_dir).filter(f"delivered_at < TIMESTAMP_NTZ'{at}'")
    return early, early.select(F.col("file_name").alias("source_file"))


def withdraw_deliveries(spark: SparkSession, data_dir: str, delivery_week: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The Silver rows that go and return when the files of ``delivery_week`` are taken back."""
    base = run_folder(spark, "withdraw_deliveries")
    txns, files = tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir)
    jobs.merge_into_silver(spark, txns, files, f"{base}/silver")
    jobs.write_park_facts(spark, f"{base}/silver", f"{base}/daily_park_facts", load_time(spark))
    return jobs.withdraw_deliveries(spark, txns, files, files.filter(F.col("delivery_week") == F.lit(delivery_week)),
                                    f"{base}/silver", f"{base}/daily_park_facts", load_time(spark))


def monthly_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park revenue as booked month by month; the books are closed at ``DEFAULT_CUTOFF`` and again when all files are in."""
    path = run_folder(spark, "revenue_ledger")
    txns, files = tables.meter_txns(spark, data_dir), tables.meter_files(spark, data_dir)
    last = files.agg(F.add_months(F.trunc(F.max("delivered_at"), "month"), 1)).first()[0] or DEFAULT_CUTOFF.date()
    for close in sorted({min(DEFAULT_CUTOFF.date(), last), last}):
        ledger = jobs.close_books(spark, txns, files, path, close)
    return ledger


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly park revenue changes caused by re-sent corrections."""
    everything = silver_transactions(spark, data_dir)
    merged = cleaning.to_silver(merged_bronze(spark, data_dir))
    return deliveries.correction_impact(everything, merged)


# Jobs that publish files; each run writes under a fresh folder of its own.


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Bronze-to-Silver job: gate, then replace Silver; raises on a failed rule."""
    path = run_folder(spark, "bronze_to_silver") + "/silver"
    return jobs.bronze_to_silver(spark, tables.clean_txns(spark, data_dir),
                                 tables.clean_files(spark, data_dir), path)


def silver_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze-to-Silver that sets bad rows aside with their reasons; returns Silver."""
    base = run_folder(spark, "silver_with_quarantine")
    result = jobs.silver_with_quarantine(spark, tables.meter_txns(spark, data_dir),
                                         tables.meter_files(spark, data_dir),
                                         f"{base}/silver", f"{base}/quarantine")
    return result.silver


def silver_to_weekly_report(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """The weekly Gold job: summary written to its week folder, then the pointer."""
    root = run_folder(spark, "weekly_report")
    return jobs.silver_to_weekly_report(spark, silver_transactions(spark, data_dir), root,
                                        as_of_date(spark, as_of))


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week's park summary, written one folder per week."""
    root = run_folder(spark, "weekly_backfill")
    return jobs.weekly_backfill(spark, silver_transactions(spark, data_dir), root)


def weekly_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly report as its Monday run sent it, from the files delivered by then."""
    return jobs.replay_weekly_runs(spark, tables.clean_txns(spark, data_dir), tables.clean_files(spark, data_dir),
                                   run_folder(spark, "weekly_runs"))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park figures that late files changed after their report was sent; the reports are replaced."""
    root, txns = run_folder(spark, "restated_runs"), tables.clean_txns(spark, data_dir)
    sent = jobs.replay_weekly_runs(spark, txns, tables.clean_files(spark, data_dir), root)
    return jobs.restate_reports(sent, cleaning.to_silver(txns), f"{root}/reports")


def conformed_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily terminal facts of a star schema that passes all its declared tests."""
    silver = cleaning.to_silver(merged_bronze(spark, data_dir))
    written = jobs.conformed_star_schema(spark, silver, run_folder(spark, "conformed_star"), load_time(spark))
    return written["daily_terminal_facts"].select(*jobs.CONFORMED_KEYS, *marts.FACT_MEASURES)


def weekly_scheduled_run(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """The Monday run end to end; raises when the Silver gate fails."""
    root = run_folder(spark, "scheduled_run")
    return jobs.weekly_scheduled_run(spark, tables.clean_txns(spark, data_dir),
                                     tables.clean_files(spark, data_dir), root,
                                     as_of_date(spark, as_of), load_time(spark))


def incremental_fact_refresh(spark: SparkSession, data_dir: str,
                             cutoff: dt.datetime | None = None) -> DataFrame:
    """Terminal facts built from files before ``cutoff``, then refreshed with the rest."""
    base = run_folder(spark, "incremental_fact_refresh")
    txns = tables.meter_txns(spark, data_dir)
    early, names = _delivered_before(spark, data_dir, cutoff)
    table, history = f"{base}/daily_terminal_facts", f"{base}/history"
    jobs.build_terminal_fact_table(spark, txns.join(names, "source_file", "left_semi"), early, table, history,
                                   load_time(spark) - dt.timedelta(days=1))
    return jobs.refresh_terminal_fact_table(spark, txns, tables.meter_files(spark, data_dir), table, history,
                                            load_time(spark))
