"""Delivered files, re-sent rows and the latest-report pointer.

Operators that relate payment rows to the file that brought them (by
``source_file`` = ``file_name``), resolve re-sent transactions to their latest
version, and audit the pointer a weekly run publishes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import cents_sql, day_of_sql, exact_amount, exact_amount_sql, parse_day_first, week_start_sql
from kerbside.operators.cleaning import to_silver
from kerbside.operators.quality import row_rule_names
from kerbside.schemas import BRONZE_HEADER

# Folder label of a reported week: Monday and Sunday as DDMMYYYY.
FOLDER_PATTERN = r"^week_([0-9]{8})_([0-9]{8})/\\z"


class PointerError(RuntimeError):
    """The latest-report pointer is missing or malformed."""


# File headers.

def header_validation(files: DataFrame, required: Sequence[str] = BRONZE_HEADER) -> DataFrame:
    """Per file: missing and extra names, whether the order differs, accepted."""
    std = F.array(*[F.lit(n) for n in required])
    header = F.col("header")
    missing = F.filter(std, lambda x: ~F.array_contains(header, x))
    extra = F.filter(header, lambda x: ~F.array_contains(std, x))
    in_file_order = F.filter(header, lambda x: F.array_contains(std, x))
    in_std_order = F.filter(std, lambda x: F.array_contains(header, x))
    return files.select(
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        (in_file_order != in_std_order).alias("reordered"),
        (F.size(missing) == 0).alias("accepted"),
    )


def accepted_files(files: DataFrame, required: Sequence[str] = BRONZE_HEADER) -> DataFrame:
    """Manifest rows of files whose header carries every required name."""
    std = F.array(*[F.lit(n) for n in required])
    return files.filter(F.size(F.array_except(std, F.col("header"))) == 0)


# Report pointer.

def parse_pointer_sql(body: str, check_sunday: bool = True) -> dict[str, str]:
    """SQL parsing a pointer body: validity, folder name, week start and end.

    Valid means a JSON object whose ``folder_name`` is text of the form
    ``week_DDMMYYYY_DDMMYYYY/`` naming a real Monday and (when
    ``check_sunday``) the Sunday six days later. Extra keys and white space
    are allowed.
    """
    v = f"try_parse_json({body})"
    is_object = f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"
    field = f"try_variant_get({v}, '$.folder_name', 'variant')"
    is_text = f"coalesce(schema_of_variant({field}) = 'STRING', false)"
    name = f"try_variant_get({v}, '$.folder_name', 'string')"
    shaped = f"coalesce({name} RLIKE '{FOLDER_PATTERN}', false)"
    monday = f"try_to_date(regexp_extract({name}, '{FOLDER_PATTERN}', 1), 'ddMMyyyy')"
    sunday = f"try_to_date(regexp_extract({name}, '{FOLDER_PATTERN}', 2), 'ddMMyyyy')"
    ok = f"{is_object} AND {is_text} AND {shaped} AND coalesce(weekday({monday}) = 0, false)"
    if check_sunday:
        ok = f"{ok} AND coalesce({sunday} = date_add({monday}, 6), false)"
    return {
        "valid": f"({ok})",
        "folder_name": f"CASE WHEN {ok} THEN {name} END",
        "week_start": f"CASE WHEN {ok} THEN {monday} END",
        "week_end": f"CASE WHEN {ok} THEN {sunday} END",
    }


def pointer_audit(pointers: DataFrame) -> DataFrame:
    """Every pointer write: validity, week named, rerun number, and the one in force."""
    p = parse_pointer_sql("body")
    parsed = pointers.selectExpr("written_at", f"{p['valid']} AS valid",
                                 f"{p['folder_name']} AS folder_name", f"{p['week_start']} AS week_start")
    latest = pointers.agg(F.max("written_at")).scalar()
    valid = parsed.filter("valid").select(
        "written_at",
        F.row_number().over(Window.partitionBy("week_start").orderBy("written_at"))
        .cast("int").alias("write_number"))
    out = parsed.join(valid, "written_at", "left")
    return out.select("written_at", "valid", "folder_name", "week_start", "write_number",
                      (F.col("written_at") == latest).alias("in_force"))


def pointer_in_force(pointers: DataFrame, check_sunday: bool = True) -> DataFrame:
    """The pointer with the latest write time, validated; raises when unusable.

    Earlier pointers are ignored even when the latest is bad.
    """
    latest = pointers.agg(F.max("written_at")).scalar()
    p = parse_pointer_sql("body", check_sunday)
    row = pointers.filter(F.col("written_at") == latest).selectExpr(
        "written_at", "body", f"{p['valid']} AS valid", f"{p['folder_name']} AS folder_name",
        f"{p['week_start']} AS week_start", f"{p['week_end']} AS week_end")
    found = row.collect()
    if not found:
        raise PointerError("no report pointer has been written")
    r = found[0]
    if r["body"] is None:
        raise PointerError(f"report pointer written at {r['written_at']} is empty")
    if not r["valid"]:
        raise PointerError(
            f"report pointer written at {r['written_at']} does not name a report week: {r['body']!r}")
    return row.select("folder_name", "week_start", "week_end", "written_at")


def unreported_weeks(bronze: DataFrame, audit: DataFrame) -> DataFrame:
    """Weeks holding valid meter times that no valid pointer ever named."""
    weeks = (bronze.selectExpr(f"{week_start_sql(day_of_sql('meter_date'))} AS week_start")
             .filter("week_start IS NOT NULL")
             .groupBy("week_start").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    reported = audit.filter("valid").select("week_start").distinct()
    return weeks.join(reported, "week_start", "left_anti")


def as_of(events: DataFrame, time: str, changes: DataFrame, since: str) -> DataFrame:
    """``events`` with ``since``: the latest change at or before each event's ``time``, NULL when there is none.

    Within a day, events and changes are put in order together. What an earlier day leaves in force is carried
    over from a table with one row per day, so no task orders more than a day's rows.
    """
    marks = changes.select(F.col(since).alias("at"), F.col(since)).unionByName(
        events.select(F.struct(*events.columns).alias("event"), F.col(time).alias("at")), allowMissingColumns=True).withColumn(
        "day", F.to_date("at"))
    in_day = marks.withColumn("own", F.max(since).over(Window.partitionBy("day").orderBy("at")))
    # One row per day of the calendar.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("day").agg(F.max(since).alias("last")).select("day", F.max("last").over(earlier).alias("carried"))
    return in_day.filter("event IS NOT NULL").join(carried, "day", "left").select("event.*", F.coalesce("own", "carried").alias(since))


def deliveries_after_report(bronze: DataFrame, files: DataFrame, pointers: DataFrame) -> DataFrame:
    """Each file with the report in force when it landed, and how much of the file that report's weeks missed.

    The report is the one that the last pointer written by then names; if that pointer is not valid, no earlier
    one stands in for it and the figures are NULL. A file's rows count when they belong to the reported week or
    an earlier one. They are summed per file and week before they meet the files.
    """
    week = week_start_sql(day_of_sql("meter_date"))
    weeks = bronze.selectExpr("source_file AS file_name", "amount", f"{week} AS row_week").filter("row_week IS NOT NULL").groupBy(
        "file_name", "row_week").agg(F.count("*").alias("rows"), F.expr(f"sum({exact_amount_sql('amount')}) AS revenue"))
    named = pointer_audit(pointers).selectExpr("written_at AS pointer_written_at", "week_start")
    landed = as_of(files.select("file_name", "delivered_at"), "delivered_at",
                   pointers.select(F.col("written_at").alias("pointer_written_at")), "pointer_written_at")
    missed = landed.join(named, "pointer_written_at", "left").join(weeks, "file_name", "left").groupBy(
        "file_name", "delivered_at", "pointer_written_at", "week_start").agg(
        F.expr("sum(IF(row_week <= week_start, rows, 0L)) AS rows"), F.expr("sum(IF(row_week <= week_start, revenue, 0)) AS revenue"))
    return missed.selectExpr(
        "file_name", "delivered_at", "pointer_written_at", "week_start", "IF(week_start IS NULL, NULL, coalesce(rows, 0L)) AS missed_rows",
        "IF(week_start IS NULL, NULL, CAST(round(coalesce(revenue, 0), 2) AS DOUBLE)) AS missed_revenue")


# Rows and their files.

def with_delivery(bronze: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Bronze rows with their file's landing time, joined on the file name.

    A row whose file is missing from the manifest keeps a NULL landing time
    (``how="left"``). The manifest has one row per file; adaptive execution
    broadcasts it while it is small and else splits a file that holds many rows.
    """
    f = files.select(F.col("file_name").alias("source_file"), "delivered_at")
    return bronze.join(f, "source_file", how)


def late_arrivals(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Rows landing at or after the Monday 08:00 run after their week, per week and park.

    Rows are first reduced to one partial row per (file, week, park), so only
    those partials meet the file manifest; lateness depends only on the
    file's landing time and the week.
    """
    week = week_start_sql(day_of_sql("meter_date"))
    partial = (bronze.selectExpr("source_file", "park_code", "amount", f"{week} AS week_start")
               .groupBy("source_file", "week_start", "park_code")
               .agg(F.expr("count(1) AS rows"), F.expr(f"sum({exact_amount_sql('amount')}) AS amount")))
    f = files.select(F.col("file_name").alias("source_file"), "delivered_at")
    deadline = "to_timestamp_ntz(date_add(week_start, 7)) + INTERVAL 8 HOURS"
    late = (partial.join(f, "source_file")
            .selectExpr("*", f"{deadline} AS _deadline")
            .filter("week_start IS NOT NULL AND delivered_at >= _deadline"))
    # Whole days between two zone-free times; late rows are never negative.
    delay = "timestampdiff(DAY, _deadline, delivered_at)"
    agg = late.groupBy("week_start", "park_code").agg(
        F.expr("sum(rows) AS late_rows"),
        F.expr("sum(amount) AS _amount"),
        F.expr(f"max({delay}) AS max_delay_days"),
    )
    return agg.selectExpr("week_start", "park_code", "CAST(late_rows AS BIGINT) AS late_rows",
                          "CAST(round(_amount, 2) AS DOUBLE) AS late_amount",
                          "CAST(max_delay_days AS INT) AS max_delay_days")


def file_load_report(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows, meter-time range and rows breaking a row rule.

    Rows are aggregated per file before joining the manifest, so only one
    row per file is shuffled into the join.
    """
    ts = parse_day_first("meter_date")
    per_file = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_meter_ts"),
        F.max(ts).alias("last_meter_ts"),
        F.count_if(F.size(row_rule_names()) > 0).alias("bad_rows"),
    )
    j = files.select("file_name", "delivered_at").join(
        per_file.withColumnRenamed("source_file", "file_name"), "file_name", "left")
    return j.select(
        "file_name", "delivered_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "first_meter_ts", "last_meter_ts",
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"),
    )


def latest_versions(rows: DataFrame, key: str = "system_id",
                    order: Sequence[str] = ("delivered_at", "source_file")) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order``; NULL keys all kept.

    The pick is ``max`` over a struct led by the ordering columns; the rest
    of the row, in column order with NULL lowest, breaks any remaining tie,
    so it is deterministic. Spark pre-aggregates ``max`` per task, so a key
    repeated across a large share of the rows never lands whole in one task.
    Keys seen once are their own latest version, so only rows of repeated
    keys are compared. Applying it again changes nothing.
    """
    from kerbside.sources.storage import materialize

    rest = [c for c in rows.columns if c not in (key, *order)]
    keyed = rows.filter(F.col(key).isNotNull())
    unkeyed = rows.filter(F.col(key).isNull())

    def pick(df: DataFrame) -> DataFrame:
        best = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
        return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in (*order, *rest)]).select(*rows.columns)

    repeated = materialize(keyed.groupBy(key).count().filter(F.col("count") > 1).select(key), "repeated_keys")
    once = keyed.join(repeated, key, "left_anti").select(*rows.columns)
    return once.unionByName(pick(keyed.join(repeated, key, "left_semi"))).unionByName(unkeyed)


def merge_resent(existing: DataFrame, incoming: DataFrame, key: str = "system_id") -> DataFrame:
    """Upsert delivered rows into a table by ``key``, keeping the latest version.

    Both sides carry ``delivered_at`` and ``source_file``. The result does not
    depend on the order deliveries are merged in, and merging the same rows
    again changes nothing.
    """
    both = existing.unionByName(incoming)
    keyed = latest_versions(both.filter(F.col(key).isNotNull()), key)
    unkeyed = both.filter(F.col(key).isNull())
    return keyed.unionByName(unkeyed)


def ledger_postings(delivered: DataFrame) -> DataFrame:
    """Revenue per park and month of payment, posted in the month in which the file with it, or a correction, arrived.

    ``delivered`` holds Bronze rows with the ``delivered_at`` of their files. Of the versions of a transaction
    that arrive in one month the latest counts. It is posted then, and taken back in the month that brings the
    next one, so a month's postings depend on nothing delivered later, and all of them add up to the revenue
    over the latest versions. Rows that the daily facts leave out post nothing, but they do take back.
    """
    known = delivered.filter("system_id IS NOT NULL AND delivered_at IS NOT NULL").withColumn(
        "booking", F.struct("system_id", F.trunc("delivered_at", "month").alias("posted_month")))
    last = latest_versions(known, "booking").select("*", "booking.posted_month")
    versions = to_silver(last, keep=["posted_month"]).selectExpr(
        "system_id", "posted_month", "park_code AS park_id", "terminal_code", f"trunc({day_of_sql('terminal_date')}, 'month') AS revenue_month",
        f"coalesce({cents_sql('amount')}, 0) AS amount",
    ).withColumn("replaced", F.lead("posted_month").over(Window.partitionBy("system_id").orderBy("posted_month")))
    entries = versions.filter("park_id IS NOT NULL AND terminal_code IS NOT NULL AND revenue_month IS NOT NULL").selectExpr(
        "park_id", "revenue_month", "inline(array(struct(posted_month, amount, 1L AS transactions), "
                                    "struct(replaced AS posted_month, -amount AS amount, -1L AS transactions)))")
    return entries.filter("posted_month IS NOT NULL").groupBy("park_id", "revenue_month", "posted_month").agg(
        F.sum("amount").cast("decimal(30,2)").alias("amount"), F.sum("transactions").alias("transactions")).filter(
        "amount <> 0 OR transactions <> 0").withColumn("is_adjustment", F.expr("posted_month > revenue_month"))


def weekly_park_revenue(silver: DataFrame) -> DataFrame:
    """Rows and exact revenue in cents per (week of terminal_date, park_code)."""
    week = week_start_sql(day_of_sql("terminal_date"))
    dated = silver.selectExpr("park_code", "amount", f"{week} AS week_start").filter("week_start IS NOT NULL")
    return dated.groupBy("week_start", "park_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.round(F.sum(exact_amount("amount")), 2).alias("revenue"))


def correction_impact(all_rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Weekly park revenue with every delivered version against the merged table."""
    a = weekly_park_revenue(all_rows).select("week_start", "park_code", F.col("rows").alias("all_rows"),
                                             F.col("revenue").alias("_all"))
    m = weekly_park_revenue(merged).select(F.col("week_start").alias("_w"), F.col("park_code").alias("_p"),
                                           F.col("rows").alias("_m_rows"), F.col("revenue").alias("_merged"))
    cond = (F.col("week_start") == F.col("_w")) & F.col("park_code").eqNullSafe(F.col("_p"))
    j = a.join(m, cond, "left")
    zero = F.lit(0).cast("decimal(38,2)")
    diff = F.coalesce(F.col("_all"), zero) - F.coalesce(F.col("_merged"), zero)
    merged_rows = F.coalesce(F.col("_m_rows"), F.lit(0)).cast("long")
    changed = (~F.col("_all").eqNullSafe(F.col("_merged"))) | (F.col("all_rows") != merged_rows)
    return j.filter(changed).select(
        "week_start", "park_code", "all_rows", merged_rows.alias("merged_rows"),
        F.col("_all").cast("double").alias("all_revenue"),
        F.col("_merged").cast("double").alias("merged_revenue"),
        diff.cast("double").alias("difference"))
