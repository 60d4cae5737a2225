"""Data-quality rules and the gate that guards the Silver write.

Each rule yields one result row ``(rule, table_name, failures, passed)``.
All row-level rules on one table are evaluated in a single aggregation, so a
check suite costs one scan of its input instead of one probe per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions import normalize_category, parse_day_first
from kerbside.operators.cleaning import conform_bronze, to_silver
from kerbside.schemas import (
    BRONZE_HEADER,
    PAYMENT_MAPPING,
    PAYMENT_METHODS,
    SILVER_COLUMNS,
)

RULE_COLUMNS = ["rule", "table_name", "failures", "passed"]


class QualityGateError(RuntimeError):
    """Raised when a gate rule fails; names every failed rule."""

    def __init__(self, failed: Sequence[tuple[str, str, int]]):
        self.failed = list(failed)
        names = ", ".join(f"{rule} on {table} ({n} failures)" for rule, table, n in failed)
        super().__init__(f"quality gate failed: {names}")


# Aggregate builders: each returns an aggregate Column counting failures.

def not_empty() -> Column:
    """1 when the table has no row, else 0."""
    return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))


def any_row_has_any(cols: Iterable[str]) -> Column:
    """1 when no row has any of ``cols`` present, else 0."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return F.when(F.count_if(cond) > 0, F.lit(0)).otherwise(F.lit(1))


def any_row_has_all(cols: Iterable[str]) -> Column:
    """1 when no row has all of ``cols`` present, else 0."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return F.when(F.count_if(cond) > 0, F.lit(0)).otherwise(F.lit(1))


def negative_condition(cols: Iterable[str]) -> Column:
    """True when any of ``cols`` is below 0; NULL values break nothing."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def greater_condition(a: str, b: str) -> Column:
    """True when both are present and ``a`` exceeds ``b``."""
    return F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) > F.col(b))


def non_negative(cols: Iterable[str]) -> Column:
    """Rows with any of ``cols`` below 0."""
    return F.count_if(negative_condition(cols))


def not_greater(a: str, b: str) -> Column:
    """Rows where ``a`` exceeds ``b``, both present."""
    return F.count_if(greater_condition(a, b))


def forbidden_values(col: Column | str, values: Sequence[str]) -> Column:
    """Rows whose value is one of ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_if(c.isin(*values))


def lacks_names(header: Column | str, required: Sequence[str]) -> Column:
    """True when an array of names misses any of ``required`` (case-sensitive)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.size(F.array_except(F.array(*[F.lit(n) for n in required]), h)) > 0


def exists(df: DataFrame, condition: str | Column) -> bool:
    """Whether any row meets ``condition``; stops at the first match."""
    return not df.filter(condition).isEmpty()


def rule_table(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate aggregate rules in one pass; one result row per rule, in order."""
    agg = df.agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(table_name).alias("table_name"),
            F.col(f"_r{i}").cast("long").alias("failures"),
        )
        for i, (name, _) in enumerate(rules)
    ])
    out = agg.select(F.inline(rows))
    return out.select(*out.columns, (F.col("failures") == 0).alias("passed"))


# Rule suites.

BRONZE_ID_COLUMNS = ["system_id", "park_code", "meter_code"]
SILVER_ID_COLUMNS = ["system_id", "park_code", "terminal_code"]
NON_NEGATIVE_COLUMNS = ["amount", "total_duration", "paid_duration", "free_duration"]


def bronze_rules() -> list[tuple[str, Column]]:
    """Row rules on typed Bronze (meter_txns)."""
    silver_method = normalize_category("payment_mean", PAYMENT_MAPPING)
    return [
        ("not_empty", not_empty()),
        ("any_ids", any_row_has_any(BRONZE_ID_COLUMNS)),
        ("non_negative", non_negative(NON_NEGATIVE_COLUMNS)),
        ("paid_not_over_total", not_greater("paid_duration", "total_duration")),
        ("no_raw_methods", forbidden_values(silver_method, list(PAYMENT_MAPPING))),
    ]


def ingest_checks(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Bronze input checks: one row per rule, Bronze rules in one scan.

    ``has_columns`` counts delivered files whose header lacks a standard name.
    """
    rules = bronze_rules()
    txn = rule_table(conform_bronze(bronze), "meter_txns", rules)
    hdr = rule_table(files, "meter_files",
                     [("has_columns", F.count_if(lacks_names("header", BRONZE_HEADER)))])
    order = ["not_empty", "has_columns", "any_ids", "non_negative",
             "paid_not_over_total", "no_raw_methods"]
    both = txn.unionByName(hdr)
    rank = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule"))
    return both.orderBy(rank).select(*RULE_COLUMNS)


def silver_output_checks(silver: DataFrame) -> DataFrame:
    """Silver output checks: column list and order, not empty, some row with all ids."""
    columns_ok = 0 if list(silver.columns) == SILVER_COLUMNS else 1
    rules = [("columns_equal", F.lit(columns_ok))]
    rules += [("not_empty", not_empty())]
    if columns_ok == 0 or set(SILVER_ID_COLUMNS) <= set(silver.columns):
        rules.append(("all_ids", any_row_has_all(SILVER_ID_COLUMNS)))
    else:
        rules.append(("all_ids", F.lit(1)))
    return rule_table(silver, "silver", rules)


def rule_rows(df: DataFrame, rules: Sequence[tuple[str, str, Column]],
              extra: Sequence[Column] = ()) -> tuple[list[tuple[str, str, int]], dict]:
    """Evaluate (rule, table, aggregate) triples in one scan and fetch the result.

    ``extra`` aggregates (aliased) come back in the returned dict. The
    result is one row, so fetching it to the driver is bounded.
    """
    row = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)], *extra).first()
    found = [(rule, table, int(row[f"_r{i}"])) for i, (rule, table, _) in enumerate(rules)]
    extras = {k: v for k, v in row.asDict().items() if not k.startswith("_r")}
    return found, extras


def gate_rules(bronze: DataFrame, files: DataFrame) -> tuple[list[tuple[str, str, int]], int]:
    """All input and Silver output rules, with the Bronze row count.

    Silver is a row-for-row projection of Bronze, so its rules are evaluated
    in the same single scan of Bronze: its row count is Bronze's, its ids are
    Bronze's system_id, park_code and meter_code, and its column list is
    checked on the Silver schema. A second scan covers the file manifest.
    """
    columns_ok = 0 if list(to_silver(bronze.limit(0)).columns) == SILVER_COLUMNS else 1
    bronze = conform_bronze(bronze)
    rules = [(r, "meter_txns", e) for r, e in bronze_rules()]
    rules += [
        ("columns_equal", "silver", F.lit(columns_ok)),
        ("not_empty", "silver", not_empty()),
        ("all_ids", "silver", any_row_has_all(BRONZE_ID_COLUMNS)),
    ]
    found, extras = rule_rows(bronze, rules, [F.count(F.lit(1)).alias("rows")])
    hdr, _ = rule_rows(files, [("has_columns", "meter_files",
                                F.count_if(lacks_names("header", BRONZE_HEADER)))])
    order = ["not_empty", "has_columns", "any_ids", "non_negative", "paid_not_over_total",
             "no_raw_methods"]
    ingest = sorted([r for r in found if r[1] != "silver"] + hdr, key=lambda r: order.index(r[0]))
    return ingest + [r for r in found if r[1] == "silver"], int(extras["rows"])


def quality_gate(bronze: DataFrame, files: DataFrame) -> tuple[list[tuple[str, str, int]], int]:
    """Evaluate the input and output checks; raise naming every failed rule.

    Returns the (rule, table, failures) rows and the input row count when all
    pass. The checks are aggregates, so the outcome does not depend on row
    order or partitioning.
    """
    rows, count = gate_rules(bronze, files)
    failed = [r for r in rows if r[2] != 0]
    if failed:
        raise QualityGateError(failed)
    return rows, count


# Rules that one row meets for the whole table; failures of all other rules add up.
PRESENCE_RULES = {"not_empty", "any_ids", "all_ids"}


def gate_history(bronze: DataFrame, files: DataFrame, period: str) -> list[tuple[dt.date, list[str]]]:
    """Per value of ``period``, in order: the gate rules that all input up to it fails.

    Each period is checked once and the counts are carried on, so gating every run of a year costs one scan. Both
    inputs carry ``period``, a date; the result has one entry for each.
    """
    rules = bronze_rules() + [("all_ids", any_row_has_all(BRONZE_ID_COLUMNS))]
    rows = conform_bronze(bronze, keep=[period]).groupBy(period).agg(*[e.alias(rule) for rule, e in rules])
    headers = files.groupBy(period).agg(F.count_if(lacks_names("header", BRONZE_HEADER)).alias("has_columns"))
    failures = {rule: int(rule in PRESENCE_RULES) for rule in [r for r, _ in rules] + ["has_columns"]}
    history = []
    for found in rows.join(headers, period, "full").orderBy(period).collect():
        for rule, so_far in failures.items():
            if found[rule] is not None:
                failures[rule] = min(so_far, found[rule]) if rule in PRESENCE_RULES else so_far + found[rule]
        history.append((found[period], [rule for rule, n in failures.items() if n]))
    return history


# Declared model tests.

def _test_row(model: str, column: str, test: str, failures_sql: str) -> str:
    return f"struct('{model}' AS model, '{column}' AS column_name, '{test}' AS test, " \
           f"CAST({failures_sql} AS BIGINT) AS failures)"


def not_null_counts(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """not_null tests: NULL rows per column, all columns in one pass."""
    rows = ", ".join(_test_row(model, c, "not_null", f"count_if({c} IS NULL)") for c in cols)
    return df.agg(F.expr(f"array({rows}) AS _t")).selectExpr("inline(_t)")


def unique_failures(df: DataFrame, model: str, col: str) -> DataFrame:
    """unique test: distinct non-NULL values occurring more than once."""
    dup = df.filter(f"{col} IS NOT NULL").groupBy(col).count().filter("count > 1")
    return dup.agg(F.expr(f"{_test_row(model, col, 'unique', 'count(1)')} AS _t")).selectExpr("_t.*")


def accepted_values_failures(df: DataFrame, model: str, col: str, values: Sequence[str]) -> DataFrame:
    """accepted_values test: distinct non-NULL values outside ``values``."""
    allowed = ", ".join(f"'{v}'" for v in values)
    bad = df.filter(f"{col} IS NOT NULL AND {col} NOT IN ({allowed})").select(col).distinct()
    return bad.agg(F.expr(f"{_test_row(model, col, 'accepted_values', 'count(1)')} AS _t")).selectExpr("_t.*")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.selectExpr(f"{pk} AS _pk").filter("_pk IS NOT NULL").distinct()
    return child.filter(f"{fk} IS NOT NULL").join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def relationships_failures(child: DataFrame, model: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """relationships test: child rows whose non-NULL key is absent from the parent."""
    return orphans(child, fk, parent, pk).agg(
        F.expr(f"{_test_row(model, fk, 'relationships', 'count(1)')} AS _t")).selectExpr("_t.*")


def staged_not_null_from_partials(partials: DataFrame) -> DataFrame:
    """The staging not_null tests from the daily partial aggregate, exactly.

    Staging rows missing an id, a valid time or an amount are counted in the
    partials as rows minus ids, rows without a date, and rows minus amounts.
    """
    model = "staged_transactions"
    rows = ", ".join([
        _test_row(model, "system_id", "not_null", "coalesce(sum(rows - ids), 0)"),
        _test_row(model, "terminal_timestamp", "not_null",
                  "coalesce(sum(CASE WHEN transaction_date IS NULL THEN rows ELSE 0 END), 0)"),
        _test_row(model, "amount", "not_null", "coalesce(sum(rows - amounts), 0)"),
    ])
    return partials.agg(F.expr(f"array({rows}) AS _t")).selectExpr("inline(_t)")


def model_checks(models: dict[str, DataFrame], partials: DataFrame | None = None) -> DataFrame:
    """The 22 declared tests over staging, the dimensions and the facts.

    ``models`` maps model names (staged_transactions, dim_parks, dim_terminals,
    dim_dates, daily_payment_facts, daily_park_facts, daily_terminal_facts) to
    their DataFrames. With the daily ``partials`` the staging not_null tests
    read them instead of scanning staging. Failures are reported, never raised.
    """
    m = models
    staged = m["staged_transactions"]
    staged_nulls = (staged_not_null_from_partials(partials) if partials is not None else
                    not_null_counts(staged, "staged_transactions", ["system_id", "terminal_timestamp", "amount"]))
    parts = [
        staged_nulls,
        unique_failures(staged.select("system_id"), "staged_transactions", "system_id"),
        not_null_counts(m["dim_parks"], "dim_parks", ["park_id", "park_name"]),
        unique_failures(m["dim_parks"], "dim_parks", "park_id"),
        not_null_counts(m["dim_terminals"], "dim_terminals",
                        ["terminal_pk", "terminal_id", "park_id", "terminal_description"]),
        unique_failures(m["dim_terminals"], "dim_terminals", "terminal_pk"),
        relationships_failures(m["dim_terminals"], "dim_terminals", "park_id", m["dim_parks"], "park_id"),
        not_null_counts(m["dim_dates"], "dim_dates", ["date_id"]),
        unique_failures(m["dim_dates"], "dim_dates", "date_id"),
        not_null_counts(m["daily_payment_facts"], "daily_payment_facts",
                        ["transaction_date", "payment_method"]),
        accepted_values_failures(m["daily_payment_facts"], "daily_payment_facts",
                                 "payment_method", PAYMENT_METHODS),
        not_null_counts(m["daily_park_facts"], "daily_park_facts", ["transaction_date", "park_id"]),
        not_null_counts(m["daily_terminal_facts"], "daily_terminal_facts",
                        ["transaction_date", "terminal_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.selectExpr("model", "column_name", "test", "failures", "failures = 0 AS passed")


# Profiles of Bronze defects.

def null_counts(df: DataFrame) -> DataFrame:
    """NULL rows per column and the table's row count, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_rows"))
        for i, c in enumerate(cols)
    ])
    return agg.select(F.inline(rows), F.col("_total").cast("long").alias("total_rows"))


def duplicate_keys(bronze: DataFrame, key: str = "system_id",
                   ignore: Sequence[str] = ("source_file",)) -> DataFrame:
    """Keys in more than one row, with row count and distinct contents.

    Contents compare every column except ``ignore``, NULLs included. Repeated
    keys are found first, shuffling only the key; then only their rows are compared whole.
    """
    from kerbside.sources.storage import materialize

    content = [c for c in bronze.columns if c not in ignore]
    keyed = bronze.filter(F.col(key).isNotNull())
    repeated = materialize(keyed.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                           .filter(F.col("occurrences") > 1), "repeated_keys")
    rows = keyed.join(repeated.select(key), key, "left_semi")
    versions = rows.select(*content).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, key).select(
        F.col(key), F.col("occurrences").cast("long"), F.col("versions").cast("long"))


def unaccepted_values(silver: DataFrame, col: str = "payment_mean",
                      accepted: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Non-NULL values outside the accepted set, with their row counts."""
    return (silver.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
            .groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("rows")))


def exact_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Whole rows (every column equal, NULLs equal) that occur more than once.

    Rows are first counted by a fingerprint, shuffling only the fingerprint;
    those whose fingerprint repeats are then grouped by their full content.
    """
    from kerbside.sources.storage import materialize

    cols = bronze.columns
    fingerprint = F.xxhash64(*[F.col(c) for c in cols]).alias("_h")
    repeated = materialize(bronze.select(fingerprint).groupBy("_h").count().filter(F.col("count") > 1).select("_h"),
                           "repeated_rows")
    rows = bronze.select("*", fingerprint).join(repeated, "_h", "left_semi").drop("_h")
    grouped = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1).select(
        "system_id", "source_file", "meter_date", "amount", F.col("copies").cast("long"))


ROW_RULES = ["negative_value", "paid_over_total", "no_ids", "bad_meter_date"]


def row_rule_names(time_col: str = "meter_date") -> Column:
    """Array of the row rules a Bronze row breaks, in rule order."""
    no_ids = (F.col("system_id").isNull() & F.col("park_code").isNull()
              & F.col("meter_code").isNull())
    bad_date = F.col(time_col).isNotNull() & parse_day_first(time_col).isNull()
    checks = [
        ("negative_value", negative_condition(NON_NEGATIVE_COLUMNS)),
        ("paid_over_total", greater_condition("paid_duration", "total_duration")),
        ("no_ids", no_ids),
        ("bad_meter_date", bad_date),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def row_rule_violations(bronze: DataFrame) -> DataFrame:
    """One row per (Bronze row, broken rule), for tracing failures to files."""
    typed = conform_bronze(bronze, keep=["source_file"])
    broken = typed.select("*", row_rule_names().alias("_rules")).filter(F.size("_rules") > 0)
    return broken.select(
        F.explode("_rules").alias("rule"), "source_file", "system_id", "meter_date",
        "amount", "total_duration", "paid_duration")


# Profiles.

FREQUENT_SHARE = 0.01


def frequent_values(bronze: DataFrame, share: float = FREQUENT_SHARE, tracked: int = 10_000) -> DataFrame:
    """The values that hold at least ``share`` of all rows, per column, with about how many rows they hold.

    One pass keeps a frequent-items sketch of at most ``tracked`` values per column, whatever the number of
    distinct ones. Counts may be too high by 3.5 rows in ``tracked``, never too low, so no frequent value is
    missed. NULL is no value. Doubles are shown as their shortest decimal text.
    """
    most = int(1 / share) + 2
    names = bronze.columns
    found = bronze.agg(F.count("*").alias("total rows"), *[F.expr(f"approx_top_k(`{c}`, {most}, {tracked})").alias(c) for c in names])
    lists = []
    for field in bronze.schema.fields:
        text = "CAST(x.item AS STRING)"
        if isinstance(field.dataType, T.DoubleType):
            text = rf"regexp_replace(CAST(CAST({text} AS DECIMAL(38,12)) AS STRING), '(\\.[0-9]+?)0*$', '$1')"
        lists.append(f"transform(`{field.name}`, x -> struct('{field.name}' AS column_name, {text} AS value, x.count AS approx_rows))")
    return found.selectExpr("`total rows`", f"inline(concat({', '.join(lists)}))").filter(
        f"value IS NOT NULL AND approx_rows >= {share} * `total rows`").drop("total rows")
