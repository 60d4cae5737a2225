"""Weekly Gold summary and the star schema: date spine, dimensions, daily facts.

All aggregations are plain ``groupBy().agg()``: Spark pre-aggregates on the
map side, so a park holding a large share of rows still ships one partial row
per task and key. Money is summed exactly (see ``kerbside.functions.money``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import (
    aliased,
    day_of_sql,
    day_sequence_sql,
    day_type_sql,
    exact_amount_sql,
    iso_weekday_sql,
    ratio_half_up_sql,
    report_week,
    week_label_sql,
    week_start_sql,
)

WEEKLY_OUTPUT = [
    "park", "total_revenue_eur", "total_transactions", "avg_transaction_value_eur",
    "avg_paid_duration_mins", "card_transactions", "coin_transactions",
]

# Partial sums of the weekly report, finished by ``_finish_weekly``.
WEEKLY_AGGREGATES = [
    f"sum({exact_amount_sql('amount')}) AS _revenue",
    "count(amount) AS _amounts",
    "count(terminal_code) AS total_transactions",
    "sum(paid_duration_in_mins) AS _paid_sum",
    "count(paid_duration_in_mins) AS _paid_n",
    "count_if(payment_mean = 'Card') AS card_transactions",
    "count_if(payment_mean = 'Coins') AS coin_transactions",
]


def _aggs(exprs: list[str]):
    return [F.expr(e) for e in exprs]


def _finish_weekly(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.selectExpr(
        *keys,
        "CAST(round(_revenue, 2) AS DOUBLE) AS total_revenue_eur",
        "CAST(total_transactions AS BIGINT) AS total_transactions",
        aliased(f"CAST({ratio_half_up_sql('_revenue', '_amounts', 2)} AS DOUBLE)",
                "avg_transaction_value_eur"),
        aliased(f"CAST({ratio_half_up_sql('_paid_sum', '_paid_n', 0)} AS DOUBLE)",
                "avg_paid_duration_mins"),
        "CAST(card_transactions AS BIGINT) AS card_transactions",
        "CAST(coin_transactions AS BIGINT) AS coin_transactions",
    )


def weekly_order(df: DataFrame) -> DataFrame:
    """Report order: revenue descending, then park name (NULLs last in both)."""
    return df.orderBy(F.col("total_revenue_eur").desc_nulls_last(), F.col("park").asc_nulls_last())


def summarize_week(silver: DataFrame, monday: dt.date, shift_days: int = 0) -> DataFrame:
    """Per exact park text: the weekly measures over the week from ``monday``.

    Rows count when their parsed terminal_date falls on ``monday`` + shift to
    ``monday`` + shift + 6. The test is one comparison of week starts, so the
    time text is parsed once per row.
    """
    day = day_of_sql("terminal_date")
    shifted = f"date_sub({day}, {shift_days})" if shift_days else day
    rows = silver.filter(f"{week_start_sql(shifted)} = DATE'{monday.isoformat()}'")
    return weekly_order(_finish_weekly(rows.groupBy("park").agg(*_aggs(WEEKLY_AGGREGATES)), ["park"]))


def weekly_summary(silver: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What each park earned in the Monday-to-Sunday week before ``as_of``'s week.

    Revenue is the exact sum rounded half up to cents; the transaction count
    counts present terminal codes; means skip NULLs; card and coin counts take
    the exact normalised texts. Ordered by revenue descending, then park.
    """
    monday, _ = report_week(as_of)
    return summarize_week(silver, monday)


def shifted_week_summary(silver: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The weekly summary over Tuesday to the following Monday.

    This is the window a Monday-morning run selects when it compares dates
    against week bounds that still carry the clock time; kept to reproduce
    reports made that way.
    """
    monday, _ = report_week(as_of)
    return summarize_week(silver, monday, shift_days=1)


def weekly_backfill(silver: DataFrame) -> DataFrame:
    """The weekly summary for every week of history, per (week_start, park)."""
    dated = silver.selectExpr("*", aliased(week_start_sql(day_of_sql("terminal_date")), "week_start"))
    agg = dated.filter("week_start IS NOT NULL").groupBy("week_start", "park").agg(*_aggs(WEEKLY_AGGREGATES))
    out = _finish_weekly(agg, ["week_start", "park"])
    return out.selectExpr("week_start", aliased(week_label_sql("week_start"), "folder_name"), *WEEKLY_OUTPUT)


def report_changes(sent: DataFrame, current: DataFrame) -> DataFrame:
    """Parks whose figures in a weekly report are not those of ``current``, or which only one of the two has.

    Both are laid out as by ``weekly_backfill``; a missing park name is a park of its own.
    """
    figures = F.struct(*WEEKLY_OUTPUT[1:])
    both = sent.select("week_start", "park", figures.alias("was")).unionByName(
        current.select("week_start", "park", figures.alias("is")), allowMissingColumns=True)
    return both.groupBy("week_start", "park").agg(F.max("was").alias("was"), F.max("is").alias("is")).where(
        ~F.col("was").eqNullSafe(F.col("is"))).select(
        "week_start", "park",
        F.col("was.total_revenue_eur").alias("sent_revenue_eur"), F.col("is.total_revenue_eur").alias("revenue_eur"),
        F.col("was.total_transactions").alias("sent_transactions"), F.col("is.total_transactions").alias("transactions"))


# Star schema.

def date_spine(staged: DataFrame) -> DataFrame:
    """Every day from the first to the last transaction day, gaps included."""
    bounds = staged.agg(F.expr("min(CAST(terminal_timestamp AS DATE)) AS first"),
                        F.expr("max(CAST(terminal_timestamp AS DATE)) AS last"))
    return bounds.filter("first IS NOT NULL").selectExpr(
        f"explode({day_sequence_sql('first', 'last')}) AS date_day")


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each spine day; ISO weekday, Weekend for 6 and 7."""
    return spine.selectExpr(
        "date_day AS date_id",
        "CAST(year(date_day) AS INT) AS year",
        "CAST(month(date_day) AS INT) AS month",
        "CAST(dayofmonth(date_day) AS INT) AS day",
        aliased(iso_weekday_sql("date_day"), "day_of_week"),
        "CAST(quarter(date_day) AS INT) AS quarter",
        aliased(day_type_sql("date_day"), "day_type"),
    )


def stamp_sql(load_time: dt.datetime) -> str:
    """SQL literal of a load time as ``timestamp_ntz``."""
    return f"TIMESTAMP_NTZ'{load_time.isoformat(sep=' ')}'"


def terminal_key_sql(terminal_id: str, park_id: str) -> str:
    """SQL: ``<terminal>-<park>``; NULL when either part is NULL."""
    return f"concat(CAST({terminal_id} AS STRING), '-', CAST({park_id} AS STRING))"


TERMINAL_ATTRIBUTES = ["terminal_id", "park_id", "terminal_description", "address",
                       "zone_name", "circuit_type"]

# Grain of the daily partial aggregate every mart rolls up from.
PARTIAL_KEYS = ["transaction_date", "terminal_id", "park_id", "park_name", "zone_name", "circuit_type",
                "address", "terminal_description", "payment_method"]

# Additive measures of the daily partial aggregate.
PARTIAL_MEASURES = [
    "count(1) AS rows",
    "count(system_id) AS ids",
    "sum(amount) AS revenue",
    "count(amount) AS amounts",
    "sum(total_duration_minutes) AS total_min_sum",
    "count(total_duration_minutes) AS total_min_n",
    "sum(paid_duration_minutes) AS paid_min_sum",
    "count(paid_duration_minutes) AS paid_min_n",
]


def daily_partials(staged: DataFrame) -> DataFrame:
    """Sums and counts of staged rows per day, terminal attributes and payment method.

    The transaction date is NULL for rows without a valid time. Every fact
    and dimension of the star schema rolls up from this table, so a run that
    builds them all scans staging once; it is far smaller than staging.
    """
    keyed = staged.selectExpr("*", "CAST(terminal_timestamp AS DATE) AS transaction_date")
    return keyed.groupBy(*PARTIAL_KEYS).agg(*_aggs(PARTIAL_MEASURES))


def conformed_partials(staged: DataFrame) -> DataFrame:
    """The daily partial aggregate with one name per park and one description, address, zone and circuit per terminal.

    Those are the texts of the latest row: greatest time, then greatest system id. Rows are summed per terminal
    before they meet the texts, so no join sees single transactions.
    """
    latest = F.struct("terminal_timestamp", "system_id")
    texts = ["terminal_description", "address", "zone_name", "circuit_type"]
    parks = staged.groupBy("park_id").agg(F.max_by("park_name", latest).alias("park_name"))
    terminals = staged.groupBy("park_id", "terminal_id").agg(F.max_by(F.struct(*texts), latest).alias("t")).select(
        "park_id", "terminal_id", "t.*")
    daily = staged.selectExpr("*", "CAST(terminal_timestamp AS DATE) AS transaction_date").groupBy(
        "transaction_date", "terminal_id", "park_id", "payment_method").agg(*_aggs(PARTIAL_MEASURES))
    return daily.join(terminals, ["park_id", "terminal_id"]).join(parks, "park_id")


def dim_parks_from(partials: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Distinct (park_id, park_name) pairs, spellings kept apart, with the load time."""
    return partials.select("park_id", "park_name").distinct().selectExpr(
        "park_id", "park_name", aliased(stamp_sql(load_time), "load_timestamp"))


def dim_terminals_from(partials: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Distinct terminal attribute combinations per (terminal, park) key."""
    return partials.select(*TERMINAL_ATTRIBUTES).distinct().selectExpr(
        aliased(terminal_key_sql("terminal_id", "park_id"), "terminal_pk"), *TERMINAL_ATTRIBUTES,
        aliased(stamp_sql(load_time), "load_timestamp"))


def date_spine_from(partials: DataFrame) -> DataFrame:
    """Every day from the first to the last transaction day, gaps included."""
    bounds = partials.agg(F.expr("min(transaction_date) AS first"), F.expr("max(transaction_date) AS last"))
    return bounds.filter("first IS NOT NULL").selectExpr(
        f"explode({day_sequence_sql('first', 'last')}) AS date_day")


def payment_facts_from(partials: DataFrame) -> DataFrame:
    """Per day and exact payment method: count, total and mean amount, mean stay."""
    agg = partials.filter("payment_method IS NOT NULL").groupBy("transaction_date", "payment_method").agg(
        *_aggs(["sum(ids) AS transaction_count", "sum(revenue) AS total_amount", "sum(amounts) AS _amounts",
                "sum(total_min_sum) AS _min_sum", "sum(total_min_n) AS _min_n"]))
    return agg.selectExpr(
        "transaction_date", "payment_method",
        "CAST(transaction_count AS BIGINT) AS transaction_count",
        "CAST(total_amount AS DECIMAL(20,2)) AS total_amount",
        aliased(f"CAST({ratio_half_up_sql('total_amount', '_amounts', 2)} AS DECIMAL(14,2))", "avg_amount"),
        "CASE WHEN _min_n > 0 THEN CAST(_min_sum AS DOUBLE) / _min_n END AS avg_duration_minutes",
    )


FACT_MEASURES = [
    "total_revenue", "total_transactions", "avg_transaction_value", "avg_duration_minutes",
    "avg_paid_duration_minutes", "coins_transactions", "card_transactions",
]

# Roll-up of partials into the park and terminal fact measures.
FACT_ROLLUP = [
    "sum(revenue) AS total_revenue",
    "sum(ids) AS total_transactions",
    "sum(total_min_sum) AS _min_sum",
    "sum(total_min_n) AS _min_n",
    "sum(paid_min_sum) AS _paid_sum",
    "sum(paid_min_n) AS _paid_n",
    "sum(CASE WHEN payment_method = 'Coins' THEN rows ELSE 0 END) AS coins_transactions",
    "sum(CASE WHEN payment_method = 'Card' THEN rows ELSE 0 END) AS card_transactions",
]


def finish_fact(agg: DataFrame, keys: list[str], loaded_at_sql: str) -> DataFrame:
    """Typed fact measures; the value per transaction divides by the id count."""
    return agg.selectExpr(
        *keys,
        "CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue",
        "CAST(total_transactions AS BIGINT) AS total_transactions",
        aliased(f"CAST({ratio_half_up_sql('total_revenue', 'total_transactions', 2)} AS DECIMAL(14,2))",
                "avg_transaction_value"),
        "CASE WHEN _min_n > 0 THEN CAST(_min_sum AS DOUBLE) / _min_n END AS avg_duration_minutes",
        "CASE WHEN _paid_n > 0 THEN CAST(_paid_sum AS DOUBLE) / _paid_n END AS avg_paid_duration_minutes",
        "CAST(coins_transactions AS BIGINT) AS coins_transactions",
        "CAST(card_transactions AS BIGINT) AS card_transactions",
        aliased(loaded_at_sql, "loaded_at"),
    )


PARK_FACT_KEYS = ["transaction_date", "park_id", "park_name"]
TERMINAL_FACT_KEYS = ["transaction_date", "terminal_id", "park_id", "park_name",
                      "zone_name", "circuit_type", "address"]


def dated_staging(staged: DataFrame) -> DataFrame:
    """Staged rows with a valid time, with their transaction date."""
    return staged.filter("terminal_timestamp IS NOT NULL").selectExpr(
        "*", "CAST(terminal_timestamp AS DATE) AS transaction_date")


def facts_from(partials: DataFrame, keys: list[str], load_time: dt.datetime) -> DataFrame:
    """A daily fact over ``keys`` rolled up from partials with a valid date."""
    agg = partials.filter("transaction_date IS NOT NULL").groupBy(*keys).agg(*_aggs(FACT_ROLLUP))
    return finish_fact(agg, keys, stamp_sql(load_time))


# Aggregates of the park and terminal facts taken directly over staged rows.
FACT_AGGREGATES = [
    "sum(amount) AS total_revenue",
    "count(system_id) AS total_transactions",
    "sum(total_duration_minutes) AS _min_sum",
    "count(total_duration_minutes) AS _min_n",
    "sum(paid_duration_minutes) AS _paid_sum",
    "count(paid_duration_minutes) AS _paid_n",
    "count_if(payment_method = 'Coins') AS coins_transactions",
    "count_if(payment_method = 'Card') AS card_transactions",
]


def fact_table(staged: DataFrame, keys: list[str], load_time: dt.datetime) -> DataFrame:
    """A daily fact over ``keys`` aggregated directly from staged rows with a valid time."""
    agg = dated_staging(staged).groupBy(*keys).agg(*_aggs(FACT_AGGREGATES))
    return finish_fact(agg, keys, stamp_sql(load_time))


def dim_parks(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Distinct (park_id, park_name) pairs of staging, with the load time."""
    return staged.select("park_id", "park_name").distinct().selectExpr(
        "park_id", "park_name", aliased(stamp_sql(load_time), "load_timestamp"))


def dim_terminals(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Distinct terminal attribute combinations of staging, with the load time."""
    return staged.select(*TERMINAL_ATTRIBUTES).distinct().selectExpr(
        aliased(terminal_key_sql("terminal_id", "park_id"), "terminal_pk"), *TERMINAL_ATTRIBUTES,
        aliased(stamp_sql(load_time), "load_timestamp"))


def daily_payment_facts(staged: DataFrame) -> DataFrame:
    """Per day and exact payment method: count, total and mean amount, mean stay."""
    rows = staged.filter("payment_method IS NOT NULL")
    agg = rows.groupBy(F.expr("CAST(terminal_timestamp AS DATE) AS transaction_date"), "payment_method").agg(
        *_aggs(["count(system_id) AS transaction_count", "sum(amount) AS total_amount",
                "count(amount) AS _amounts", "sum(total_duration_minutes) AS _min_sum",
                "count(total_duration_minutes) AS _min_n"]))
    return agg.selectExpr(
        "transaction_date", "payment_method",
        "CAST(transaction_count AS BIGINT) AS transaction_count",
        "CAST(total_amount AS DECIMAL(20,2)) AS total_amount",
        aliased(f"CAST({ratio_half_up_sql('total_amount', '_amounts', 2)} AS DECIMAL(14,2))", "avg_amount"),
        "CASE WHEN _min_n > 0 THEN CAST(_min_sum AS DOUBLE) / _min_n END AS avg_duration_minutes",
    )


def daily_park_facts(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Per day, park id and exact park name: revenue, counts and means."""
    return fact_table(staged, PARK_FACT_KEYS, load_time)


def daily_terminal_facts(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The park-fact measures per day and terminal attribute combination."""
    return fact_table(staged, TERMINAL_FACT_KEYS, load_time)


def star_schema(staged: DataFrame, partials: DataFrame, load_time: dt.datetime) -> dict[str, DataFrame]:
    """Staging, spine, dimensions and facts, all rolled up from one partial aggregate.

    Pass ``partials`` already materialised (see ``kerbside.sources.storage.materialize``)
    so that building every model scans staging once.
    """
    spine = date_spine_from(partials)
    return {
        "staged_transactions": staged,
        "date_spine": spine,
        "dim_dates": dim_dates(spine),
        "dim_parks": dim_parks_from(partials, load_time),
        "dim_terminals": dim_terminals_from(partials, load_time),
        "daily_payment_facts": payment_facts_from(partials),
        "daily_park_facts": facts_from(partials, PARK_FACT_KEYS, load_time),
        "daily_terminal_facts": facts_from(partials, TERMINAL_FACT_KEYS, load_time),
    }
