"""Reporting queries built on the star schema and on Bronze.

These read the fact and dimension DataFrames (or Bronze) and aggregate once
more; every input here is already pre-aggregated to at most one row per
day and key, so the extra shuffles are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions import (
    day_of_sql,
    day_type,
    iso_weekday,
    parse_day_first_sql,
    ratio_half_up_sql,
    stable_code_sql,
    town_of_sql,
    week_start,
    week_start_sql,
)

MONEY_TOTAL = T.DecimalType(30, 2)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how == "full":
        keep = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
        others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(*keep, *others)
    return joined.drop(*[f"_r_{k}" for k in keys])


def fact_reconciliation(park_facts: DataFrame, terminal_facts: DataFrame) -> DataFrame:
    """Compare each park-day with the sum of its terminal-days."""
    keys = ["transaction_date", "park_id", "park_name"]
    terms = terminal_facts.groupBy(*keys).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("terminal_revenue"),
        F.sum("total_transactions").cast("long").alias("terminal_transactions"),
        F.sum("coins_transactions").cast("long").alias("_t_coins"),
        F.sum("card_transactions").cast("long").alias("_t_cards"),
    )
    parks = park_facts.select(
        *keys,
        F.col("total_revenue").alias("park_revenue"),
        F.col("total_transactions").alias("park_transactions"),
        F.col("coins_transactions").alias("_p_coins"),
        F.col("card_transactions").alias("_p_cards"),
    )
    j = _null_safe_join(parks, terms, keys, "left")
    coins = F.coalesce(F.col("_p_coins") == F.col("_t_coins"), F.lit(False))
    cards = F.coalesce(F.col("_p_cards") == F.col("_t_cards"), F.lit(False))
    revenue = F.col("park_revenue").eqNullSafe(F.col("terminal_revenue"))
    count = F.coalesce(F.col("park_transactions") == F.col("terminal_transactions"), F.lit(False))
    return j.select(
        *keys, "park_revenue", "terminal_revenue", "park_transactions", "terminal_transactions",
        coins.alias("coins_match"), cards.alias("cards_match"),
        (revenue & count & coins & cards).alias("matches"),
    )


def weekly_daily_reconciliation(weekly: DataFrame, park_facts: DataFrame,
                                start, end) -> DataFrame:
    """Weekly report against the daily park facts of the same week, per park name."""
    daily = (park_facts
             .filter((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end)))
             .groupBy(F.col("park_name").alias("park"))
             .agg(F.sum("total_revenue").cast("double").alias("daily_revenue"),
                  F.sum("total_transactions").cast("long").alias("daily_transactions")))
    w = weekly.select("park", F.col("total_revenue_eur").alias("weekly_revenue"),
                      F.col("total_transactions").alias("weekly_transactions"))
    j = _null_safe_join(w, daily, ["park"], "full")
    gap = F.round(F.col("weekly_revenue") - F.col("daily_revenue"), 2)
    return j.select("park", "weekly_revenue", "daily_revenue", "weekly_transactions",
                    "daily_transactions", gap.alias("revenue_gap"))


def idle_park_days(active: DataFrame, parks: DataFrame, spine: DataFrame) -> DataFrame:
    """(park, day) pairs of the spine on which the park recorded no transaction.

    ``active`` holds (park_id, date_day) pairs with transactions, such as the
    park-days of the daily partial aggregate. Each park expands over the
    spine's range through scalar subqueries, so no cross join is planned and
    nothing passes through the driver.
    """
    first = spine.agg(F.min("date_day")).scalar()
    last = spine.agg(F.max("date_day")).scalar()
    ids = parks.select("park_id").filter(F.col("park_id").isNotNull()).distinct()
    grid = ids.select("park_id", F.explode(F.sequence(first, last)).alias("date_day"))
    idle = grid.join(active.select("park_id", "date_day").distinct(), ["park_id", "date_day"], "left_anti")
    return idle.select("park_id", "date_day", day_type("date_day").alias("day_type"))


def active_park_days(staged: DataFrame) -> DataFrame:
    """(park_id, date_day) pairs with at least one staged transaction."""
    return staged.filter("terminal_timestamp IS NOT NULL").selectExpr(
        "park_id", "CAST(terminal_timestamp AS DATE) AS date_day").distinct()


def terminal_attribute_conflicts(terminals: DataFrame) -> DataFrame:
    """Terminal keys with more than one dimension row, and what varies."""
    g = terminals.groupBy("terminal_pk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("address").alias("addresses"),
        F.count_distinct("zone_name").alias("zones"),
        F.count_distinct("circuit_type").alias("circuits"),
    )
    return g.filter(F.col("versions") > 1).select(
        "terminal_pk", *[F.col(c).cast("long") for c in ["versions", "addresses", "zones", "circuits"]])


def park_name_variants(bronze: DataFrame) -> DataFrame:
    """Park codes seen with two or more exact name texts, with row counts."""
    pairs = (bronze.filter(F.col("park_code").isNotNull() & F.col("park_name").isNotNull())
             .groupBy("park_code", "park_name").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    names = pairs.groupBy("park_code").agg(F.count(F.lit(1)).cast("long").alias("variants"))
    return pairs.join(names.filter(F.col("variants") >= 2), "park_code").select(
        "park_code", "park_name", "rows", "variants")


def park_code_mismatches(bronze: DataFrame) -> DataFrame:
    """(code, name) pairs whose code is not the stable code of the name's town."""
    pairs = (bronze.filter(F.col("park_code").isNotNull() & F.col("park_name").isNotNull())
             .groupBy("park_code", "park_name").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    expected = F.expr(stable_code_sql(town_of_sql("park_name")))
    return pairs.select("park_code", "park_name", expected.alias("expected_code"), "rows").filter(
        F.col("park_code") != F.col("expected_code"))


def zone_circuit_daily_revenue(terminal_facts: DataFrame) -> DataFrame:
    """Daily revenue, transactions and active terminals per zone and circuit."""
    return terminal_facts.groupBy("transaction_date", "zone_name", "circuit_type").agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_transactions").cast("long").alias("transactions"),
        F.count_distinct("terminal_id", "park_id").cast("long").alias("terminals"),
    )


def revenue_by_day_type(park_facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Weekday versus weekend revenue per park id.

    The date dimension has one row per calendar day, a size bounded by the
    data's time span, so it is broadcast.
    """
    j = park_facts.join(F.broadcast(dates.select(F.col("date_id").alias("transaction_date"), "day_type")),
                        "transaction_date")
    g = j.groupBy("park_id", "day_type").agg(
        F.count_distinct("transaction_date").cast("long").alias("active_days"),
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_transactions").cast("long").alias("transactions"),
    )
    return g.selectExpr("*", f"CAST({ratio_half_up_sql('revenue', 'active_days', 2)} AS DECIMAL(30,2)) "
                             "AS avg_daily_revenue")


def monthly_park_revenue(park_facts: DataFrame) -> DataFrame:
    """Revenue, transactions, active days and payment mix per park and month."""
    d = F.col("transaction_date")
    return park_facts.groupBy("park_id", F.year(d).cast("int").alias("year"),
                              F.month(d).cast("int").alias("month")).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_transactions").cast("long").alias("transactions"),
        F.count_distinct("transaction_date").cast("long").alias("active_days"),
        F.sum("coins_transactions").cast("long").alias("coins"),
        F.sum("card_transactions").cast("long").alias("cards"),
    )


def hourly_transaction_profile(staged: DataFrame) -> DataFrame:
    """Transactions, revenue and mean paid minutes per park, ISO weekday and hour."""
    rows = staged.filter("terminal_timestamp IS NOT NULL")
    return rows.groupBy("park_id", iso_weekday("terminal_timestamp").alias("day_of_week"),
                        F.expr("CAST(hour(terminal_timestamp) AS INT) AS hour")).agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.sum("amount").cast(T.DecimalType(20, 2)).alias("revenue"),
        F.avg("paid_duration_minutes").cast("double").alias("avg_paid_minutes"),
    )


def top_terminals_weekly(terminal_facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-earning terminals per park and week (ties by terminal id).

    Per-week terminal totals are aggregated first, so each window partition
    holds at most one row per terminal of one park.
    """
    weekly = (terminal_facts
              .groupBy(week_start("transaction_date").alias("week_start"), "park_id", "terminal_id")
              .agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
                   F.sum("total_transactions").cast("long").alias("transactions"))
              .filter(F.col("revenue").isNotNull()))
    w = Window.partitionBy("week_start", "park_id").orderBy(F.col("revenue").desc(), F.col("terminal_id").asc())
    ranked = weekly.select("*", F.row_number().over(w).alias("rank")).filter(F.col("rank") <= k)
    return ranked.select("week_start", "park_id", F.col("rank").cast("int"), "terminal_id",
                         "revenue", "transactions")


def revenue_subtotals(terminal_facts: DataFrame) -> DataFrame:
    """Revenue, transactions and terminals by month, park, zone and circuit, with every subtotal and the grand total.

    The ``all_`` flags tell a dimension that is totalled over from facts without a value, which form a group of
    their own. Days are summed up first, so each of the 16 ways starts from one row per month and terminal.
    """
    flags = {"month": "all_months", "park_id": "all_parks", "zone_name": "all_zones", "circuit_type": "all_circuits"}
    monthly = terminal_facts.groupBy(F.trunc("transaction_date", "month").alias("month"), "park_id", "zone_name", "circuit_type",
                                     F.struct("park_id", "terminal_id").alias("terminal")).agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_transactions").alias("transactions"))
    return monthly.cube(*flags).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()], F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("transactions").alias("transactions"), F.count_distinct("terminal").alias("terminals"))


def unusual_park_days(park_facts: DataFrame, spine: DataFrame, weeks: int = 8, spreads: int = 3) -> DataFrame:
    """Days on which a park's revenue is far from that of the same weekday in the eight weeks before.

    Every park has a row for every day, so its last eight rows of a weekday are exactly those weeks. The test
    squares whole cents, which is exact: n values with sum S and squares' sum Q have the squared spread
    (n Q - S^2) / (n (n - 1)).
    """
    cents = park_facts.groupBy("park_id", F.col("transaction_date").alias("date_day")).agg(
        (F.sum("total_revenue") * 100).cast("decimal(38,0)").alias("cents"))
    # Parks times days of the calendar.
    grid = cents.select("park_id").distinct().join(F.broadcast(spine.select("date_day")))
    filled = grid.join(cents, ["park_id", "date_day"], "left").withColumn("cents", F.expr("CAST(coalesce(cents, 0) AS DECIMAL(16,0))"))
    before = Window.partitionBy("park_id", F.weekday("date_day")).orderBy("date_day").rowsBetween(-weeks, -1)
    known = filled.select("park_id", "date_day", "cents", F.count("cents").over(before).alias("n"), F.sum("cents").over(before).alias("s"),
                          F.sum(F.expr("CAST(cents * cents AS DECIMAL(28,0))")).over(before).alias("q")).filter(f"n = {weeks}")
    off, square = f"({weeks} * cents - s)", f"({weeks} * q - s * s)"
    spread = f"sqrt(CAST({square} AS DOUBLE) / {weeks * (weeks - 1)})"
    far = known.filter(f"CAST({weeks - 1} * {off} * {off} AS DECIMAL(38,0)) > CAST({spreads ** 2 * weeks} * {square} AS DECIMAL(38,0))")
    return far.selectExpr("park_id", "date_day", "CAST(cents / 100 AS DECIMAL(30,2)) AS revenue",
                          f"CAST(s AS DOUBLE) / {100 * weeks} AS usual_revenue",
                          f"try_divide(CAST({off} AS DOUBLE) / {weeks}, {spread}) AS deviation")


def daily_terminal_sketches(silver: DataFrame) -> DataFrame:
    """A sketch of each park's terminals per day, to be stored and merged for any period later."""
    rows = silver.selectExpr("park_code AS park_id", "terminal_code", f"{day_of_sql('terminal_date')} AS date_day")
    return rows.filter("park_id IS NOT NULL AND terminal_code IS NOT NULL AND date_day IS NOT NULL").groupBy("park_id", "date_day").agg(
        F.hll_sketch_agg("terminal_code", 14).alias("terminals"))


def active_terminals(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Estimated distinct terminals per park and ``period`` (such as week, month or quarter), from stored daily sketches.

    The standard error is about 0.8 %. Payments are not read again.
    """
    return sketches.groupBy("park_id", F.trunc("date_day", period).alias("period_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("terminals")).alias("active_terminals"))


def park_revenue_trend(park_facts: DataFrame) -> DataFrame:
    """Weekly revenue per park with the previous week's revenue and the change."""
    weekly = park_facts.groupBy("park_id", week_start("transaction_date").alias("week_start")).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_transactions").cast("long").alias("transactions"))
    prev = weekly.select("park_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("revenue").alias("prev_revenue"))
    j = weekly.join(prev, ["park_id", "week_start"], "left")
    change = ratio_half_up_sql("(revenue - prev_revenue) * 100", "prev_revenue", 1)
    return j.selectExpr("park_id", "week_start", "revenue", "transactions", "prev_revenue",
                        f"CAST({change} AS DOUBLE) AS change_pct")


def _dated_silver(silver: DataFrame) -> DataFrame:
    week = week_start_sql(day_of_sql("terminal_date"))
    return silver.selectExpr("*", f"{week} AS week_start").filter("week_start IS NOT NULL")


def approx_active_terminals(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terminals per park and week."""
    rows = _dated_silver(silver).filter(F.col("park_code").isNotNull() & F.col("terminal_code").isNotNull())
    return rows.groupBy("park_code", "week_start").agg(
        F.approx_count_distinct("terminal_code", rsd).cast("long").alias("active_terminals"))


def approx_paid_minutes_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of paid minutes per park and week.

    Greenwald-Khanna sketches merge across tasks; the rank error is at most
    n / ``accuracy`` per group.
    """
    rows = _dated_silver(silver).filter(
        F.col("park_code").isNotNull() & F.col("paid_duration_in_mins").isNotNull())
    return rows.groupBy("park_code", "week_start").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("paid_duration_in_mins", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("paid_duration_in_mins", 0.9, accuracy).cast("long").alias("p90"),
    )


def park_code_collisions(bronze: DataFrame) -> DataFrame:
    """Towns whose stable park code is shared with another town.

    Two towns with one code would merge in every report keyed by code; this
    lists each such town with how many towns share its code and its rows.
    """
    town = town_of_sql("park_name")
    towns = (bronze.filter("park_name IS NOT NULL")
             .selectExpr(f"{town} AS town")
             .groupBy("town").agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .selectExpr(f"{stable_code_sql('town')} AS code", "town", "rows"))
    per_code = towns.groupBy("code").agg(F.count(F.lit(1)).cast("long").alias("towns_sharing"))
    return towns.join(per_code.filter("towns_sharing > 1"), "code").select(
        "code", "town", "towns_sharing", "rows")


def card_id_reuse(bronze: DataFrame) -> DataFrame:
    """Card-network ids seen on more than one transaction id.

    A card id identifies one card payment; seeing it under several
    transaction ids points at export or card-network faults. Empty and NULL
    ids are ignored. The distinct count is pre-aggregated per task, so a hot
    id does not gather its rows in one task.
    """
    meter_ts = parse_day_first_sql("meter_date")
    rows = bronze.filter("card_trans_id IS NOT NULL AND card_trans_id <> '' AND system_id IS NOT NULL")
    g = rows.groupBy("card_trans_id").agg(
        F.count_distinct("system_id").cast("long").alias("transactions"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.expr(f"min({meter_ts}) AS first_meter_ts"),
        F.expr(f"max({meter_ts}) AS last_meter_ts"),
    )
    return g.filter("transactions > 1")


# Use of the parks.

def terminal_weeks(staged: DataFrame) -> DataFrame:
    """Per terminal and week with payments: first and last day, and the paid minutes."""
    day = "CAST(terminal_timestamp AS DATE)"
    return staged.filter("terminal_timestamp IS NOT NULL").groupBy(
        "park_id", "terminal_id", F.expr(f"{week_start_sql(day)} AS week_start")).agg(
        F.expr(f"min({day}) AS first_day"), F.expr(f"max({day}) AS last_day"),
        F.expr("sum(paid_duration_minutes) AS paid_minutes"))


def park_weekly_utilisation(terminals: DataFrame) -> DataFrame:
    """Paid hours sold per park and week against the hours its terminals were active.

    ``terminals`` is the result of ``terminal_weeks``. A terminal counts as active, day and night, from its
    first payment to its last, so a park keeps its row in weeks that sold nothing.
    """
    spans = terminals.groupBy("park_id", "terminal_id").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    first_week, last_week = week_start_sql("first_day"), week_start_sql("last_day")
    active = spans.selectExpr("*", f"explode(sequence({first_week}, {last_week}, INTERVAL 7 DAYS)) AS week_start").selectExpr(
        "week_start", "park_id", "0L AS paid", "1 AS terminals",
        "datediff(least(last_day, date_add(week_start, 6)), greatest(first_day, week_start)) + 1 AS days")
    paid = terminals.selectExpr("week_start", "park_id", "coalesce(paid_minutes, 0L) AS paid", "0 AS terminals", "0 AS days")
    return active.unionByName(paid).groupBy("week_start", "park_id").agg(
        F.sum("terminals").alias("active_terminals"), (F.sum("days") * 24).alias("active_hours"),
        (F.sum("paid") / 60).alias("paid_hours")).withColumn("utilisation", F.expr("paid_hours / active_hours"))


def peak_occupancy(staged: DataFrame) -> DataFrame:
    """The most paid stays running at once in each park on each day, and the earliest moment of it.

    Stays are cut at midnight and reduced to the net change per park and moment before they are put in
    order, so a busy park sorts at most one row per moment of a day, however many stays it has.
    """
    stays = staged.filter("end_timestamp > terminal_timestamp").selectExpr(
        "park_id", "terminal_timestamp AS begins", "end_timestamp AS ends",
        "explode(sequence(CAST(terminal_timestamp AS DATE), "
        "CAST(end_timestamp - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS date_day")
    midnight = "to_timestamp_ntz(date_day)"
    changes = stays.selectExpr("park_id", "date_day", "inline(array("
                               f"struct(greatest(begins, {midnight}) AS moment, 1 AS change), "
                               "struct(ends AS moment, -1 AS change)))").filter("CAST(moment AS DATE) = date_day")
    net = changes.groupBy("park_id", "date_day", "moment").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("park_id", "date_day").orderBy("moment"))
    peaks = net.withColumn("running", running).withColumn("second", F.expr(f"timestampdiff(SECOND, {midnight}, moment)"))
    return peaks.groupBy("park_id", "date_day").agg(F.expr("max(struct(running, -second AS before, moment)) AS peak")).selectExpr(
        "park_id", "date_day", "peak.running AS peak_stays", "peak.moment AS peak_at")


FORECAST_WEEKS = 8


def forecast_weeks(park_facts: DataFrame, history: int = FORECAST_WEEKS) -> DataFrame:
    """Each park's revenue in the coming week, and what the same forecast would have said in the last eight.

    The forecast is the mean of up to ``history`` weeks before; 0 in the very first week. Weeks without
    payments count as 0. Parks times weeks bound the size of everything after the first aggregation.
    """
    known = park_facts.groupBy("park_id", F.expr(f"{week_start_sql('transaction_date')} AS week_start")).agg(
        F.sum("total_revenue").alias("revenue"))
    span = known.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = span.filter("first IS NOT NULL").selectExpr(
        "last", "explode(sequence(first, date_add(last, 7), INTERVAL 7 DAYS)) AS week_start")
    grid = known.select("park_id").distinct().join(F.broadcast(weeks))
    filled = grid.join(known, ["park_id", "week_start"], "left").withColumn("revenue", F.expr(
        "CASE WHEN week_start <= last THEN CAST(coalesce(revenue, 0) AS DECIMAL(30,2)) END"))
    in_order = Window.partitionBy("park_id").orderBy("week_start")
    mean = F.avg(F.col("revenue").cast("double")).over(in_order.rowsBetween(-history, -1))
    return filled.select(
        "park_id", "week_start", "last", F.coalesce(mean, F.lit(0.0)).alias("forecast_revenue"),
        F.col("revenue").alias("actual_revenue"), F.lag("revenue").over(in_order).alias("previous_revenue"),
    ).filter("week_start > date_sub(last, 56)").drop("last")


def forecast_error(weeks: DataFrame) -> float | None:
    """Squared error of the forecasts over that of repeating the week before; below 1 is better than repeating."""
    def squared(guess: str) -> str:
        return f"sum(power(CAST({guess} AS DOUBLE) - CAST(actual_revenue AS DOUBLE), 2))"

    return weeks.filter("actual_revenue IS NOT NULL AND previous_revenue IS NOT NULL").selectExpr(
        f"try_divide({squared('forecast_revenue')}, {squared('previous_revenue')})").first()[0]
