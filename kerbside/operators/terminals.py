"""Terminals over time: when they fell silent, what their park took meanwhile, and how their texts changed.

A terminal is a (park_id, terminal_id) pair. Payments are first reduced to one
row per terminal and minute, so a busy terminal sorts at most the minutes of
the period, however many payments it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMINAL = ["park_id", "terminal_id"]
TERMINAL_TEXTS = ["terminal_description", "address", "zone_name", "circuit_type"]

HISTORY_DAYS = 56
LEAST_SILENCES = 5
OUTAGE_FACTOR = 3


def silences(staged: DataFrame, time: str = "terminal_timestamp") -> DataFrame:
    """(park_id, terminal_id, silent_from, silent_until): from each moment with a payment to the terminal's next.

    ``silent_until`` is NULL after a terminal's last payment. Write the result before further use.
    """
    moments = staged.filter(f"{time} IS NOT NULL").selectExpr(*TERMINAL, f"{time} AS silent_from").distinct()
    following = Window.partitionBy(*TERMINAL).orderBy("silent_from")
    return moments.withColumn("silent_until", F.lead("silent_from").over(following))


def terminal_outages(quiet: DataFrame) -> DataFrame:
    """Silences far longer than those that the terminal had in the 56 days before.

    ``quiet`` is the written result of ``silences``; a silence still open lasts until the latest payment of any
    terminal. It is an outage if it is longer than three times the longest of at least five earlier ones.

    The days in between are compared by their longest silence and only the first day, which counts in part, by
    its single ones; that is left to the few silences which exceed all others. So the work grows with the
    payments, not with payments times days.
    """
    latest = quiet.agg(F.max("silent_from")).scalar()
    timed = quiet.withColumn("minutes", F.timestamp_diff("MINUTE", F.col("silent_from"), F.coalesce("silent_until", latest))) \
        .withColumn("day", F.to_date("silent_from"))
    before = Window.partitionBy(*TERMINAL, "day").orderBy("silent_from").rowsBetween(Window.unboundedPreceding, -1)
    within_day = timed.select("*", F.count("minutes").over(before).alias("n"), F.max("minutes").over(before).alias("longest"))
    days_before = Window.partitionBy(*TERMINAL).orderBy(F.unix_date("day")).rangeBetween(1 - HISTORY_DAYS, -1)
    by_day = timed.groupBy(*TERMINAL, "day").agg(F.count("minutes").alias("n"), F.max("minutes").alias("longest")).select(
        *TERMINAL, "day", F.sum("n").over(days_before).alias("days_n"), F.max("longest").over(days_before).alias("days_longest"))
    unusual = within_day.join(by_day, [*TERMINAL, "day"]).selectExpr(
        *TERMINAL, "silent_from", "silent_until", "minutes", f"date_sub(day, {HISTORY_DAYS}) AS day",
        "n + coalesce(days_n, 0L) AS n", "greatest(longest, days_longest) AS longest").filter(
        f"minutes > {OUTAGE_FACTOR} * coalesce(longest, 0)")
    first_day = timed.selectExpr(*TERMINAL, "day", "silent_from AS began", "minutes AS earlier")
    compared = unusual.join(first_day, [*TERMINAL, "day"], "left").withColumn(
        "earlier", F.expr(f"CASE WHEN began >= silent_from - INTERVAL {HISTORY_DAYS} DAYS THEN earlier END")).groupBy(
        *TERMINAL, "silent_from", "silent_until", "minutes", "n", "longest").agg(
        F.count("earlier").alias("more"), F.max("earlier").alias("earlier"))
    return compared.selectExpr(
        *TERMINAL, "silent_from", "silent_until", "minutes AS silent_minutes", "greatest(longest, earlier) AS usual_minutes",
        "n + more AS n").filter(f"n >= {LEAST_SILENCES} AND silent_minutes > {OUTAGE_FACTOR} * usual_minutes").drop("n")


def revenue_during_outages(outages: DataFrame, staged: DataFrame) -> DataFrame:
    """Paid stays at the park's other terminals during each outage, and in the equally long time before it.

    A stay counts once for each period that it overlaps, with its whole amount. Those that overlap a period
    are all that began before its end less all that ended by its start, so running totals per park and minute
    answer every outage and no stay is joined to any. The terminal's own stays are taken off in the same way.
    """
    stays = staged.filter("end_timestamp > terminal_timestamp").selectExpr(
        *TERMINAL, "coalesce(amount, 0) AS amount",
        "inline(array(struct(end_timestamp AS moment, 0 AS step), struct(terminal_timestamp AS moment, 2 AS step)))")
    totals = [F.count_if(F.expr("step = 2")).alias("began"), F.sum(F.expr("IF(step = 2, amount, 0)")).alias("began_amount"),
              F.count_if(F.expr("step = 0")).alias("ended"), F.sum(F.expr("IF(step = 0, amount, 0)")).alias("ended_amount")]
    sums = ["began", "began_amount", "ended", "ended_amount"]
    per_terminal = stays.groupBy(*TERMINAL, "moment", "step").agg(*totals)
    per_park = per_terminal.groupBy("park_id", "moment", "step").agg(*[F.sum(c).alias(c) for c in sums])
    until = "timestampadd(MINUTE, silent_minutes, silent_from)"
    asked = outages.selectExpr(
        *TERMINAL, "silent_from", "1 AS step",
        "inline(array(struct(timestampadd(MINUTE, -silent_minutes, silent_from) AS moment, 'before' AS edge), "
        f"struct(silent_from AS moment, 'start' AS edge), struct({until} AS moment, 'end' AS edge)))")
    running = Window.partitionBy("park_id", "own").orderBy("moment", "step").rowsBetween(Window.unboundedPreceding, 0)
    events = per_terminal.withColumn("own", F.col("terminal_id")).unionByName(
        per_park.withColumn("own", F.lit(None).cast("long")), allowMissingColumns=True)
    questions = asked.withColumn("own", F.explode(F.array(F.col("terminal_id"), F.lit(None).cast("long"))))
    answers = events.unionByName(questions, allowMissingColumns=True).select(
        *TERMINAL, "silent_from", "step", "edge", "own", *[F.sum(c).over(running).alias(c) for c in sums]).filter("step = 1")

    def overlapping(end: str, start: str, began: str, ended: str) -> str:
        sign = "IF(own IS NULL, 1, -1)"
        return (f"coalesce(sum({sign} * CASE edge WHEN '{end}' THEN {began} END), 0) - "
                f"coalesce(sum({sign} * CASE edge WHEN '{start}' THEN {ended} END), 0)")

    return answers.groupBy(*TERMINAL, "silent_from").agg(
        F.expr(f"CAST({overlapping('end', 'start', 'began', 'ended')} AS BIGINT) AS other_stays"),
        F.expr(f"CAST({overlapping('end', 'start', 'began_amount', 'ended_amount')} AS DECIMAL(30,2)) AS other_revenue"),
        F.expr(f"CAST({overlapping('start', 'before', 'began', 'ended')} AS BIGINT) AS before_stays"),
        F.expr(f"CAST({overlapping('start', 'before', 'began_amount', 'ended_amount')} AS DECIMAL(30,2)) AS before_revenue"))


def with_recovered_codes(silver: DataFrame) -> DataFrame:
    """Silver rows with an id but without a park or terminal code, with the codes found and ``recovered``.

    The codes are those of all complete rows with the same terminal description, if these agree on one terminal
    and a code that the row does have is the same. Other rows keep their own codes.
    """
    pair = F.struct("park_code", "terminal_code")
    known = silver.filter("park_code IS NOT NULL AND terminal_code IS NOT NULL AND terminal_description <> ''").groupBy(
        "terminal_description").agg(F.min(pair).alias("pair"), F.max(pair).alias("other")).filter("pair = other").drop("other")
    lost = silver.filter("system_id IS NOT NULL AND (park_code IS NULL OR terminal_code IS NULL)")
    fits = "pair IS NOT NULL AND coalesce(park_code = pair.park_code, true) AND coalesce(terminal_code = pair.terminal_code, true)"
    found = lost.join(known, "terminal_description", "left").withColumn("recovered", F.expr(fits))
    return found.withColumns({c: F.expr(f"IF(recovered, pair.{c}, {c})") for c in ("park_code", "terminal_code")}).select(
        *silver.columns, "recovered")


def versioned_moments(staged: DataFrame) -> DataFrame:
    """Revenue and transactions per terminal and minute, with the texts then reported and since when they hold.

    At a moment with several transactions, the texts are those of the greatest system_id. Texts that return
    after a change hold anew from their return. Write the result before further use.
    """
    moments = staged.filter("terminal_timestamp IS NOT NULL").groupBy(*TERMINAL, F.col("terminal_timestamp").alias("moment")).agg(
        F.max_by(F.struct(*TERMINAL_TEXTS), "system_id").alias("texts"), F.sum("amount").alias("revenue"), F.count("*").alias("transactions"))
    in_order = Window.partitionBy(*TERMINAL).orderBy("moment")
    changed = moments.withColumn("changed", ~F.col("texts").eqNullSafe(F.lag("texts").over(in_order)))
    return changed.withColumn("valid_from", F.max(F.expr("CASE WHEN changed THEN moment END")).over(in_order))


def terminal_versions(moments: DataFrame) -> DataFrame:
    """Terminal dimension with history: one row per version of a terminal's texts, valid up to the next one's start."""
    following = Window.partitionBy(*TERMINAL).orderBy("valid_from")
    return moments.filter("changed").select(*TERMINAL, "valid_from", "texts").select(
        *TERMINAL, "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "texts.*")


def version_facts(moments: DataFrame) -> DataFrame:
    """Daily revenue and transactions of each terminal, by the version valid at the time of payment."""
    return moments.groupBy(F.to_date("moment").alias("transaction_date"), *TERMINAL, "valid_from").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"), F.sum("transactions").alias("total_transactions"))
