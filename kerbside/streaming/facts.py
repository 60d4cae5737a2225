"""Daily park facts kept current as delivered files stream in.

Each micro-batch of the manifest stream brings the rows of its files (every
file, whatever its header); their partial sums per
park-day are added to the previous version of a small state table (sums and
counts per park-day), and the result is written as the version of this batch
id. Days a batch touches get the batch's time as ``loaded_at``; others keep
theirs. Late rows simply add to their own day: nothing is dropped. Replaying
a batch rebuilds its version from the version before it, so a stop and
restart at any point gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions import ratio_half_up_sql
from kerbside.operators import cleaning, marts
from kerbside.sources.storage import readable_table
from kerbside.streaming.ingest import RowsOf, manifest_stream

KEYS = ["transaction_date", "park_id", "park_name"]

# Additive per-key measures: name -> aggregate over staged rows.
PARTIALS = {
    "revenue": "sum(amount)",
    "amounts": "count(amount)",
    "ids": "count(system_id)",
    "total_min_sum": "sum(total_duration_minutes)",
    "total_min_n": "count(total_duration_minutes)",
    "paid_min_sum": "sum(paid_duration_minutes)",
    "paid_min_n": "count(paid_duration_minutes)",
    "coins": "count_if(payment_method = 'Coins')",
    "cards": "count_if(payment_method = 'Card')",
}


def partial_sums(staged: DataFrame) -> DataFrame:
    """Additive park-day measures of staged rows with a valid time."""
    dated = marts.dated_staging(staged)
    return dated.groupBy(*KEYS).agg(*[F.expr(f"{sql} AS {name}") for name, sql in PARTIALS.items()])


def add_partials(state: DataFrame, delta: DataFrame, changed_at: dt.datetime) -> DataFrame:
    """Previous state plus a batch's partial sums; touched keys get ``changed_at``."""
    d = delta.select(*[F.col(k).alias(f"_d_{k}") for k in KEYS],
                     *[F.col(m).alias(f"_d_{m}") for m in PARTIALS])
    cond = None
    for k in KEYS:
        term = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = term if cond is None else cond & term
    j = state.join(d, cond, "full")
    keys = [F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in KEYS]
    zero_if_null = {"revenue"}
    measures = []
    for m in PARTIALS:
        if m in zero_if_null:
            measures.append(F.expr(f"CASE WHEN {m} IS NULL THEN _d_{m} WHEN _d_{m} IS NULL THEN {m} "
                                   f"ELSE {m} + _d_{m} END").cast("decimal(20,2)").alias(m))
        else:
            measures.append((F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"_d_{m}"), F.lit(0)))
                            .cast("long").alias(m))
    touched = F.col("_d_transaction_date").isNotNull()
    stamp = F.when(touched, F.expr(f"TIMESTAMP_NTZ'{changed_at.isoformat(sep=' ')}'")).otherwise(F.col("loaded_at"))
    return j.select(*keys, *measures, stamp.alias("loaded_at"))


def finish_park_facts(state: DataFrame) -> DataFrame:
    """The daily park fact from the state: exact revenue, counts and means."""
    avg_value = ratio_half_up_sql("revenue", "ids", 2)
    return state.selectExpr(
        *KEYS,
        "CAST(CASE WHEN amounts > 0 THEN revenue END AS DECIMAL(20,2)) AS total_revenue",
        "CAST(ids AS BIGINT) AS total_transactions",
        f"CAST(CASE WHEN amounts > 0 THEN {avg_value} END AS DECIMAL(14,2)) AS avg_transaction_value",
        "CASE WHEN total_min_n > 0 THEN CAST(total_min_sum AS DOUBLE) / total_min_n END AS avg_duration_minutes",
        "CASE WHEN paid_min_n > 0 THEN CAST(paid_min_sum AS DOUBLE) / paid_min_n END "
        "AS avg_paid_duration_minutes",
        "CAST(coins AS BIGINT) AS coins_transactions",
        "CAST(cards AS BIGINT) AS card_transactions",
        "loaded_at",
    )


STATE_SCHEMA = ("transaction_date date, park_id bigint, park_name string, revenue decimal(20,2), "
                "amounts bigint, ids bigint, total_min_sum bigint, total_min_n bigint, paid_min_sum bigint, "
                "paid_min_n bigint, coins bigint, cards bigint, loaded_at timestamp_ntz")


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    log = f"{root}/versions"
    return spark.read.parquet(log) if readable_table(spark, log) else None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed state version (below ``before`` when given)."""
    v = _versions(spark, root)
    if v is None:
        return None
    if before is not None:
        v = v.filter(F.col("version") < before)
    row = v.agg(F.max("version").alias("m")).first()
    return None if row["m"] is None else int(row["m"])


def read_state(spark: SparkSession, root: str, version: int | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.parquet(f"{root}/state/version={version}")


def start_park_fact_stream(spark: SparkSession, landing: str, rows_of: RowsOf, fact_root: str,
                           checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start keeping the daily park fact current; returns the running query."""
    root = fact_root.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch)
        if rows is None:
            return
        delta = partial_sums(cleaning.stage_transactions(cleaning.to_silver(rows)))
        prev = read_state(spark, root, latest_version(spark, root, before=batch_id))
        now = dt.datetime.now().replace(microsecond=0)
        add_partials(prev, delta, now).write.mode("overwrite").parquet(f"{root}/state/version={batch_id}")
        known = _versions(spark, root)
        if known is None or known.filter(F.col("version") == batch_id).isEmpty():
            spark.createDataFrame([(batch_id,)], "version long").write.mode("append").parquet(f"{root}/versions")

    writer = (manifest_stream(spark, landing, files_per_batch).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_park_facts(spark: SparkSession, fact_root: str) -> DataFrame:
    """The current daily park fact table."""
    root = fact_root.rstrip("/")
    return finish_park_facts(read_state(spark, root, latest_version(spark, root)))
