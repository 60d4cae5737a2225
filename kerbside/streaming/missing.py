"""Towns whose weekly file is missing or empty when the Monday report runs, watched as deliveries arrive.

Two streams keep a log each: the files that were announced, and the names of files that rows came from. Both
logs only grow and repeated records make no difference, so the report is the same whatever the order or the
batches in which either arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions import week_start_sql

REPORT_HOUR = 8


def _start_log(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_delivery_watch(files: DataFrame, bronze: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start logging the streams of delivered ``files`` and of ``bronze`` rows under ``path``; returns both queries."""
    root = path.rstrip("/")
    announced = files.selectExpr("file_name", "city", f"{week_start_sql('delivery_week')} AS delivery_week", "delivered_at")
    return [_start_log(announced, f"{root}/files", f"{checkpoint}/files", available_now),
            _start_log(bronze.selectExpr("source_file AS file_name"), f"{root}/filled", f"{checkpoint}/filled", available_now)]


def missing_deliveries(spark: SparkSession, path: str, now: dt.datetime | None = None) -> DataFrame:
    """(delivery_week, city, filled_at, empty_files): the weeks for which a town had no filled file before the report.

    ``filled_at`` tells when the file came after all, ``empty_files`` how many came without rows. Every town is
    expected in every week from the first to the last; given ``now``, only in those whose report has run by then.
    """
    root = path.rstrip("/")
    files = spark.read.parquet(f"{root}/files").drop("batch_id").distinct()
    filled = spark.read.parquet(f"{root}/filled").select("file_name").distinct().withColumn("filled", F.lit(True))
    known = files.join(filled, "file_name", "left").groupBy("delivery_week", "city").agg(
        F.expr("min(CASE WHEN filled THEN delivered_at END) AS filled_at"), F.expr("count_if(filled IS NULL) AS empty_files"))
    span = files.agg(F.min("delivery_week").alias("first"), F.max("delivery_week").alias("last")).filter("first IS NOT NULL")
    weeks = span.selectExpr("explode(sequence(first, last, INTERVAL 7 DAYS)) AS delivery_week")
    # Towns times weeks of the calendar.
    expected = files.select("city").distinct().join(F.broadcast(weeks))
    report = f"(to_timestamp_ntz(delivery_week) + INTERVAL {REPORT_HOUR} HOURS)"
    late = expected.join(known, ["delivery_week", "city"], "left").filter(f"filled_at IS NULL OR filled_at >= {report}")
    if now:
        late = late.filter(f"{report} <= TIMESTAMP_NTZ'{now.isoformat(sep=' ')}'")
    return late.selectExpr("delivery_week", "city", "filled_at", "coalesce(empty_files, 0L) AS empty_files")
