"""The weekly report folders and the latest-report pointer.

A weekly run writes its summary as one CSV file into ``<root>/week_DDMMYYYY_DDMMYYYY/``
and only then replaces the pointer ``<root>/latest_report.json`` with the
folder name. Readers follow the pointer to the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions import folder_name_for
from kerbside.operators.deliveries import PointerError, parse_pointer_sql
from kerbside.operators.marts import WEEKLY_OUTPUT, weekly_order
from kerbside.schemas import WEEKLY_LABELS
from kerbside.sources.bronze import csv_writer_options

POINTER_NAME = "latest_report.json"

WEEKLY_SCHEMA = T.StructType([
    T.StructField(WEEKLY_LABELS["park"], T.StringType()),
    T.StructField(WEEKLY_LABELS["total_revenue_eur"], T.DoubleType()),
    T.StructField(WEEKLY_LABELS["total_transactions"], T.LongType()),
    T.StructField(WEEKLY_LABELS["avg_transaction_value_eur"], T.DoubleType()),
    T.StructField(WEEKLY_LABELS["avg_paid_duration_mins"], T.DoubleType()),
    T.StructField(WEEKLY_LABELS["card_transactions"], T.LongType()),
    T.StructField(WEEKLY_LABELS["coin_transactions"], T.LongType()),
])


def week_folder(root: str, folder_name: str) -> str:
    return f"{root.rstrip('/')}/{folder_name.rstrip('/')}"


def write_weekly(summary: DataFrame, root: str, monday: dt.date) -> str:
    """Replace the week's folder with one sorted CSV file; other weeks are untouched.

    The summary has one row per park, so a single output file is cheap. An
    empty week still writes a header-only file. Returns the folder name.
    """
    name = folder_name_for(monday)
    labelled = weekly_order(summary).select(*[F.col(c).alias(WEEKLY_LABELS[c]) for c in WEEKLY_OUTPUT])
    labelled.coalesce(1).write.mode("overwrite").options(**csv_writer_options()).csv(week_folder(root, name))
    return name


def read_weekly(spark: SparkSession, root: str, folder_name: str) -> DataFrame:
    """Read a week's report back under its declared columns, in report order."""
    df = (spark.read.schema(WEEKLY_SCHEMA).option("header", True).option("enforceSchema", False)
          .option("escape", '"').csv(week_folder(root, folder_name)))
    if not df.inputFiles():
        raise PointerError(f"report folder {folder_name} holds no report")
    return weekly_order(df.select(*[F.col(WEEKLY_LABELS[c]).alias(c) for c in WEEKLY_OUTPUT]))


def publish_latest(spark: SparkSession, root: str, folder_name: str) -> None:
    """Replace the pointer with ``{"folder_name": ...}``; call after the week's write."""
    record = spark.createDataFrame([(folder_name,)], "folder_name string")
    record.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/{POINTER_NAME}")


def latest_folder(spark: SparkSession, root: str) -> str:
    """The folder that the pointer names; a missing or malformed pointer raises."""
    path = f"{root.rstrip('/')}/{POINTER_NAME}"
    try:
        bodies = spark.read.text(path).collect()
    except Exception as exc:
        raise PointerError(f"no report pointer at {path}") from exc
    if len(bodies) != 1:
        raise PointerError(f"report pointer at {path} holds {len(bodies)} records, expected 1")
    p = parse_pointer_sql("body")
    row = spark.createDataFrame([(bodies[0][0],)], "body string").selectExpr(
        f"{p['valid']} AS valid", f"{p['folder_name']} AS folder_name").first()
    if not row["valid"]:
        raise PointerError(f"report pointer at {path} does not name a report week: {bodies[0][0]!r}")
    return row["folder_name"]


def read_latest(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Follow the pointer to its week; a missing or malformed pointer raises."""
    name = latest_folder(spark, root)
    try:
        return name, read_weekly(spark, root, name)
    except Exception as exc:
        raise PointerError(f"report folder {name} is missing or unreadable") from exc
