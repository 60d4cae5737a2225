"""Loading the meter tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METER_TXNS = "meter_txns"
METER_FILES = "meter_files"
REPORT_POINTERS = "report_pointers"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def meter_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records as received (Bronze), one row per delivered record."""
    return load_table(spark, data_dir, METER_TXNS)


def meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered-file manifest: name, town, delivery week, landing time, header."""
    return load_table(spark, data_dir, METER_FILES)


def clean_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records of deliveries that keep the ingest rules, in the columns of ``meter_txns``."""
    return load_table(spark, data_dir, "clean_txns")


def clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the files that ``clean_txns`` came in."""
    return load_table(spark, data_dir, "clean_files")


def report_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every write of the latest-report pointer: time and JSON body."""
    return load_table(spark, data_dir, REPORT_POINTERS)
