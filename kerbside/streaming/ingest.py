"""Continuous Silver load from delivered files.

The delivery manifest (one record per landed file, with its header) is
read as a stream in landing order. Each micro-batch validates the headers of
its files, sets rejected files aside, fetches the rows of the accepted files
and writes them as Silver under the batch's id. The rows come from the CSV
files themselves (``csv_rows``) or from a table of delivered rows
(``stored_rows``). A replayed batch after a restart rewrites the same batch folder, so each
file is applied exactly once; progress lives in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators import cleaning, deliveries
from kerbside.schemas import METER_FILES_SCHEMA
from kerbside.sources.bronze import read_delivered_csv


def manifest_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Manifest records as they land (Parquet files), oldest first."""
    return (spark.readStream.schema(METER_FILES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing))


# Finds the Bronze rows of files given by ``file_name``, ``delivery_week`` and ``header``; None when there are no files.
RowsOf = Callable[[DataFrame], DataFrame | None]


def csv_rows(spark: SparkSession, root: str, accept_all: bool = False) -> RowsOf:
    """Rows read from the CSV files under ``root``, columns matched by header; empty text is NULL.

    Spark lists the files to read by name, so the names of one micro-batch pass through the driver.
    Land the manifest in files of some thousand records, and ``files_per_batch`` bounds them.
    """
    def read(files: DataFrame) -> DataFrame | None:
        names = [r["file_name"] for r in files.select("file_name").collect()]
        return read_delivered_csv(spark, root, files, files=names, accept_all=accept_all) if names else None

    return read


def stored_rows(spark: SparkSession, path: str) -> RowsOf:
    """Rows from a Bronze table partitioned by ``delivery_week``; only the weeks of the batch's files are read."""
    def read(files: DataFrame) -> DataFrame | None:
        weeks = [f"DATE'{r[0]}'" for r in files.select("delivery_week").distinct().collect()]
        if not weeks:
            return None
        rows = spark.read.parquet(path).where(f"delivery_week IN ({', '.join(weeks)})").drop("delivery_week")
        return rows.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")

    return read


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def start_silver_ingest(spark: SparkSession, landing: str, rows_of: RowsOf, silver_path: str,
                        quarantine_path: str, checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the continuous Silver load; returns the running query.

    Silver rows carry the 26 Silver columns plus ``source_file``; rejected
    files go to ``quarantine_path`` with the names they miss.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(deliveries.header_validation(batch), "file_name")
        rejected = checked.filter("NOT accepted").select("file_name", "delivered_at", "header", "missing")
        rejected.write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        rows = rows_of(checked.filter("accepted").select("file_name", "delivery_week", "header"))
        if rows is not None:
            silver = cleaning.to_silver(rows, keep=["source_file"])
            silver.write.mode("overwrite").parquet(_batch_folder(silver_path, batch_id))

    writer = (manifest_stream(spark, landing, files_per_batch).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver rows loaded so far, with their source file."""
    from kerbside.schemas import SILVER_COLUMNS
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS, "source_file")
