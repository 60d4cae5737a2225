"""Where jobs keep their outputs and lineage cuts.

Outputs of the bundled queries go under the shared folder the cluster names
in ``spark.checkpoint.dir``, each run in a fresh folder of its own, so a run
only ever replaces what it wrote itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_CONF} to a folder all executors can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``."""
    return f"{shared_root(spark)}/kerbside/{name}/run-{uuid.uuid4().hex[:12]}"


def readable_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path`` (missing or empty folders cannot)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def mark_done(spark: SparkSession, root: str, stage: str, run: str) -> None:
    """Record that ``run`` completed ``stage`` of a resumable job under ``root``; no other run has then."""
    spark.createDataFrame([(stage, run)], "stage string, run string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/stages/{stage}")


def is_done(spark: SparkSession, root: str, stage: str, run: str) -> bool:
    """Whether ``run`` was the last to write what ``stage`` writes under ``root``, and completed it."""
    path = f"{root.rstrip('/')}/stages/{stage}"
    return readable_table(spark, path) and spark.read.parquet(path).where(f"run = '{run}'").count() == 1


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    Cuts the lineage: later plans read the written files instead of
    recomputing ``df``, and survive the loss of any executor.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.mode("overwrite").parquet(folder, partitionBy=partition_by)
    return spark.read.parquet(folder)
