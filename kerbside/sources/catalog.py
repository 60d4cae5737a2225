"""Publishing tables and views by name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """Make files at ``path`` queryable as table ``name`` (replacing any earlier one)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view."""
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view named ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` with ``df``, stored at ``path``, and return it read back."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    return spark.table(name)
