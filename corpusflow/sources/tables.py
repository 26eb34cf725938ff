"""Reading the input tables of a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    """Read one table; naming ``columns`` keeps the Parquet scan to those columns."""
    df = spark.read.parquet(table_path(tables, name))
    return df.select(*columns) if columns else df
