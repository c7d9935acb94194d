"""JSON report documents and Parquet report tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row (or few-row) report as JSON, keeping null fields as JSON null."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json_document(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back (the written table is the lineage cut)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def report_path(folder: str, name: str) -> str:
    return os.path.join(folder, name)
