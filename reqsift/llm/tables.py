"""Tables that jobs write for themselves in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reqsift.session import run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder, and read from there.

    Every later use reads the files: nothing is computed twice, and a lost
    executor costs only the tasks it was running.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
