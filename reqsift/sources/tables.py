"""Reading the request tables.

The logs come from CSV exports, so a text cell that equals one of the
missing-value tokens means "missing"; every reader here turns such cells into
nulls before any other step.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reqsift.config import MISSING_TOKENS


def null_token(col: Column, tokens=MISSING_TOKENS) -> Column:
    """``col`` with missing-value tokens (and the empty string) replaced by null."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def null_tokens(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> DataFrame:
    """Apply :func:`null_token` to ``columns`` (default: every string column)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    targets = set(columns)
    return df.select(
        *[null_token(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_requests(spark: SparkSession, folder: str, name: str = "http_requests") -> DataFrame:
    """Read a request log with missing-value tokens as null."""
    return null_tokens(read_table(spark, folder, name))
