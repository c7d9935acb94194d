"""Headed CSV: reading raw request exports and writing report tables.

Raw exports use standard double-quote quoting: quotes inside quoted cells are
doubled and quoted cells may hold line breaks, so records are parsed with
``multiLine`` (each file is then read by one task). Reports are written so that
they read back unchanged: white space is never trimmed and an empty string is
written quoted, which keeps it apart from a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsift.config import MISSING_TOKENS
from reqsift.functions.text import python_whitespace
from reqsift.sources.tables import null_tokens

# Read-side marker for "no value": unquoted empty cells become it (and then
# null), while a quoted empty cell stays an empty string.
_NULL_MARK = "\u0000"

# Where a record stands: its file, the block of the file that one task reads, and its place there.
FILE_ORDER = ("_file", "_block", "_pos")


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The raw column names of the CSV files under ``path`` (a blank name reads as ``_c<i>``)."""
    return _reader(spark).csv(path).columns


def clean_header(names: list[str], first_as_label: bool = True) -> list[str]:
    """Strip Python white space from each name; the first column is always ``label``."""
    ws = python_whitespace()
    cleaned = [n.strip(ws) for n in names]
    if first_as_label and cleaned:
        cleaned[0] = "label"
    return cleaned


def header_table(spark: SparkSession, path: str, first_as_label: bool = True) -> DataFrame:
    """``position, name`` of the cleaned header, one row per column (1-based)."""
    names = clean_header(header_names(spark, path), first_as_label)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, name string")


def read_request_csv(
    spark: SparkSession, path: str, tokens=MISSING_TOKENS, first_as_label: bool = True, with_order: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read every CSV part file under ``path`` as string columns.

    The header is cleaned (:func:`clean_header`), and empty cells and cells
    equal to a missing-value token become null. With ``with_order`` the rows
    carry ``_file``, ``_block`` and ``_pos``, their order in the files. Files whose
    cells hold no line breaks may be read with ``line_breaks=False``; many tasks then
    share a large file.
    """
    raw = _reader(spark).option("multiLine", line_breaks).csv(path)
    names = clean_header(raw.columns, first_as_label)
    if not with_order:
        return null_tokens(raw.toDF(*names), names, tokens)
    order = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    return null_tokens(raw.select("*", *order).toDF(*names, *FILE_ORDER), names, tokens)


def with_row_id(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``row_id``, a record's position among all ``records``, files in name order, counted from 0.

    Both carry ``FILE_ORDER`` from the same materialised read. Only one line per file
    block is put in order, never the records.
    """
    blocks = records.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(starts, ["_file", "_block"]).withColumn("row_id", F.col("_pos") + F.col("_shift")).drop("_shift")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV that :func:`read_csv` reads back exactly."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a folder written by :func:`write_csv`; strings come back as written."""
    reader = _reader(spark).option("nullValue", _NULL_MARK)
    df = reader.csv(path)
    if schema:
        from pyspark.sql.types import _parse_datatype_string

        target = _parse_datatype_string(schema)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    return df
