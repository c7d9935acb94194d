"""Ingesting a raw CSV export into the clean request table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators.prepare import PREPARE_INPUT, label_and_split, prepared_columns, quarantine, with_names
from reqsift.session import cut_lineage
from reqsift.sources.csv import FILE_ORDER, read_request_csv, with_row_id
from reqsift.sources.reports import write_table


def ingest_request_csv(spark: SparkSession, path: str, out: str, line_breaks: bool = True) -> DataFrame:
    """Read the CSV export under ``path`` (header cleaned, tokens as null), dedup with
    file order as arrival order, parse labels and write the prepared table (Parquet)
    and the quarantine table under ``out``. Returns the prepared table.

    Column names may be in upper or lower case. Files without a ``request_id`` give
    their rows a ``row_id`` instead: the record's position over all files, from 0.
    ``line_breaks=False`` splits large files whose cells hold no line breaks.
    """
    raw = with_names(read_request_csv(spark, path, with_order=True, line_breaks=line_breaks), PREPARE_INPUT)
    if "request_id" in raw.columns:
        row_key = "request_id"
        labelled, _ = label_and_split(raw.withColumn(row_key, F.col(row_key).cast("bigint")), order=FILE_ORDER)
    else:
        row_key = "row_id"
        records = cut_lineage(raw.select(*[c for c in PREPARE_INPUT if c in raw.columns], *FILE_ORDER))
        labelled, _ = label_and_split(records, order=FILE_ORDER)
        labelled = with_row_id(labelled, records)
    labelled = cut_lineage(labelled)
    write_table(quarantine(labelled), os.path.join(out, "quarantine"))
    return write_table(prepared_columns(labelled.filter(F.col("y").isNotNull()), keep=(row_key,)), os.path.join(out, "prepared"))
