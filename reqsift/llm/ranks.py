"""Ranks and running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK_ROWS = 100_000


def with_rank(rows: DataFrame, by: list[str], order: str, total_rows: int, rank: str = "rank", sums: str | None = None) -> DataFrame:
    """Add the 0-based ``rank`` of each row in its group, in the order of ``order``, a hash (long).

    With ``sums``, ``rank`` is the sum of that column over the rows before instead.
    A group is cut into ranges of the hash, so that even a group with all
    ``total_rows`` rows is ranked by many tasks.
    """
    bits = max(0, (total_rows // TASK_ROWS).bit_length())
    part = F.shiftright(F.col(order), 64 - bits) if bits else F.lit(0).cast("long")
    cut = rows.withColumn("_part", part)
    value = F.col(sums) if sums else F.lit(1)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy(*by, "_part").agg(F.sum(value).alias("_sum"))
    offsets = parts.select(*by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(inner), F.lit(0))
    return cut.join(offsets, [*by, "_part"]).withColumn(rank, F.col("_offset") + within).drop("_part", "_offset")
