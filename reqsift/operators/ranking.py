"""Exact ranks and running sums without a single-partition window.

A window ordered over a whole group puts that group in one task: a model
version may hold a third of all scores. Instead rows carry
a ``bucket`` that is monotone in the sort order. Per-bucket totals form a small
table whose prefix sums give every bucket its offset; the window then runs
inside each (group, bucket), which keeps every task small.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.session import broadcast_small


def value_bucket(df: DataFrame, value: str, buckets: int = 1024, out: str = "_bucket") -> DataFrame:
    """Add a bucket that never decreases along the number ``value``.

    The edges are approximate quantiles over ``df``, so no bucket holds much more than its
    share of the rows however closely the values lie, as long as they differ.
    """
    shares = [i / buckets for i in range(1, buckets)]
    edges = {e for e in df.approxQuantile(value, shares, 1 / (4 * buckets)) if math.isfinite(e)}
    splits = [-math.inf, *sorted(edges or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol=out, handleInvalid="keep").transform(df)
    return bucketed.withColumn(out, F.col(out).cast("int"))


def ordered_scan(
    df: DataFrame,
    by: list[str],
    bucket: str,
    order: list[Column],
    sums: dict[str, Column] | None = None,
    rank: str | None = "rank",
) -> DataFrame:
    """Add, per group ``by``, the 0-based ``rank`` and for each ``sums`` entry the
    sum over all rows strictly before the row, in the order (``bucket``, ``order``).

    ``bucket`` must be a column of ``df`` that never decreases along ``order``.
    """
    sums = sums or {}
    keys = list(by) + [bucket]
    tot_aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_t_{name}") for name, c in sums.items()]
    totals = df.groupBy(*keys).agg(*tot_aggs)
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    joined = df.join(broadcast_small(offsets), keys)
    inner = Window.partitionBy(*keys).orderBy(*order)
    inner_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    if rank:
        cols.append((F.col("_o_n") + F.row_number().over(inner) - 1).alias(rank))
    for name, c in sums.items():
        cols.append((F.col(f"_o_{name}") + F.coalesce(F.sum(c).over(inner_before), F.lit(0))).alias(name))
    out = joined.select(*df.columns, *cols)
    return out
