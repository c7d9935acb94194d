"""The next row of a table in the order of an id, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4_000
MOST_RANGES = 1 << 16

_NO_ID = -(1 << 63)


def _range_of(key: Column, edges: list[int]) -> Column:
    """How many of the sorted ``edges`` are at most ``key``, by halving steps."""
    width = 1 << len(edges).bit_length()
    padded = F.array(*[F.lit(e).cast("long") for e in edges]) if edges else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(width >> k) for k in range(1, width.bit_length())])
    # get() is null beyond the last edge, and a null condition means "no".
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(padded, at + step - 1) <= key, at + step).otherwise(at))


def with_next(rows: DataFrame, id_col: str, carried: dict[str, str], tie: str) -> DataFrame:
    """Add to each row values of the row after it in descending order of ``id_col``; after the last comes the first.

    ``carried`` maps new columns to the columns they take from the next row. Rows
    with equal ids stand in the order of ``tie``; rows without an id come last.

    The ids are cut into ranges of about equal size, each sorted by one task. The
    first row of every range also goes to the end of the range before it, so no
    range needs to see another one.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    keys = rows.select(key.alias("k"))
    n = min(MOST_RANGES, max(1, keys.count() // ROWS_PER_RANGE))
    edges = sorted({int(e) for e in keys.approxQuantile("k", [i / n for i in range(1, n)], 1 / (4 * n))}) if n > 1 else []
    at = _range_of(key, edges)
    first = {r["at"]: r["k"] for r in keys.select("k", _range_of(F.col("k"), edges).alias("at")).groupBy("at").agg(F.max("k").alias("k")).collect()}
    order = sorted(first, reverse=True)
    before = dict(zip(order, [order[-1], *order[:-1]] if order else []))
    heads = F.array(*[F.lit(first.get(i)).cast("long") for i in range(len(edges) + 1)])
    targets = F.array(*[F.lit(before.get(i)).cast("int") for i in range(len(edges) + 1)])

    home = rows.select("*", at.alias("_range"), key.alias("_key"))
    places = F.when(
        F.get(heads, F.col("_range")) == F.col("_key"), F.array(F.lit(-1), F.get(targets, F.col("_range")))
    ).otherwise(F.array(F.lit(-1)))
    placed = home.withColumn("_guest", F.explode(places))
    placed = placed.withColumn("_range", F.when(F.col("_guest") >= 0, F.col("_guest")).otherwise(F.col("_range")))
    guest = F.col("_guest") >= 0
    following = Window.partitionBy("_range").orderBy(guest, F.col("_key").desc(), tie)
    out = placed.select("*", *[F.lead(c).over(following).alias(name) for name, c in carried.items()])
    return out.where(~guest).drop("_range", "_key", "_guest")
