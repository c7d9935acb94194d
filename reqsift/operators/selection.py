"""Exact quotas without ranking rows.

Every row carries a pseudo-random key. To take exactly ``n`` rows of a group it is
enough to know the key below which ``n`` rows lie; membership is then a plain
comparison, without a sort or a window over the rows. The key is found by counting
rows per key prefix, and again within the one prefix that holds the cut, until few
enough keys are left to look at them one by one.
"""

from __future__ import annotations

from collections import defaultdict
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

PREFIX_BITS = 12
FEW_KEYS = 1_024


def order_key(seed: int, purpose: str, *of: str) -> Column:
    """A seeded pseudo-random key that does not depend on partitioning; of one whole number it is unique."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(c) for c in of or ("request_id",)])


def _ranges(keys: DataFrame, shift: int, wanted: set[tuple[Any, int]]) -> DataFrame:
    """The rows of ``keys`` whose group and key prefix are among ``wanted`` (at most one pair per cut)."""
    schema = StructType([keys.schema["group"], StructField("_prefix", LongType())])
    groups, prefixes = zip(*wanted)
    pairs = keys.sparkSession.createDataFrame(pa.table({"group": pa.array(groups), "_prefix": pa.array(prefixes, pa.int64())}), schema)
    return keys.withColumn("_prefix", F.shiftright("key", shift)).join(F.broadcast(pairs), ["group", "_prefix"], "left_semi")


def key_cuts(keys: DataFrame, wanted: dict[Any, list[int]]) -> dict[Any, list[int | None]]:
    """For each group and each ``n`` wanted of it, the key below which exactly ``n`` of its rows lie.

    ``keys`` has the columns ``group`` and ``key``, keys being distinct within a
    group (rows that share the key at a cut stay together above it). A cut that
    takes the whole group is None.
    """
    cuts: dict[Any, list[int | None]] = {g: [None] * len(ns) for g, ns in wanted.items()}
    left = {(g, i): n for g, ns in wanted.items() for i, n in enumerate(ns)}  # rows of the cut's range below the cut
    within: dict[tuple[Any, int], int | None] = dict.fromkeys(left)  # the cut's range: a prefix of the last length
    few: dict[tuple[Any, int], tuple[int, int]] = {}
    rows, shift = keys, 64
    while left:
        longer = max(0, shift - PREFIX_BITS)
        counted = rows.groupBy("group", F.shiftright("key", longer).alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
        bins = defaultdict(list)
        for r in sorted(counted, key=lambda r: r["p"]):
            bins[r["group"], None if shift == 64 else r["p"] >> (shift - longer)].append((r["p"], r["n"]))
        for (g, i), n in list(left.items()):
            for prefix, size in bins[g, within[g, i]]:
                if n < size:
                    break
                n -= size
            else:
                del left[g, i]
                continue
            left[g, i], within[g, i] = n, prefix
            if longer == 0:
                cuts[g][i] = prefix
                del left[g, i]
            elif size <= FEW_KEYS:
                few[g, i] = (longer, prefix)
        shift = longer
        for cut in few.keys() & left.keys():
            g, i = cut
            few[cut] = (*few[cut], left.pop(cut))
        if left:
            rows = _ranges(keys, shift, {(g, within[g, i]) for g, i in left})
    for length in {f[0] for f in few.values()}:
        own = {cut: f for cut, f in few.items() if f[0] == length}
        held = defaultdict(list)
        for r in _ranges(keys, length, {(g, f[1]) for (g, _), f in own.items()}).select("group", "key").collect():
            held[r["group"], r["key"] >> length].append(r["key"])
        for (g, i), (_, prefix, n) in own.items():
            cuts[g][i] = sorted(held[g, prefix])[n]
    return cuts


def with_part(df: DataFrame, group: str, key: str, cuts: dict[Any, list[int | None]], out: str = "part") -> DataFrame:
    """Add ``out``, the number of its group's ``cuts`` that a row's key has reached: 0 below the first cut."""
    schema = StructType([StructField(group, df.schema[group].dataType), StructField("_cuts", ArrayType(LongType()))])
    columns = {group: pa.array(list(cuts)), "_cuts": pa.array(list(cuts.values()), pa.list_(pa.int64()))}
    table = df.sparkSession.createDataFrame(pa.table(columns), schema)  # one row per group
    reached = F.size(F.filter("_cuts", lambda c: c <= F.col(key)))
    return df.join(F.broadcast(table), group).select(*df.columns, reached.alias(out))
