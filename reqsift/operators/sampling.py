"""Exact-size sampling: stratified subsample, holdout split, k folds, raw sample.

Sizes are decided on the driver from the per-label counts (one small
aggregate); a row is in if its seeded hash lies below the cut that gives its label
this size (see :mod:`reqsift.operators.selection`). The result does not depend on
how the input is partitioned. Request ids must be distinct.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.operators.selection import key_cuts, order_key, with_part
from reqsift.session import cut_lineage


def label_counts(df: DataFrame, label: str = "y") -> dict[int, int]:
    """Rows per label, collected (one row per label)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def allocate(counts: dict, total_kept: int) -> dict:
    """Split ``total_kept`` over labels in proportion to ``counts``.

    Each label gets ``floor(n_c * total_kept / n)``; the rows still missing go one
    each to the labels with the largest fractional parts, ties to the lower label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (k * total_kept) // n for c, k in counts.items()}
    missing = total_kept - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * total_kept) % n), c))
    for c in by_remainder[:missing]:
        base[c] += 1
    return base


def test_rows(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly (``test_size`` as written in decimal)."""
    return math.ceil(Fraction(str(test_size)) * n)


def _keys(df: DataFrame, group: Column, key: Column) -> DataFrame:
    """Two short columns of ``df``, computed once: all that finding the cuts reads."""
    return cut_lineage(df.select(group.alias("group"), key.alias("key")))


def stratified_subsample(df: DataFrame, sample_size: int, seed: int = 42, stratify: bool = True, label: str = "y") -> DataFrame:
    """Exactly ``sample_size`` rows (all rows if fewer), keeping each label's share."""
    key = order_key(seed, "subsample")
    keys = _keys(df, F.col(label) if stratify else F.lit(0), key)
    counts = label_counts(keys, "group")
    if sum(counts.values()) <= sample_size:
        return df
    cuts = key_cuts(keys, {c: [n] for c, n in allocate(counts, sample_size).items()})
    grouped = df.withColumns({"_group": F.col(label) if stratify else F.lit(0), "_key": key})
    return with_part(grouped, "_group", "_key", cuts, "_part").filter(F.col("_part") == 0).select(*df.columns)


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, stratify: bool = True, label: str = "y") -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``train_order``, a key whose order is the training order.

    ``n_test = ceil(test_size * n)``; each label's train share is allocated with
    :func:`allocate`. A label with one row cannot be stratified and is an error.
    """
    key = order_key(seed, "split")
    group = F.col(label) if stratify else F.lit(0)
    keys = _keys(df, group, key)
    counts = label_counts(keys, "group")
    n = sum(counts.values())
    singles = [c for c, k in counts.items() if k < 2]
    if stratify and singles:
        raise ValueError(f"labels {singles} have a single row; a stratified split needs at least two")
    cuts = key_cuts(keys, {c: [k] for c, k in allocate(counts, n - test_rows(n, test_size)).items()})
    dealt = with_part(df.withColumns({"_group": group, "train_order": key}), "_group", "train_order", cuts, "_part")
    return dealt.select(*df.columns, F.when(F.col("_part") == 0, "train").otherwise("test").alias("split"), "train_order")


def fold_sizes(counts_in_order: list[tuple[int, int]], k: int) -> dict[int, list[int]]:
    """Rows per fold for each label, labels laid end to end in the given order."""
    sizes = {}
    start = 0
    for label, n in counts_in_order:
        sizes[label] = [_positions_mod(start, n, k, i) for i in range(k)]
        start += n
    return sizes


def _positions_mod(start: int, n: int, k: int, i: int) -> int:
    """How many j in [start, start + n) have j mod k == i."""

    def upto(m):
        return (m - i + k - 1) // k if m > i else 0

    return upto(start + n) - upto(start)


def stratified_kfold(split: DataFrame, k: int = 5, label: str = "y") -> DataFrame:
    """Assign the train rows of :func:`train_test_split` to ``k`` label-balanced folds.

    Within a label, folds are consecutive blocks in training order, fold 0
    first; the per-label fold sizes come from laying the labels end to end, the
    label first seen in training order first.
    """
    train = split.filter(F.col("split") == "train")
    keys = _keys(train, F.col(label), F.col("train_order"))
    counts = label_counts(keys, "group")
    if not counts:
        return train.withColumn("fold", F.lit(None).cast("int"))
    seen_first = keys.agg(F.min_by("group", "key").alias("label")).first()["label"]
    ordered = [(seen_first, counts[seen_first])] + sorted((c, v) for c, v in counts.items() if c != seen_first)
    ends = {c: list(accumulate(sizes))[:-1] for c, sizes in fold_sizes(ordered, k).items()}
    return with_part(train, label, "train_order", key_cuts(keys, ends), "fold")


def groups_to_take(kinds: dict[tuple[int, int], int], share: float) -> dict[tuple[int, int], int]:
    """How many groups of each kind make up ``share`` of either label's rows.

    A kind is a group's number of rows with label 0 and 1, and ``kinds`` says how
    many such groups there are. Rounding leaves some rows over or short; the next
    kinds make up for them, groups of both labels first and small groups last.
    """
    taken, due = {}, [0.0, 0.0]
    for kind in sorted(kinds, key=lambda k: (0 in k, -sum(k), k)):
        exact = share * kinds[kind]
        owed = sum(d * n for d, n in zip(due, kind)) / sum(n * n for n in kind)
        taken[kind] = min(max(round(exact + owed), 0), kinds[kind])
        due = [d + (exact - taken[kind]) * n for d, n in zip(due, kind)]
    return taken


def deal_twins(df: DataFrame, shares: list[float], seed: int = 42, label: str = "y") -> DataFrame:
    """Deal rows of label 0 or 1 into parts 0, 1, ... of the given ``shares``, equal requests always into the same one.

    Requests are equal, or twins, if method and text are the same, whatever their
    labels. Each part holds its share of either label's rows but for about the size of the
    largest group of twins. Adds the column ``part``.
    """
    twins = order_key(seed, "twins", "method", "raw_request")
    sizes = df.groupBy(twins.alias("key")).agg(*[F.count_if(F.col(label) == c).alias(f"n{c}") for c in (0, 1)])
    groups = cut_lineage(sizes.select(F.concat_ws(":", "n0", "n1").alias("group"), "key"))
    left = {tuple(map(int, kind.split(":"))): n for kind, n in label_counts(groups, "group").items()}
    ends: dict[str, list[int]] = {f"{a}:{b}": [] for a, b in left}
    for i in range(len(shares) - 1):
        for kind, n in groups_to_take(left, shares[i] / sum(shares[i:])).items():
            end = ends["{}:{}".format(*kind)]
            end.append(n + (end[-1] if end else 0))
            left[kind] -= n
    parts = with_part(groups, "group", "key", key_cuts(groups, ends)).select(F.col("key").alias("_twins"), "part")
    return df.withColumn("_twins", twins).join(parts, "_twins").select(*df.columns, "part")


def sample_rows(raw: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` raw rows without replacement, in seeded hash order.

    Identical copies of a request share a key, so either copy may be drawn;
    the top-n is a ``TakeOrderedAndProject`` that keeps n rows per partition.
    """
    return raw.orderBy(order_key(seed, "sample"), "request_id").limit(n)


def split_summary(split: DataFrame, seed: int = 42, label: str = "y") -> DataFrame:
    """Train and test sizes, their mean label and the seed, as one row."""
    is_train = F.col("split") == "train"
    return split.agg(
        F.count_if(is_train).cast("long").alias("train_size"),
        F.count_if(~is_train).cast("long").alias("test_size"),
        F.avg(F.when(is_train, F.col(label))).alias("positive_ratio_train"),
        F.avg(F.when(~is_train, F.col(label))).alias("positive_ratio_test"),
    ).withColumn("random_state", F.lit(seed).cast("int"))


def class_weights(df: DataFrame, label: str = "y") -> DataFrame:
    """Balanced weights: total rows / (labels present * rows of the label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_whole())
    classes = F.count(F.lit(1)).over(_whole())
    return counts.select(label, "rows", (total / (classes * F.col("rows"))).alias("weight"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()
