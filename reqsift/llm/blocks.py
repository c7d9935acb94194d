"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2_048

Members = dict[str, np.ndarray]


def compare_groups(
    rows: DataFrame,
    group: str,
    held: DataFrame,
    compare: Callable[[Members], pd.DataFrame],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Call ``compare`` so that any two members of a ``group`` meet in at least one call, and collect what it returns.

    ``rows`` names the members: the group and a ``node``; ``held`` has what is to
    be compared, by ``node``, and is only sent where a node has company. A group
    of more than ``block_rows`` is dealt out to blocks, and each pair of blocks is
    a call of its own; ``compare`` finds a member's block in column ``block`` (0 in
    a group of one block).
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    sized = rows.join(sizes, group).withColumn("_blocks", blocks)
    sized = sized.withColumn("block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    tasks = sized.withColumn("_other", other).withColumn(
        "_task", F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other")
    )
    dealt = tasks.drop("_n", "_blocks", "_other").join(held, "node")
    dealt = dealt.repartition(group, "_task").sortWithinPartitions(group, "_task")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_: list[pd.DataFrame] = []
        for batch in batches:
            key = batch[group].to_numpy(), batch["_task"].to_numpy()
            if open_ and open_[-1][group].iloc[-1] == key[0][0] and open_[-1]["_task"].iloc[-1] == key[1][0]:
                change = np.flatnonzero((key[0] != key[0][0]) | (key[1] != key[1][0]))
                if not len(change):
                    open_.append(batch)
                    continue
                open_.append(batch.iloc[: change[0]])
                batch = batch.iloc[change[0] :]
            if open_:
                yield from _calls(pd.concat(open_), group, compare)
            # The last group may go on in the next batch.
            last = batch[(batch[group] == batch[group].iloc[-1]) & (batch["_task"] == batch["_task"].iloc[-1])]
            open_ = [last]
            if len(batch) > len(last):
                yield from _calls(batch.iloc[: len(batch) - len(last)], group, compare)
        if open_:
            yield from _calls(pd.concat(open_), group, compare)

    return dealt.mapInPandas(run, schema)


def _calls(rows: pd.DataFrame, group: str, compare: Callable[[Members], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = {c: rows[c].to_numpy() for c in rows.columns}
    new = (columns[group][1:] != columns[group][:-1]) | (columns["_task"][1:] != columns["_task"][:-1])
    cuts = [0, *(np.flatnonzero(new) + 1), len(rows)]
    found = [compare({c: v[lo:hi] for c, v in columns.items()}) for lo, hi in zip(cuts[:-1], cuts[1:]) if hi - lo > 1]
    if found:
        yield pd.concat(found)


def components_by(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest member reachable from each of ``n`` members.

    ``near(i, others)`` says which of ``others`` are linked with i. Members that
    are reached already are not compared again, so a dense group takes few
    comparisons, and no link between two components can be missed.
    """
    root = np.full(n, -1)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        root[first] = first
        queue = [first]
        while queue and len(left):
            hit = near(queue.pop(), left)
            root[left[hit]] = first
            queue.extend(left[hit])
            left = left[~hit]
    return root
