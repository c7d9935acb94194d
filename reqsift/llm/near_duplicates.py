"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each hash function gives a set two values, the smallest and the largest hash of
its shingles; two sets agree on either with the probability of their Jaccard
similarity. ``HASHES`` functions so yield twice as many values, which are cut
into bands. Sets that share a band meet in a bucket; those whose values agree
often enough form loose groups, and the links inside a loose group are decided
on the full sets. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.blocks import Members, compare_groups, components_by
from reqsift.llm.graph import connected_components
from reqsift.llm.shingles import SIMILARITY, mix, shingle_sets
from reqsift.llm.tables import written

HASHES = 64
BAND_VALUES = 4  # 32 bands: a pair at the threshold shares none with a probability of 5 in a million
LEAST_AGREEMENT = 0.58  # a pair at the threshold agrees less often with a probability of 5 in a million

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray, slice_rows: int = 4096) -> np.ndarray:
    """The smallest and largest value of every hash function over a non-empty set, in 16 bits that tell values apart."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(HASHES, dtype=np.uint32)
    for at in range(0, len(shingles), slice_rows):
        values = ((shingles[at : at + slice_rows, None] * _FACTORS) >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    return ((np.concatenate([low, high]) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    return int(mix(shingles.sum(dtype=np.uint64) + mix(np.uint64([len(shingles)])))[0].astype(np.int64))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"].tolist()))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"].astype("Int64").array,
                "n_shingles": [len(s) for s in sets],
                # A plain column would turn to floating point where an empty text has no name.
                "node": pd.array([set_id(s) if len(s) else None for s in sets], dtype="Int64"),
                "signature": [signature(s).tobytes() if len(s) else None for s in sets],
            }
        )


def _alike(group: Members) -> pd.DataFrame:
    """Members of a bucket whose signatures agree, directly or through others, hung on one of them."""
    values = np.frombuffer(b"".join(group["signature"]), dtype=np.uint16).reshape(len(group["node"]), -1)
    least = LEAST_AGREEMENT * values.shape[1]
    root = components_by(len(values), lambda i, others: (values[others] == values[i]).sum(axis=1) >= least)
    return _edges(group["node"], root)


def _linked(group: Members) -> pd.DataFrame:
    """Members of a loose group that are linked on their full sets, directly or through others."""
    sets = list(shingle_sets(group["text"].tolist()))
    # A doc_id can stand for several texts; only the one that the node names counts.
    own = np.array([len(s) > 0 and set_id(s) == node for s, node in zip(sets, group["node"])])
    nodes, sets = group["node"][own], [s for s, keep in zip(sets, own) if keep]
    if len(nodes) < 2:
        return _edges(nodes, np.arange(len(nodes)))
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    shingle = np.split(shingle, np.cumsum(sizes)[:-1])
    marked = np.zeros(max(s.max() for s in shingle) + 1, dtype=bool)
    part, whole = SIMILARITY

    def near(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), dtype=bool)
        fit = np.flatnonzero((whole * sizes[others] >= part * sizes[i]) & (whole * sizes[i] >= part * sizes[others]))
        marked[shingle[i]] = True
        for at in range(0, len(fit), 256):
            some = others[fit[at : at + 256]]
            starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
            both = np.add.reduceat(marked[np.concatenate([shingle[j] for j in some])], starts, dtype=np.int64)
            hit[fit[at : at + 256]] = whole * both >= part * (sizes[some] + sizes[i] - both)
        marked[shingle[i]] = False
        return hit

    return _edges(nodes, components_by(len(nodes), near))


def _edges(nodes: np.ndarray, root: np.ndarray) -> pd.DataFrame:
    hung = root != np.arange(len(root))
    return pd.DataFrame({"a": nodes[hung], "b": nodes[root[hung]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept; one row per row of ``docs``.

    Two documents are linked if their shingle sets share at least 75 of every 100
    shingles in either. ``component_id`` is the smallest doc_id that links lead to,
    and ``kept`` says that it is the document's own. A text without words (or
    null) is linked with nothing. A row without a doc_id gets no component and is
    kept. Rows that repeat a doc_id share its component.
    """
    prints = written(
        docs.select("doc_id", "text").mapInPandas(_signatures, "doc_id long, n_shingles long, node long, signature binary"),
        "signatures",
    )
    named = prints.where("node is not null and doc_id is not null")
    first = named.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    # A row that repeats another in doc_id and text only repeats its comparisons.
    sets = named.join(first.withColumnRenamed("first_id", "doc_id"), ["node", "doc_id"], "left_semi")
    sets = written(sets.select("node", "signature"), "distinct-signatures")

    width = 2 * BAND_VALUES
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(2 * HASHES // BAND_VALUES - 1)),
        lambda i: F.xxhash64(F.substring("signature", i * width + 1, F.lit(width)), i),
    )
    bucketed = sets.select("node", F.explode(bands).alias("bucket"))
    alike = compare_groups(bucketed, "bucket", sets, _alike, "a long, b long")
    loose = connected_components(alike, "loose-groups")

    members = loose.union(loose.select("root", "root").distinct())
    texts = docs.select(F.col("doc_id").alias("first_id"), "text").join(members.join(first, "node"), "first_id")
    confirmed = compare_groups(members, "root", texts.select("node", "text"), _linked, "a long, b long")
    linked = connected_components(confirmed, "near-duplicates")

    # The smallest doc_id of each component of sets, then of each document's set.
    rooted = first.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    by_set = rooted.join(lowest, "root").select("node", "component")
    out = prints.select("doc_id", "n_shingles", "node").join(by_set, "node", "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
