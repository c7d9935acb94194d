"""Near-duplicate embeddings by Euclidean locality-sensitive hashing, confirmed by exact cosines.

A normalised vector is projected on random directions; each projection, shifted
at random, is cut into steps of ``STEP``. ``PROJECTIONS`` steps together name a
bucket, in each of ``TABLES`` tables. Vectors that share a bucket are compared by
exact cosines in double precision, which gives the components; links are then
counted inside each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.blocks import Members, compare_groups, components_by
from reqsift.llm.graph import connected_components
from reqsift.llm.shingles import mix
from reqsift.llm.tables import written

COSINE = 0.95
STEP = 2.0
PROJECTIONS = 18
TABLES = 150  # a pair at the threshold meets in none with a probability of 1 in a million
SEED = 20


def _unit(values: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, zero or not finite throughout."""
    if values is None or not len(values):
        return None
    vector = np.array([np.nan if v is None else v for v in values], dtype=np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        vector = vector / (np.abs(vector).max() or 1.0)  # so that squares neither overflow nor vanish
        length = np.sqrt((vector * vector).sum())
    return vector / length if np.isfinite(length) and length > 0 else None


def bucket_names(vectors: np.ndarray) -> np.ndarray:
    """The bucket of every vector (one per row) in every table."""
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ directions + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
    names = np.full((len(vectors), TABLES), vectors.shape[1], dtype=np.uint64) + np.arange(TABLES, dtype=np.uint64)
    for k in range(PROJECTIONS):
        names = mix(names + steps[:, k::PROJECTIONS].astype(np.uint64))
    return names.astype(np.int64)


def _prepared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = [_unit(v) for v in batch["embedding"]]
        for width in sorted({len(u) for u in units if u is not None}):
            at = [i for i, u in enumerate(units) if u is not None and len(u) == width]
            vectors = np.stack([units[i] for i in at])
            yield pd.DataFrame(
                {
                    "node": batch["node"].to_numpy()[at],
                    "copies": batch["copies"].to_numpy()[at],
                    "vector": [v.tobytes() for v in vectors],
                    "buckets": list(bucket_names(vectors)),
                }
            )


def _components(group: Members) -> pd.DataFrame:
    """Members of a bucket that links connect, hung on one of them."""
    vectors = np.stack([np.frombuffer(v, dtype=np.float64) for v in group["vector"]])
    root = components_by(len(vectors), lambda i, others: vectors[others] @ vectors[i] >= COSINE)
    hung = root != np.arange(len(root))
    return pd.DataFrame({"a": group["node"][hung], "b": group["node"][root[hung]]})


def _counts(group: Members) -> pd.DataFrame:
    """The rows that each member of a component is linked with in this call."""
    vectors = np.stack([np.frombuffer(v, dtype=np.float64) for v in group["vector"]])
    block, copies = group["block"], group["copies"]
    links = np.zeros(len(vectors), dtype=np.int64)
    for at in range(0, len(vectors), 256):
        near = vectors[at : at + 256] @ vectors.T >= COSINE
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if block.min() != block.max():  # members of one block are counted in the block's own call
            near &= block[at : at + 256, None] != block[None, :]
        links[at : at + 256] = near @ copies
    return pd.DataFrame({"node": group["node"], "links": links})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link near copies among ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept; one row per row.

    Two vectors are linked if their cosine is at least 0.95. ``n_links`` counts the
    rows linked with this one, ``component_id`` is the smallest vec_id that links
    lead to, and ``kept`` says that it is the row's own. A vector that is null,
    zero, or holds a null or non-finite component is linked with nothing, as are
    vectors of different lengths. A row without a vec_id counts as a link of
    others but names no component.
    """
    rows = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("node"))
    copies = rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.any_value("embedding").alias("embedding"))
    prepared = copies.select("node", "copies", "embedding").mapInPandas(
        _prepared, "node long, copies long, vector binary, buckets array<bigint>"
    )
    prepared = written(prepared, "unit-vectors")
    met = prepared.select("node", F.explode("buckets").alias("bucket"))
    held = prepared.select("node", "vector", "copies")
    found = compare_groups(met, "bucket", held.select("node", "vector"), _components, "a long, b long")
    roots = connected_components(found, "near-vectors")
    members = roots.union(roots.select("root", "root").distinct())
    counts = compare_groups(members, "root", held, _counts, "node long, links long")
    links = counts.groupBy("node").agg(F.sum("links").alias("links"))

    sets = copies.select("node", "copies", "first_id").join(prepared.select("node", F.lit(True).alias("sound")), "node", "left")
    sets = sets.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = sets.groupBy("root").agg(F.min("first_id").alias("component"))
    sets = sets.join(lowest, "root").select("node", "sound", "copies", "links", "component")
    out = rows.select("vec_id", "node").join(sets, "node", "left")
    component = F.when(F.col("sound"), F.col("component")).otherwise(F.col("vec_id"))
    component = F.when(F.col("vec_id").isNotNull(), component)
    return out.select(
        "vec_id",
        F.when(F.col("sound"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
