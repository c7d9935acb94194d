"""Ranked lexical search of many queries at once over all documents.

Queries of one batch share terms. The terms that stand in exactly the same queries
form a set whose weight in a document is summed once. The queries are then sums of such
sets, most shared sets first, in a tree: what two queries have in common from its root on is
added up once for both. A task scores a block of documents at a time and keeps only the best of each query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_PASS = 2_000
BLOCK_CELLS = 1 << 22  # terms times documents scored at once
BLOCK_BYTES = 1 << 22

# Terms are runs of ASCII digits, ASCII letters and all other characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_END = b"."  # stands between documents; never a term


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` with A-Z lower-cased, repeats included; null has none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Node:
    """A sum of shared term sets: the parent's sum and the set ``terms`` (positions in the batch's term list)."""

    terms: np.ndarray
    queries: list[int] = field(default_factory=list)
    children: dict[int, Node] = field(default_factory=dict)


def share_terms(queries: list[list[bytes]]) -> tuple[dict[bytes, int], Node]:
    """Number the terms of ``queries`` and build the tree of the sums that they share.

    The n-th repeat of a term counts as a term of its own, shared by the queries that hold it n times or more.
    """
    holders: dict[tuple[bytes, int], list[int]] = defaultdict(list)
    for q, terms in enumerate(queries):
        seen: dict[bytes, int] = defaultdict(int)
        for term in terms:
            seen[term] += 1
            holders[term, seen[term]].append(q)
    number = {t: i for i, t in enumerate(sorted({t for t, _ in holders}))}
    sets: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for (term, _), where in holders.items():
        sets[tuple(where)].append(number[term])
    root = Node(np.zeros(0, dtype=np.int64))
    at = [root] * len(queries)
    for k, where in enumerate(sorted(sets, key=lambda w: (-len(w), w))):
        terms = np.array(sets[where])
        for q in where:
            at[q] = at[q].children.setdefault(k, Node(terms))
    for q, node in enumerate(at):
        if node is not root:
            node.queries.append(q)
    return number, root


def _blocks(batches: Iterator[pa.RecordBatch], number: dict[bytes, int], most_docs: int) -> Iterator[tuple]:
    """Per block of documents: their ids, term totals, and (document, term, count) of the numbered terms."""

    def block(part: pa.RecordBatch) -> tuple:
        texts = part.column("_text").cast(pa.binary()).to_pylist()
        tokens = b" . ".join(t.translate(_TERM_BYTES) for t in [*texts, b""]).split()
        ids = np.fromiter((known(t, -1) for t in tokens), np.int64, len(tokens))
        ends = np.flatnonzero(ids == -2)
        totals = np.diff(ends, prepend=-1) - 1
        doc = np.repeat(np.arange(len(ends)), totals + 1)
        held = ids >= 0
        pairs, counts = np.unique(doc[held] * width + ids[held], return_counts=True)
        return part.column("_id"), totals, pairs // width, pairs % width, counts

    known, width = {**number, _END: -2}.get, max(1, len(number))
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(zero_copy_only=False).astype(np.int64))
        lo = 0
        while lo < batch.num_rows:
            full = int(np.searchsorted(size, (size[lo - 1] if lo else 0) + BLOCK_BYTES))
            hi = min(max(lo + 1, full), lo + most_docs)
            yield block(batch.slice(lo, hi - lo))
            lo = hi


def _statistics(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all terms in them, and the documents that hold each numbered term."""
    n = len(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n + 2, dtype=np.int64)
        for _, totals, _, term, _ in _blocks(batches, number, 1 << 20):
            sums[:n] += np.bincount(term, minlength=n)
            sums[n:] += (totals > 0).sum(), totals.sum()
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"term": pa.array(at), "n": pa.array(sums[at])})

    sums = np.zeros(n + 2, dtype=np.int64)
    for row in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row["term"]] = row["n"]
    return int(sums[n]), int(sums[n + 1]), sums[:n]


def search(docs: DataFrame, queries: DataFrame, query_id: str, top: int = 20, per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``top`` documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and ``text``; other columns are
    ignored. Scores follow BM25 in integers. Only scores above 0 count; equal scores stand by ascending
    ``doc_id``. Repeated documents are ranked each for itself. Null texts have no terms. A
    document without an id counts in the statistics, but is never listed. The texts of
    rows with one ``query_id`` form one query; exact repeats of a row add nothing.

    Two passes over the documents serve ``per_pass`` queries, whose texts are sent to all tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.coalesce("text", F.lit("")).alias("_text"))
    own = queries.select(F.col(query_id).alias("query"), "text").where("text is not null").distinct()
    own = own.groupBy("query").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    passes = max(1, math.ceil(own.count() / per_pass))
    id_type = own.schema["query"].dataType
    found = None
    for i in range(passes):
        part = own.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).collect() if passes > 1 else own.collect()
        best = _best(rows, [terms_of(r["text"]) for r in part], top)
        names = spark.createDataFrame([(n, r["query"]) for n, r in enumerate(part)], f"n int, `{query_id}` {id_type.simpleString()}")
        named = best.join(F.broadcast(names), "n")  # at most per_pass rows
        found = named if found is None else found.unionByName(named)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("n", query_id).orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= top).select(query_id, "rank", "doc_id", "score")


def _best(rows: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """``n`` (the query's number), ``doc_id`` and ``score`` of at least the ``top`` documents of each query."""
    number, root = share_terms(queries)
    n_docs, n_terms, holding = _statistics(rows, number)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    schema = "n int, doc_id long, score long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, dtype=np.int64) for _ in queries]
        scores = list(ids)
        least = np.ones(len(queries), dtype=np.int64)
        for doc_ids, totals, doc, term, tf in _blocks(batches, number, max(16, BLOCK_CELLS // max(1, len(number)))):
            length = 75 + (25 * totals * n_docs) // max(1, n_terms)
            cells = np.zeros((len(number), len(totals)), dtype=np.int64)
            cells[term, doc] = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * length[doc]))
            named = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            doc_ids = doc_ids.fill_null(0).to_numpy()
            open_ = [(child, np.zeros(len(totals), dtype=np.int64)) for child in root.children.values()]
            while open_:
                node, above = open_.pop()
                sums = above + (cells[node.terms[0]] if len(node.terms) == 1 else cells[node.terms].sum(axis=0))
                open_.extend((child, sums) for child in node.children.values())
                for q in node.queries:
                    hit = np.flatnonzero((sums >= least[q]) & named)
                    if len(hit):
                        i, s = np.concatenate((ids[q], doc_ids[hit])), np.concatenate((scores[q], sums[hit]))
                        first = np.lexsort((i, -s))[:top]
                        ids[q], scores[q] = i[first], s[first]
                        if len(first) == top:
                            least[q] = s[first[-1]]
        n = np.repeat(np.arange(len(queries), dtype=np.int32), [len(i) for i in ids])
        if len(n):
            out = {"n": n, "doc_id": np.concatenate(ids), "score": np.concatenate(scores)}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in out.items()})

    return rows.mapInArrow(score, schema)
