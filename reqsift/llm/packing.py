"""Packing documents into training sequences of a fixed length, with bounded space.

Each partition keeps a fixed number of open windows. A document goes whole into
the window it fills best. If it fits in none and no more windows may be opened,
its first ids fill up the fullest window, which is emitted, and the rest is
placed anew. What lies in open windows when a partition ends is merged at last:
the leftovers of ``MERGED_PARTITIONS`` partitions, whose size is bounded by that
number and the windows of each, are packed together and leave one window that is
not full. So a sequence is short only there, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.tables import written
from reqsift.llm.token_ids import encoder

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 32
MERGED_PARTITIONS = 64

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple  # (doc_id, start, ids, doc_tokens)


class OpenWindows:
    """A fixed number of open windows of ``size`` ids each."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.gaps: list[tuple[int, int]] = []  # (free ids, window), sorted
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one piece; yields each window that this fills."""
        doc_id, start, ids, total = piece
        while ids:
            n = len(ids) // 4
            at = bisect_left(self.gaps, (min(n, self.size), -1))
            if n <= self.size and at < len(self.gaps):
                gap, window = self.gaps.pop(at)
            elif n >= self.size or len(self.gaps) < self.limit:
                gap, window = self.size, self.opened
                self.opened += 1
                self.pieces[window] = []
            else:
                gap, window = self.gaps.pop(0)
            taken = min(n, gap)
            self.pieces[window].append((doc_id, start, ids[: 4 * taken], total))
            if taken == gap:
                yield self.pieces.pop(window)
            else:
                insort(self.gaps, (gap - taken, window))
            start, ids = start + taken, ids[4 * taken :]

    def rest(self) -> Iterator[list[Piece]]:
        for _, window in self.gaps:
            yield self.pieces[window]


def first_id(group: int) -> int:
    """The first sequence id of merged leftovers: the upper half of those of the group's first partition."""
    return (group * MERGED_PARTITIONS << 32) + (1 << 31)


def _rows(sequences: list[tuple[int | None, list[Piece]]]) -> pd.DataFrame:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, ids, total, sequence_id, offset))
            offset += len(ids) // 4
    out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return out.astype({"doc_id": "Int64", "sequence_id": "Int64"})


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``size`` ids.

    Returns one row per piece of a document: doc_id, start (its document's ids
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (its place in the sequence, without gaps from 0).
    Each document ends with ``end_id``; a null text is an empty one, so it still
    takes one id. Rows that share a doc_id, or have none, are packed one by one.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        opened, number = OpenWindows(size, open_windows), part << 32
        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text, end_id)
                for pieces in opened.place((doc_id, 0, ids, len(ids) // 4)):
                    full.append((number, pieces))
                    number += 1
            yield _rows(full).assign(part=part)
        yield _rows([(None, pieces) for pieces in opened.rest()]).assign(part=part)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened: dict[int, OpenWindows] = {}
        number: dict[int, int] = {}
        for batch in batches:
            full = []
            for group, doc_id, start, ids, total in zip(
                batch["merge_group"], batch["doc_id"].astype("Int64"), batch["start"], batch["ids"], batch["doc_tokens"]
            ):
                opens = opened.setdefault(group, OpenWindows(size, 1))
                for pieces in opens.place((doc_id, start, bytes(ids), total)):
                    number[group] = number.get(group, first_id(group)) + 1
                    full.append((number[group], pieces))
            yield _rows(full)
        yield _rows([(first_id(group), pieces) for group, opens in opened.items() for pieces in opens.rest()])

    first = written(
        docs.select("doc_id", "text").mapInPandas(windows, PIECE_SCHEMA + ", part long"), "packed-windows"
    )
    group = F.floor(F.col("part") / MERGED_PARTITIONS).alias("merge_group")
    left = first.where("sequence_id is null").select(group, "part", "doc_id", "start", "ids", "doc_tokens")
    left = left.repartition("merge_group").sortWithinPartitions("merge_group", "part", "doc_id", "start")
    full = first.where("sequence_id is not null").drop("part")
    return full.unionByName(left.drop("part").mapInPandas(merged, PIECE_SCHEMA))
