"""Token ids of a corpus as compressed bit-plane files.

A token file is a Parquet file whose rows are chunks of whole documents. The ids
of a chunk are cut into blocks of ``BLOCK_IDS``; each block is transposed into
its four byte planes, so that the rarely changing high bytes lie together, and
every plane is compressed on its own with Zstandard. The chunk index beside the
files names the position, the documents and the ids of every chunk, so that a
reader can open the chunks it needs and nothing else.

Spark's own writer commits the files, so they can lie in any store that Spark
reaches and a repeated task leaves no half-written chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsift.llm.token_ids import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19

CHUNK_SCHEMA = "file int, chunk int, n_ids long, doc_ids array<bigint>, lengths array<bigint>, planes array<array<binary>>"


def pack_planes(ids: np.ndarray, level: int = 3) -> list[list[bytes]]:
    """The compressed byte planes of each block of ``ids`` (unsigned 32-bit)."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=level).compress
    blocks = (ids[at : at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS))
    return [[squeeze(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T] for block in blocks]


def unpack_planes(planes: list[list[bytes]]) -> np.ndarray:
    """The ids that :func:`pack_planes` was given."""
    import zstandard

    open_up = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.stack([np.frombuffer(open_up(bytes(plane)), dtype=np.uint8) for plane in block], axis=1).reshape(-1).view("<u4")
        for block in planes
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    Every document ends with ``end_id``; a null text is an empty one. Rows without
    a doc_id come first; rows that share one stand together, in the order of their texts.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, encode, number = TaskContext.get().partitionId(), encoder(tokenizer).encode, 0
        ids: list[bytes] = []
        names: list[int | None] = []
        size = 0

        def chunk() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in ids]
            planes = pack_planes(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pd.DataFrame(
                {"file": [file], "chunk": [number], "n_ids": [sum(lengths)], "doc_ids": [names], "lengths": [lengths], "planes": [planes]}
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids.append(encode(text, end_id))
                names.append(None if doc_id is pd.NA else int(doc_id))
                size += len(ids[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    ids, names, size, number = [], [], 0, number + 1
        if ids:
            yield chunk()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(chunks, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(_ids(path))
    _chunk_index(_chunks(docs.sparkSession, path)).write.parquet(_index(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per chunk: file, chunk, start (ids before it), n_ids, n_docs, first_doc_id, last_doc_id."""
    return spark.read.parquet(_index(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it, over all files; ``ids``
    holds the document's ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, names, lengths, planes in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["planes"]):
                raw = unpack_planes(planes).tobytes()
                ends = np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if n is None or n != n else int(n) for n in names], dtype="Int64"),
                        "start": start + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [raw[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)],
                    }
                )

    placed = _chunks(spark, path).join(read_token_index(spark, path).select("file", "chunk", "start"), ["file", "chunk"])
    return placed.select("start", "doc_ids", "lengths", "planes").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _ids(path: str) -> str:
    return os.path.join(path, "ids")


def _index(path: str) -> str:
    return os.path.join(path, "index")


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(_ids(path))


def _chunk_index(chunks: DataFrame) -> DataFrame:
    # Files are few, so their totals can be summed in one window; chunks are summed within their file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = chunks.groupBy("file").agg(F.sum("n_ids").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.join(files, "file").select(
        "file",
        "chunk",
        (F.col("file_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"),
        "n_ids",
        F.size("doc_ids").alias("n_docs"),
        F.get("doc_ids", F.lit(0)).alias("first_doc_id"),
        F.element_at("doc_ids", -1).alias("last_doc_id"),
    )
