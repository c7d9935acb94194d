"""Counting n-grams in Python tasks.

A request holds hundreds of grams. They are counted where the request lies, with NumPy: texts become arrays of
numbered symbols, a gram is one whole number, and sorting brings equal grams together. Only sums or
sparse counts leave the task, and no gram is spelled out more than once per piece of text.
The grams are those of the analyzers in :mod:`reqsift.functions.ngrams`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_SYMBOLS = 500_000  # about so many are counted at once, which bounds a task's memory
SUMMED_SYMBOLS = 2_000_000  # the same where only sums per gram leave the task: the larger a piece, the fewer sums it sends
STEP_TABLE = 4_000_000  # steps through a tree of grams are looked up in a table of at most so many entries


@dataclass
class Symbols:
    """Some texts as one sequence of numbered symbols, text after text.

    ``names`` spells the symbols out, ``row`` has each one's text; a gram may begin or end with a symbol
    that is a ``gap``, but not hold one in between.
    """

    numbers: np.ndarray
    names: pa.Array
    row: np.ndarray
    gap: np.ndarray | None = None
    joined_by: str = ""


def _spaced(texts: list[str]) -> list[str]:
    """``texts`` with one space around every word."""
    return [f" {' '.join(words)} " if (words := t.split()) else "" for t in texts]


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")


def characters(texts: list[str], within_words: bool) -> Symbols:
    """The characters of lower-cased ``texts``; ``within_words`` puts one space around every word and keeps grams inside."""
    if within_words:
        texts = _spaced(texts)
    codes = _code_points(texts)
    seen = np.zeros(0x110000, dtype=bool)
    seen[codes] = True
    known = np.flatnonzero(seen)
    number = np.zeros(len(seen), dtype=np.int64)
    number[known] = np.arange(len(known))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return Symbols(number[codes], pa.array([chr(c) for c in known], pa.string()), row, codes == 32 if within_words else None)


def tokens(texts: pa.Array) -> Symbols:
    """The tokens of texts that are lists of tokens; grams of them are joined by spaces."""
    sizes = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(texts.flatten())
    return Symbols(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.repeat(np.arange(len(texts)), sizes), joined_by=" ")


@dataclass
class Grams:
    """The distinct grams of some texts, and which text (``row``) holds which of them (``gram``) how often (``count``), by gram and text."""

    names: pa.Array
    gram: np.ndarray
    row: np.ndarray
    count: np.ndarray


def _bits(most: int) -> int:
    return max(1, int(most).bit_length())


def _changes(numbers: np.ndarray) -> np.ndarray:
    """Where sorted ``numbers`` differ from the one before."""
    new = np.ones(len(numbers), dtype=bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return new


def _grams_of_size(s: Symbols, n: int) -> Grams:
    places = max(0, len(s.numbers) - n + 1)  # the grams of all places are numbered, then those that no text holds are left out
    row = s.row[:places]
    fits = row == s.row[n - 1 :]
    if s.gap is not None:
        for k in range(1, n - 1):
            fits &= ~s.gap[k : places + k]
    row_bits, bits = _bits(s.row[-1] if len(s.row) else 0), _bits(len(s.names))
    key, width = s.numbers[:places].copy(), bits
    ranked: dict[int, np.ndarray] = {}  # where the number of a longer gram would pass 63 bits, its beginning is ranked

    def narrow(step: int, key: np.ndarray) -> tuple[np.ndarray, int]:
        ranked[step], key = np.unique(key, return_inverse=True)
        return key, _bits(len(ranked[step]))

    for k in range(1, n):
        if width + bits > 63:
            key, width = narrow(k, key)
        key <<= bits
        key |= s.numbers[k : places + k]
        width += bits
    if width + row_bits > 63:
        key, width = narrow(n, key)
    key <<= row_bits
    key |= row
    pairs = key[fits]
    pairs.sort()
    first = np.flatnonzero(_changes(pairs))
    count = np.diff(first, append=len(pairs))
    pairs = pairs[first]
    key, row = pairs >> row_bits, pairs & ((1 << row_bits) - 1)
    new = _changes(key)
    gram, left, spelled = np.cumsum(new) - 1, key[new], []
    if n in ranked:
        left = ranked[n][left]
    for k in range(n - 1, 0, -1):
        spelled.append(s.names.take(pa.array(left & ((1 << bits) - 1))))
        left = left >> bits
        if k in ranked:
            left = ranked[k][left]
    spelled.append(s.names.take(pa.array(left)))
    return Grams(pc.binary_join_element_wise(*reversed(spelled), s.joined_by), gram, row, count)


def count_symbols(s: Symbols, ngram_range: tuple[int, int] = (3, 5)) -> Grams:
    """All grams of ``s``. Sizes may not begin below 1, nor, for grams within words, at another size than 3."""
    if s.gap is not None and ngram_range[0] != 3:
        raise ValueError("grams within words begin at 3 characters")
    parts = [_grams_of_size(s, n) for n in range(ngram_range[0], ngram_range[1] + 1)]
    starts = np.cumsum([0, *[len(p.names) for p in parts]])
    return Grams(
        pa.concat_arrays([p.names for p in parts]), np.concatenate([p.gram + a for p, a in zip(parts, starts)]),
        np.concatenate([p.row for p in parts]), np.concatenate([p.count for p in parts]),
    )


def pieces(batches: Iterator[pa.RecordBatch], texts: str, symbols: int = PIECE_SYMBOLS) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the column ``texts`` has about ``symbols`` characters or tokens in each."""
    for batch in batches:
        column = batch.column(texts)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.utf8_length
        ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + symbols, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def request_grams(rows: DataFrame, texts: str, analyzer: str, ngram_range: tuple[int, int] = (3, 5)) -> DataFrame:
    """``rows`` with a row per distinct gram, ``gram`` and ``count``, in place of the column ``texts``.

    ``texts`` is in lower case; for the analyzer "word" it has lists of tokens.
    """
    kept = [c for c in rows.columns if c != texts]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, texts):
            column = piece.column(texts)
            symbols = tokens(column) if analyzer == "word" else characters(column.fill_null("").to_pylist(), analyzer == "char_wb")
            found = count_symbols(symbols, ngram_range)
            for lo in range(0, len(found.row), 100_000):
                part = slice(lo, lo + 100_000)
                row = pa.array(found.row[part])
                columns = [*[piece.column(c).take(row) for c in kept], found.names.take(pa.array(found.gram[part])), pa.array(found.count[part])]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "gram", "count"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(count, f"{schema}, gram string, count long")


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over all cores: a little text means much counting, so its partitions should not be merged."""
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(n, "request_id")


def gram_stats(rows: DataFrame, folds: Iterable[int] = (), ngram_range: tuple[int, int] = (3, 5)) -> DataFrame:
    """Per gram: ``df``, the requests with it, and ``tf``, how often it occurs.

    ``df_0``, ``tf_0`` and so on are the same for the rows of each of ``folds`` alone (column ``fold``).
    """
    folds = list(folds)
    texts = rows.select(F.lower("raw_request").alias("_text"), *(["fold"] if folds else []))
    sums = ["df", "tf", *[f"{name}_{f}" for f in folds for name in ("df", "tf")]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text", SUMMED_SYMBOLS):
            found = count_symbols(characters(piece.column("_text").to_pylist(), True), ngram_range)
            at, parts = found.gram, len(folds) + 1  # the last part has the rows of no fold
            if folds:
                fold = piece.column("fold").to_numpy(zero_copy_only=False)
                at = at * parts + np.select([fold == f for f in folds], range(len(folds)), len(folds))[found.row]
            df, tf = (np.bincount(at, weights, len(found.names) * parts).reshape(-1, parts) for weights in (None, found.count))
            columns = [df.sum(axis=1), tf.sum(axis=1), *[kind[:, k] for k in range(len(folds)) for kind in (df, tf)]]
            yield pa.RecordBatch.from_arrays([found.names, *[pa.array(c.astype(np.int64)) for c in columns]], ["gram", *sums])

    own = texts.mapInArrow(count, ", ".join(["gram string", *[f"`{c}` long" for c in sums]]))
    return own.groupBy("gram").agg(*[F.sum(c).alias(c) for c in sums])


def gram_sightings(rows: DataFrame, at: str, ngram_range: tuple[int, int] = (3, 5)) -> DataFrame:
    """Per gram: ``requests``, how many hold it, and ``first_seen_at``, the earliest timestamp ``at`` among them."""
    texts = rows.select(F.unix_micros(F.col(at).cast("timestamp")).alias("_at"), F.lower("raw_request").alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text", SUMMED_SYMBOLS):
            found = count_symbols(characters(piece.column("_text").to_pylist(), True), ngram_range)
            starts = np.flatnonzero(np.diff(found.gram, prepend=-1))
            when = piece.column("_at").to_numpy()[found.row]
            first = np.minimum.reduceat(when, starts) if len(starts) else when
            columns = [found.names, pa.array(np.bincount(found.gram, minlength=len(found.names))), pa.array(first)]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "requests", "first"])

    own = texts.mapInArrow(count, "gram string, requests long, first long")
    return own.groupBy("gram").agg(F.sum("requests").alias("requests"), F.timestamp_micros(F.min("first")).alias("first_seen_at"))


def new_patterns(live: DataFrame, known: DataFrame, at: str, min_requests: int = 10) -> DataFrame:
    """:func:`gram_sightings` of the grams that at least ``min_requests`` ``live`` requests hold and no ``known`` one."""
    spreading = gram_sightings(spread(live), at).filter(F.col("requests") >= min_requests)
    return spreading.join(gram_stats(spread(known)).select("gram"), "gram", "left_anti")


class GramFinder:
    """Finds numbered grams of words in texts.

    The beginnings of all grams form a tree. From every place in a text at once, it is followed character by character,
    and most places leave it soon, so no other gram is ever spelled out or counted. ``number`` must hold grams within words:
    a space may begin or end them only.
    """

    def __init__(self, number: dict[str, int]):
        letters = sorted({c for gram in number for c in gram})
        self.symbol = np.zeros(0x110000, dtype=np.int32)
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.symbols, self.longest = len(letters) + 1, max(map(len, number), default=0)
        node = {"": 0}
        for gram in number:
            for k in range(1, len(gram) + 1):
                node.setdefault(gram[:k], len(node))
        self.number = np.full(len(node), -1, dtype=np.int32)
        self.number[[node[gram] for gram in number]] = list(number.values())
        steps = sorted((node[start[:-1]] * self.symbols + int(self.symbol[ord(start[-1])]), at) for start, at in node.items() if start)
        self.steps, self.ends = np.array(steps, dtype=np.int64).reshape(-1, 2).T.copy()
        self.table = None
        if len(node) * self.symbols <= STEP_TABLE:
            self.table = np.zeros(len(node) * self.symbols, dtype=np.int32)
            self.table[self.steps] = self.ends

    def _follow(self, steps: np.ndarray) -> np.ndarray:
        """The nodes that ``steps`` (node and symbol in one number) lead to, 0 for none."""
        if self.table is not None:
            return self.table[steps]
        at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
        return np.where(self.steps[at] == steps, self.ends[at], 0)

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many of the grams each lower-cased text holds; and, one text after another, which, and how often."""
        texts = _spaced(texts)
        symbols = np.concatenate((self.symbol[_code_points(texts)], np.zeros(self.longest, dtype=np.int32)))
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.flatnonzero(symbols)
        node, pairs = np.zeros(len(at), dtype=np.int64), [np.zeros(0, dtype=np.int64)]
        for k in range(self.longest):
            node = self._follow(node * self.symbols + symbols[at + k])
            left = np.flatnonzero(node)
            at, node = at[left], node[left].astype(np.int64)
            gram = self.number[node]
            held = np.flatnonzero(gram >= 0)
            pairs.append(row[at[held]] << 32 | gram[held])
        found, count = np.unique(np.concatenate(pairs), return_counts=True)
        return np.bincount(found >> 32, minlength=len(texts)).astype(np.int32), (found & 0xFFFFFFFF).astype(np.int32), count.astype(np.float64)


def gram_vectors(df: DataFrame, text: Column, vocabulary: list[str]) -> Column:
    """How often each gram of ``vocabulary`` occurs in the lower-cased ``text`` of ``df``, as a sparse vector."""
    sent = df.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(texts: pa.Array, finder: GramFinder) -> pa.Array:
        sizes, grams, counts = finder.count(texts.fill_null("").to_pylist())
        ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
        sparse, size = np.zeros(len(sizes), dtype=np.int8), np.full(len(sizes), len(sent.value), dtype=np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (grams, counts)]
        return pa.StructArray.from_arrays([pa.array(sparse), pa.array(size), *lists], ["type", "size", "indices", "values"])

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = GramFinder({gram: i for i, gram in enumerate(sent.value)})
        for texts in batches:
            cut = pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
            yield pa.concat_arrays([vectors(texts[:0], finder), *[vectors(piece.column("text"), finder) for piece in cut]])

    return F.arrow_udf(count, VectorUDT())(text)


def tfidf_long(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``request_id, index, gram, value``: L2-normalised count * idf over the grams of ``vocabulary`` (gram, index, idf).

    The vocabulary is part of the model, so it is sent to every task.
    """
    terms = sorted(vocabulary.select("index", "gram", "idf").collect())
    sent = rows.sparkSession.sparkContext.broadcast(terms)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = GramFinder({r["gram"]: i for i, r in enumerate(sent.value)})
        index, idf = np.array([r["index"] for r in sent.value], dtype=np.int32), np.array([r["idf"] for r in sent.value])
        names = pa.array([r["gram"] for r in sent.value], pa.string())
        for batch in pieces(batches, "_text"):
            sizes, grams, counts = finder.count(batch.column("_text").to_pylist())
            row = np.repeat(np.arange(len(sizes)), sizes)
            raw = counts * idf[grams]
            value = raw / np.sqrt(np.bincount(row, raw * raw, len(sizes)))[row]
            columns = [batch.column("request_id").take(pa.array(row)), pa.array(index[grams]), names.take(pa.array(grams)), pa.array(value)]
            yield pa.RecordBatch.from_arrays(columns, ["request_id", "index", "gram", "value"])

    texts = spread(rows.select("request_id", F.lower("raw_request").alias("_text")))
    id_type = rows.schema["request_id"].dataType.simpleString()
    return texts.mapInArrow(weigh, f"request_id {id_type}, index int, gram string, value double")
