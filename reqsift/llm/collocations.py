"""Phrases whose words stand together more often than apart, per language.

Phrases grow one word at a time. Every task counts stripes: a prefix with all the words that
follow it and how often. Stripes of one prefix are merged word by word; they give the
longer phrases, and the strongest of them. A longer phrase can only be frequent if it starts and ends with frequent ones, so
each step counts only where both of its parts passed the step before. That test reads a bitmap of fixed
size, which may let a rare phrase through to be counted, but holds back no frequent one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reqsift.llm.shingles import mix
from reqsift.llm.tables import written

LONGEST = 4
BLOCK_WORDS = 1 << 22  # counted at once by a task
CHUNK_BYTES = 1 << 20
MOST_KNOWN = 1 << 20  # distinct words numbered by a task before it starts anew
SIEVE_BITS = 26
WORD_PARTS = 4_096  # of the stripe that holds all single words
HEAVY = 1 << 24  # a prefix that occurs this often has its stripe dealt out to several tasks

# A-Z in lower case, tabs as spaces, and every mark that ends a run of words as a full stop.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

# In decimals, since 2,000,000 times a count may not fit in 64 bits.
CUT_SCORE = "cast(cast(a as decimal(20, 0)) * 2000000 as decimal(38, 0)) div (l + r)"

_STRIPE = "lang string, prefix string, part int, next array<string>, n array<long>"


class _Numbers(dict):
    """Numbers words in the order in which they turn up; 0 is the end of a run of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _folded(lang: str, words: np.ndarray) -> np.ndarray:
    """One hash per row of word hashes."""
    out = np.full(len(words), xxh3_64_intdigest(lang), dtype=np.uint64)
    for k in range(words.shape[1]):
        out = mix(out + words[:, k])
    return out


class Sieve:
    """A bitmap of the frequent phrases of one length, and the few phrases with very many occurrences."""

    def __init__(self, phrases: DataFrame, heavy: int):
        def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, phrase in batch.groupby("lang")["phrase"]:
                    words = np.array([[xxh3_64_intdigest(w) for w in p.split(" ")] for p in phrase], dtype=np.uint64)
                    at = _folded(lang, words) >> np.uint64(64 - SIEVE_BITS)
                    yield pd.DataFrame({"slot": at >> np.uint64(6), "bit": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

        marked = phrases.select("lang", "phrase").mapInPandas(bits, "slot long, bit long")
        slots = marked.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2**SIEVE_BITS / 64 rows
        self.bits = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.uint64)
        self.bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
        # At most one phrase per `heavy` words of the corpus.
        often = phrases.where(F.col("a") >= heavy).select("lang", "phrase", F.expr(f"int(a div {heavy}) + 1").alias("parts"))
        self.parts = {(r["lang"], r["phrase"]): r["parts"] for r in often.collect()}

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - SIEVE_BITS)
        return (self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _stripes(lang: str, words: np.ndarray, known: list[bytes], length: int, sieve: Sieve | None) -> Iterator[pa.RecordBatch]:
    """The stripes of all phrases of ``length`` words in the numbered ``words``."""
    names = pa.array(known, pa.binary()).cast(pa.string())
    if sieve is None:
        counts = np.bincount(words, minlength=len(known))
        counts[0] = 0
        at = np.flatnonzero(counts)
        part = np.array([xxh3_64_intdigest(known[i]) % WORD_PARTS for i in at], dtype=np.int64)
        order = np.argsort(part, kind="stable")
        # The total stands under the empty word, which no text holds.
        total = pa.RecordBatch.from_pydict({"lang": [lang], "prefix": [""], "part": pa.array([0], pa.int32()), "next": [[""]], "n": [[int(counts.sum())]]})
        yield total
        yield from _striped(lang, pa.array([""] * len(at), pa.string()), part[order], part[order], names.take(pa.array(at[order])), counts[at[order]])
        return
    hashes = np.array([xxh3_64_intdigest(w) for w in known], dtype=np.uint64)
    starts = np.flatnonzero(words[: len(words) - length + 1])
    for k in range(1, length):
        starts = starts[words[starts + k] != 0]
    for shift in (0, 1):
        starts = starts[sieve.passes(_folded(lang, hashes[np.stack([words[starts + shift + k] for k in range(length - 1)], axis=1)]))]
    if not len(starts):
        return
    prefix = words[starts]
    for k in range(1, length - 1):
        prefix = np.unique(prefix * len(known) + words[starts + k], return_inverse=True)[1]
    key, first, counts = np.unique(prefix * len(known) + words[starts + length - 1], return_index=True, return_counts=True)
    stripe, at = key // len(known), starts[first]
    phrase = functools.reduce(lambda a, b: pc.binary_join_element_wise(a, b, " "), [names.take(pa.array(words[at + k])) for k in range(length - 1)])
    last = words[at + length - 1]
    part = np.zeros(len(at), dtype=np.int64)
    if sieve.parts:
        parts = np.array([sieve.parts.get((lang, p), 1) for p in phrase.to_pylist()])
        part = (hashes[last] % parts.astype(np.uint64)).astype(np.int64)
        order = np.lexsort((part, stripe))
        stripe, last, part, counts, phrase = stripe[order], last[order], part[order], counts[order], phrase.take(pa.array(order))
    yield from _striped(lang, phrase, stripe, part, names.take(pa.array(last)), counts)


def _striped(lang: str, prefix: pa.Array, stripe: np.ndarray, part: np.ndarray, following: pa.Array, counts: np.ndarray, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Rows of equal ``stripe`` and ``part`` as one stripe."""
    new = np.flatnonzero(np.concatenate(([True], (np.diff(stripe) != 0) | (np.diff(part) != 0)))) if len(stripe) else np.zeros(0, np.int64)
    ends = pa.array(np.append(new, len(stripe)).astype(np.int32))
    batch = pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([lang] * len(new), pa.string()),
            "prefix": prefix.take(pa.array(new)),
            "part": pa.array(part[new].astype(np.int32)),
            "next": pa.ListArray.from_arrays(ends, following),
            "n": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
        }
    )
    yield from (batch.slice(lo, rows) for lo in range(0, len(new), rows))


def _extensions(docs: DataFrame, length: int, sieve: Sieve | None) -> DataFrame:
    """``lang, prefix, next, n``: every phrase of ``length`` words that the sieve lets through, with its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers({b".": 0}), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            known = list(numbers)
            for lang, blocks in held.items():
                yield from _stripes(lang, np.concatenate(blocks), known, length, sieve)

        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                texts.setdefault(lang, []).append(text.as_py())
            for lang, own in texts.items():
                for raw in _chunks(own):
                    words = raw.translate(_BYTES).replace(b".", b" . ").split()
                    held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    size += len(words)
                    if size > BLOCK_WORDS or len(numbers) > MOST_KNOWN:
                        yield from flush()
                        numbers, held, size = _Numbers({b".": 0}), {}, 0
        yield from flush()

    stripes = docs.mapInArrow(count, _STRIPE).repartition("lang", "prefix", "part")
    # Merged word by word where they lie: the stripes' partitioning serves the sum as well.
    entries = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "n")))
    return entries.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n")).drop("part")


def _chunks(texts: list[bytes]) -> Iterator[bytes]:
    """Texts joined by line breaks, about ``CHUNK_BYTES`` at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield b"\n".join([*part, b""])
            part, size = [], 0
    if part:
        yield b"\n".join([*part, b""])


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, covered: int = 80, heavy: int = HEAVY) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Null languages count as "und"; null and empty texts have no words,
    and repeated rows count each. ``a`` is how often a phrase occurs, at least ``least``
    times; it is cut where that gives the lowest score 2,000,000 * a / (l + r), with ``l`` and ``r`` the counts of its
    two sides. ``n`` counts the language's words. A phrase goes if a longer one
    covers at least ``covered`` percent of its occurrences. Ties stand by ``a``, then by the phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    single = _extensions(texts, 1, None).where((F.col("n") >= least) | (F.col("next") == ""))
    single = written(single.select("lang", F.col("next").alias("phrase"), F.col("n").alias("a")), "phrases-1")
    totals = single.where("phrase = ''").select("lang", F.col("a").alias("n"))
    levels, longer = [single.where("phrase != ''")], []
    for length in range(2, LONGEST + 1):
        grown = _extensions(texts, length, Sieve(levels[-1], heavy)).where(F.col("n") >= least)
        grown = grown.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"), "prefix")
        longer.append(written(grown, f"phrases-{length}"))
        levels.append(longer[-1].select("lang", "phrase", "a"))
    counts = functools.reduce(DataFrame.union, levels)

    # A phrase lies in a longer one only if it lies in one that is longer by a single word.
    inside = functools.reduce(DataFrame.union, longer[1:])
    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inside = inside.select("lang", "a", F.explode(F.array("prefix", tail)).alias("phrase"))
    strongest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = functools.reduce(DataFrame.union, levels[1:]).join(strongest, ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer")

    words = F.split("phrase", " ")
    cuts = kept.select("*", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    sides = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    scored = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(CUT_SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
