"""Language identification by prediction by partial matching over bytes.

For each language a context tree of order ``ORDER`` counts which byte follows
which bytes. A byte that a context has not seen is reached by an escape to the
next shorter context; the escape's probability is distinct / (total + distinct)
followers. The statistics are frozen after fitting, so the exact code length of
a text is a sum over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
FIT_DOCUMENTS = 2_000  # per language, about; a documented bound on what the trees are fitted on
UNKNOWN = "und"
FOREIGN_BITS = 6.5  # code length per byte above which no learned language explains a text

_LETTERS = re.compile(r"[^\W\d_]+")
_PAD = b"\0" * ORDER
_SLOTS = 1 << 20


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lower-cased ``texts`` with the ORDER bytes before it as one integer; and the texts' lengths."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(_PAD + r for r in raw), dtype=np.uint8).astype(np.uint32)
    codes = data[ORDER:].copy()
    for k in range(1, ORDER + 1):
        codes |= data[ORDER - k : len(data) - k] << np.uint32(8 * k)
    sizes = np.array([len(r) for r in raw])
    keep = np.ones(len(codes), dtype=bool)
    joints = np.cumsum(sizes + ORDER)[:-1]
    for k in range(ORDER):
        keep[joints - ORDER + k] = False
    return codes[keep], sizes


def has_letter(text: str) -> bool:
    """Whether ``text`` holds a letter; signs like ½ or Ⅻ are numbers."""
    return any(c.isalpha() for run in _LETTERS.finditer(text) for c in run.group())


@dataclass
class ContextTrees:
    """The frozen trees of all languages."""

    languages: list[str]
    grams: list[np.ndarray]  # per order: sorted (context, byte) integers
    costs: list[np.ndarray]  # per order: bits of that byte, by language; nan if the language has not seen it there
    heads: list[np.ndarray]  # per order: sorted contexts
    escapes: list[np.ndarray]  # per order: bits of the escape, by language; 0 if the language lacks the context

    @staticmethod
    def from_counts(counts: pd.DataFrame) -> ContextTrees:
        """``counts``: lang, code (ORDER + 1 bytes), n."""
        languages = sorted(counts["lang"].unique())
        names = {lang: i for i, lang in enumerate(languages)}
        lang = counts["lang"].map(names).to_numpy(dtype=np.int64)
        code, n = counts["code"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.float64)
        trees = ContextTrees(languages, [], [], [], [])
        for order in range(ORDER + 1):
            gram, at = np.unique(code & ((1 << (8 * order + 8)) - 1), return_inverse=True)
            seen = np.zeros((len(gram), len(languages)))
            np.add.at(seen, (at, lang), n)
            head, of = np.unique(gram >> 8, return_inverse=True)
            total, distinct = np.zeros((len(head), len(languages))), np.zeros((len(head), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                trees.costs.append(np.where(seen > 0, -np.log2(seen / (total + distinct)[of]), np.nan))
                trees.escapes.append(np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0))
            trees.grams.append(gram)
            trees.heads.append(head)
        return trees

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of each (context, byte) integer in every language."""
        out = np.zeros((len(codes), len(self.languages)))
        open_ = np.ones(out.shape, dtype=bool)
        for order in range(ORDER, -1, -1):
            gram = codes.astype(np.int64) & ((1 << (8 * order + 8)) - 1)
            cost = _find(self.grams[order], self.costs[order], gram, np.nan)
            hit = open_ & ~np.isnan(cost)
            out[hit] += cost[hit]
            open_ &= ~hit
            escape = _find(self.heads[order], self.escapes[order], gram >> 8, 0.0)
            out[open_] += escape[open_]
        out[open_] += 8.0
        return out


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, absent: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], absent)


class Scorer:
    """Looks up the code lengths of the contexts seen in fitting at once, and works out the rest."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        codes = trees.grams[ORDER].astype(np.uint32)
        self.keys = np.zeros(_SLOTS, dtype=np.uint32)
        self.rows = np.zeros((_SLOTS, len(trees.languages)), dtype=np.float32)
        self.keys[self._slot(codes)] = codes
        held = self.keys != 0  # 0 marks a free slot; that code itself is always worked out
        if held.any():
            self.rows[held] = trees.bits(self.keys[held])

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(0x9E3779B1)) >> np.uint32(12)

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in every language, and its bytes."""
        codes, sizes = _contexts(texts)
        slot = self._slot(codes)
        bits = self.rows[slot]
        missed = np.flatnonzero((self.keys[slot] != codes) | (codes == 0))
        if len(missed):
            rare, at = np.unique(codes[missed], return_inverse=True)
            bits[missed] = self.trees.bits(rare)[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        total = np.zeros((len(texts), len(self.trees.languages)))
        some = np.flatnonzero(sizes > 0)
        if len(some):
            total[some] = np.add.reduceat(bits, ends[some], axis=0, dtype=np.float64)
        return total, sizes


def fit_languages(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> ContextTrees | None:
    """Fit the trees on ``docs`` (doc_id, text, lang), about ``documents`` whole texts of each language.

    Rows without text or lang teach nothing. The texts are those with the lowest
    hash of doc_id, so the choice does not depend on how the table is laid out.
    None if there is nothing to learn from.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < documents)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                code, n = np.unique(_contexts(list(texts))[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": code.astype(np.int64), "n": n})

    counted = sample.select("lang", "text").mapInPandas(grams, "lang string, code long, n long")
    counts = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.from_counts(counts) if len(counts) else None


def language_of(text: Column, trees: ContextTrees | None) -> Column:
    """(lang, score, bits_per_byte) of a text.

    ``lang`` is a learned language, or "und" if the text is null or has no letter.
    ``score`` is that language's probability given the text, all languages being
    equally likely before; it is 0 for "und". ``bits_per_byte`` says how well the
    language explains the text; null for "und".
    """

    def identify(texts: pd.Series, scorer: Scorer | None) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "bits_per_byte": np.nan}, index=range(len(texts)))
        if scorer is None:
            return out
        lettered = [i for i, t in enumerate(texts) if t is not None and has_letter(t)]
        values = texts.to_numpy()
        block: list[int] = []
        size = 0
        for i in [*lettered, None]:
            if block and (i is None or size + len(values[i]) > 1 << 19):
                total, sizes = scorer.code_lengths([values[k] for k in block])
                best = total.argmin(axis=1)
                least = total[np.arange(len(block)), best]
                out.loc[block, "lang"] = [scorer.trees.languages[k] for k in best]
                out.loc[block, "score"] = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
                out.loc[block, "bits_per_byte"] = least / sizes
                block, size = [], 0
            if i is not None:
                block.append(i)
                size += len(values[i])
        return out

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def identify_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(trees) if trees is not None else None  # one per task, and gone with it
        for texts in batches:
            yield identify(texts, scorer)

    # Spark may otherwise run it once more for a filter on its result.
    return identify_all.asNondeterministic()(text)


def has_language(result: Column) -> Column:
    """Whether a result of :func:`language_of` names a language that explains the text."""
    return (result["lang"] != UNKNOWN) & (result["score"] >= 0.5) & (result["bits_per_byte"] <= FOREIGN_BITS)
