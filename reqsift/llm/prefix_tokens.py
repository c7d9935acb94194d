"""Exact token counts of every prefix of every text, stored once and asked many times.

How many tokens a cut text takes, and how much of a text fits in a budget, can't be read off
the tokens of the whole text: the last word of the cut text is split differently. So the count of
every prefix is stored. Byte pair encoding makes that cheap: the encoding of a prefix is the encoding of
some shorter prefix and one last token, and a token may follow another if the two
alone are encoded as themselves. The last token of each prefix thus follows from the prefixes before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 20
CACHE_BYTES = 1 << 26

_UNKNOWN = -1  # a character without a piece of its own, encoded as its bytes


class PrefixCounter:
    """Counts tokens as the sentencepiece model in ``path`` gives them, without tokens of its own."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        ids = (i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)))
        self.pieces = {m.id_to_piece(i).replace("▁", " "): i for i in ids}
        self.texts = {i: p for p, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        # No token holds a space after another character, nor a line break: such parts of a text are encoded apart.
        apart = not any("\n" in p or re.search("[^ ] ", p) for p in self.pieces)
        self.parts = re.compile(r" *[^ \n]+|\n| +" if apart else r"(?s).+")
        self.lead = len(m.encode("\n"))
        self.follows: dict[int, bool] = {}  # by both tokens in one number
        self.steps: dict[str, bytes] = {}
        self.held = 0

    def counts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text, the tokens of its first 1, 2, ... characters (null: an empty text)."""
        parts = [self.parts.findall(" " + t.replace("▁", " ")) if t else [] for t in texts]
        if self.held > CACHE_BYTES:
            self.steps, self.held = {}, 0
        self._learn(sorted(set().union(*parts).difference(self.steps)))
        joined = (b"".join(map(self.steps.__getitem__, p)) for p in parts)
        return [np.cumsum(np.frombuffer(j, dtype="<i4"), dtype=np.int32)[1:] for j in joined]

    def _learn(self, parts: list[str]) -> None:
        """Store by how much each character of each part changes the count."""
        pieces, follows, width, longest = self.pieces.get, self.follows, self.model.get_piece_size(), self.longest
        # By prefix length: the last token, the count, and by how much it differs from the count before.
        before, last, count, step = "", [_UNKNOWN], [0], []
        for part in parts:
            same, most = 0, min(len(before), len(part))
            while same < most and before[same] == part[same]:
                same += 1
            del last[same + 1 :], count[same + 1 :], step[same:]
            for end in range(same + 1, len(part) + 1):
                # Exactly one fits; most tokens are short.
                for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                    token = pieces(part[start:end])
                    if token is not None:
                        pair = last[start] * width + token
                        if pair not in follows:
                            follows[pair] = self._is_encoding(last[start], token)
                        if follows[pair]:
                            cost = 1
                            break
                else:
                    start, token = end - 1, _UNKNOWN
                    cost = len(self.model.encode("\n" + part[start])) - self.lead
                last.append(token)
                total = count[start] + cost
                step.append(total - count[-1])
                count.append(total)
            self.steps[part] = array("i", step).tobytes()
            self.held += 5 * len(part) + 120
            before = part

    def _is_encoding(self, first: int, second: int) -> bool:
        """Whether the two tokens' text (the second one's alone after an unknown character) is encoded as just them."""
        text = self.texts.get(first, "") + self.texts[second]
        return self.model.encode("\n" + text)[self.lead :] == [t for t in (first, second) if t != _UNKNOWN]


def prefix_counts(docs: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_bytes``, ``n_tokens`` and ``counts`` of every text of ``docs``.

    ``counts`` holds the tokens of the first 1, 2, ... characters (code points), for
    :func:`tokens_of_prefix` and :func:`chars_within`. A null text counts as empty: no
    tokens, no prefixes. Repeated rows stay, other columns are left out.
    """
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    more = "n_bytes long, n_tokens long, counts array<int>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), more])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(path)
        for batch in batches:
            size = np.cumsum(batch.column("_text").to_pandas().str.len().to_numpy(dtype=np.int64)) // CHUNK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi > lo:
                    yield _counted(batch.slice(lo, hi - lo), counter, keep)

    return rows.mapInArrow(run, schema)


def _counted(batch: pa.RecordBatch, counter: PrefixCounter, keep: tuple[str, ...]) -> pa.RecordBatch:
    texts = batch.column("_text").to_pylist()
    counts = counter.counts(texts)
    ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
    return pa.RecordBatch.from_pydict(
        {
            **{name: batch.column(name) for name in keep},
            "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
            "n_tokens": pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
            "counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts))),
        }
    )


def tokens_of_prefix(counts: Column, n_chars: Column | int) -> Column:
    """The tokens of a text cut after ``n_chars`` characters (of the whole text if it is shorter)."""
    n = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(counts)).cast("int")
    return F.when(n < 1, F.lit(0)).otherwise(F.get(counts, n - 1))


def chars_within(counts: Column, budget: int) -> Column:
    """The length of the longest prefix with at most ``budget`` tokens."""
    over = F.array_position(F.transform(F.reverse(counts), lambda c: c <= budget), True)
    return F.when(over > 0, F.size(counts) - over + 1).otherwise(F.lit(0)).cast("long")
