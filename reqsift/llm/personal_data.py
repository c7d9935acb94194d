"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole segments: any run of up to ``SEGMENT_TOKENS`` tokens may be
one e-mail address, IP address, card or phone number, and its features describe
the segment as a whole. Dynamic programming picks the boundaries and kinds that
together score highest. It learns from what the patterns find in a bounded
sample. A match that fails its check (a card number's check digit, say) teaches
nothing, so the field judges such spans by their form and surroundings.
"""

from __future__ import annotations

import itertools
import random
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.llm.tables import written

KINDS = ["email", "ip", "card", "phone"]
FIT_DOCUMENTS = 20_000  # about; a documented bound on what the field is fitted on
FIT_WINDOWS = 400
SEGMENT_TOKENS = 16
MARGIN = 24  # characters around a digit or at-sign that the field reads

# An e-mail address is looked for from its at-sign: this many kinds of characters may stand before it, and this domain after it.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

PATTERNS = {
    # If a number doesn't start an address, none of its later digits does.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_TRIGGER = re.compile(r"[0-9@]+(?:[^0-9@]{1,%d}[0-9@]+)*" % (2 * MARGIN))
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _sound(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def email_spans(text: str) -> Iterator[Span]:
    """E-mail addresses from left to right, each at-sign's surroundings read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield "email", start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find: spans that pass their kind's check, and spans that fail it."""
    good: list[Span] = list(email_spans(text))
    bad: list[Span] = []
    for kind, pattern in PATTERNS.items():
        if kind == "phone" and "+" not in text:
            continue
        for m in pattern.finditer(text):
            (good if _sound(kind, m.group()) else bad).append((kind, m.start(), m.end()))
    return good, bad


def windows(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of a text that may hold personal data: around digits and at-signs."""
    for m in _TRIGGER.finditer(text):
        yield max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)


def _features(text: str, start: int, end: int) -> list[str]:
    """What describes the segment as a whole."""
    span = text[start:end]
    digits = sum(c in "0123456789" for c in span)
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    letters = sum(c.isalpha() for c in span)
    form = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    return ["any", f"digits{min(digits, 20)}", f"marks{marks}", f"letters{min(letters, 3)}", f"dots{min(span.count('.'), 4)}", f"form{form}"]


def _inside_word(text: str, at: int) -> bool:
    """Whether a cut at this place would part letters or digits that stand together."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


# Spans that are equal under this map have the same features.
_SAME = {**dict.fromkeys(range(48, 58), "0"), **dict.fromkeys(range(65, 91), "a"), **dict.fromkeys(range(97, 123), "a")}
_KNOWN_FORMS = 100_000


class Field:
    """Weights of (feature, kind); a token outside all segments scores 0."""

    def __init__(self, weights: dict[str, list[float]] | None = None):
        self.weights = weights or {}
        self.best_kind: dict[str, tuple[int, float]] = {}

    def bounds(self, text: str, lo: int, hi: int) -> array:
        """Where the tokens of a window start, and its end."""
        return array("q", [*(lo + m.start() for m in _TOKEN.finditer(text[lo:hi])), hi])

    def segments(self, text: str, bounds: array) -> Iterator[tuple[int, int]]:
        """The candidate segments between token ``bounds`` (first bound, last bound), in order."""
        for i in range(len(bounds) - 1):
            if text[bounds[i]].isspace() or _inside_word(text, bounds[i]):
                continue
            digits = at = 0
            for j in range(i + 1, min(i + SEGMENT_TOKENS, len(bounds) - 1) + 1):
                token = text[bounds[j - 1] : bounds[j]]
                if "\n" in token:
                    break
                digits += len(token) if token[0] in "0123456789" else 0
                at += token == "@"
                # No kind has fewer digits than an IP address, but for e-mail addresses.
                if (digits >= 4 or at) and not token.isspace() and not _inside_word(text, bounds[j]):
                    yield i, j

    def scores(self, features: list[str]) -> np.ndarray:
        return np.sum([self.weights.get(f, _NONE) for f in features], axis=0)

    def judge(self, text: str, start: int, end: int) -> tuple[int, float]:
        """The kind that suits a segment best, and its score."""
        form = text[start:end].translate(_SAME)
        if form not in self.best_kind:
            if len(self.best_kind) >= _KNOWN_FORMS:
                self.best_kind.clear()
            score = self.scores(_features(text, start, end))
            self.best_kind[form] = int(score.argmax()), float(score.max())
        return self.best_kind[form]

    def decode(self, text: str, lo: int, hi: int) -> list[Span]:
        """The best set of segments in a window.

        Only the best ways to reach the next ``SEGMENT_TOKENS`` bounds are held, each as its score
        and the chain of its segments, so a window may be of any length.
        """
        bounds = self.bounds(text, lo, hi)
        ahead: dict[int, tuple[float, tuple | None]] = {}
        here, at = (0.0, None), 0
        for i, j in itertools.chain(self.segments(text, bounds), [(len(bounds) - 1, 0)]):
            while at < i:
                at += 1
                if at in ahead:
                    reached = ahead.pop(at)
                    here = reached if reached[0] > here[0] else here
                elif not ahead:
                    at = i
            if j:
                kind, score = self.judge(text, bounds[i], bounds[j])
                if score > 0 and here[0] + score > ahead.get(j, (0.0,))[0]:
                    ahead[j] = here[0] + score, ((KINDS[kind], bounds[i], bounds[j]), here[1])
        out, chain = [], here[1]
        while chain:
            out.append(chain[0])
            chain = chain[1]
        return out[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]], passes: int = 12, rate: float = 0.3, decay: float = 1e-3) -> Field:
        """Raise the likelihood of the examples' segmentations by gradient steps."""
        ready = []
        for text, spans in examples:
            bounds = self.bounds(text, 0, len(text))
            segments = [(i, j, _features(text, bounds[i], bounds[j])) for i, j in self.segments(text, bounds)]
            true = {(s, e): KINDS.index(k) for k, s, e in spans}
            ready.append((len(bounds), segments, [true.get((bounds[i], bounds[j])) for i, j, _ in segments]))
        for turn in range(passes):
            step = rate / (1 + turn / 4)
            for n, segments, labels in ready:
                score = [self.scores(f) for _, _, f in segments]
                ahead, behind = np.zeros(n), np.zeros(n)
                starts: dict[int, list[int]] = {}
                ends: dict[int, list[int]] = {}
                for k, (i, j, _) in enumerate(segments):
                    starts.setdefault(i, []).append(k)
                    ends.setdefault(j, []).append(k)
                total = [float(np.logaddexp.reduce(s)) for s in score]
                for j in range(1, n):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *[ahead[segments[k][0]] + total[k] for k in ends.get(j, ())]])
                for i in range(n - 2, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *[behind[segments[k][1]] + total[k] for k in starts.get(i, ())]])
                for (i, j, features), s, label in zip(segments, score, labels):
                    change = -np.exp(ahead[i] + s + behind[j] - ahead[-1])
                    if label is not None:
                        change[label] += 1
                    if np.abs(change).max() > 1e-4:
                        for f in features:
                            old = self.weights.get(f, _NONE)
                            self.weights[f] = old + step * (change - decay * old)
        return self


_NONE = np.zeros(len(KINDS))


def fit_field(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> Field:
    """Fit the field on what the patterns find in about ``documents`` of ``docs`` (doc_id, text) that hold a digit or at-sign.

    At most ``FIT_WINDOWS`` stretches of text reach the driver. Without examples the field finds nothing.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                good, bad = pattern_spans(text)
                for lo, hi in windows(text):
                    inside = [(k, s, e) for k, s, e in good if s >= lo and e <= hi]
                    # Failed and overlapping matches leave open what the right answer is.
                    unclear = any(s < hi and e > lo and e - s >= 7 for _, s, e in bad) or len(inside) > 1 and any(
                        a[2] > b[1] for a, b in zip(sorted(inside, key=lambda x: x[1]), sorted(inside, key=lambda x: x[1])[1:])
                    )
                    if not unclear and hi - lo < 400:
                        spans = ",".join(f"{k}:{s - lo}:{e - lo}" for k, s, e in inside)
                        rows.append((text[lo:hi], spans))
            yield pd.DataFrame(rows, columns=["text", "spans"])

    held = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    total = max(1, docs.count())
    found = held.where(draw * total < documents).select("text").mapInPandas(examples, "text string, spans string")
    found = written(found.distinct(), "personal-data-examples")
    none = F.col("spans") == ""
    found = [r for side in (none, ~none) for r in found.where(side).orderBy(F.xxhash64("text")).limit(FIT_WINDOWS // 2).collect()]
    random.Random(0).shuffle(found)
    split = [(r["text"], [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in r["spans"].split(",") if x)]) for r in found]
    return Field().fit(split)


def spans_of(text: str | None, field: Field) -> list[dict]:
    """All personal data in ``text``, as :func:`personal_spans` gives it."""
    if not text or not _TRIGGER.search(text):
        return []
    good, _ = pattern_spans(text)
    spans = [(*s, True) for s in good]
    for lo, hi in windows(text):
        for kind, start, end in field.decode(text, lo, hi):
            if not any(s < end and e > start for _, s, e in good):
                spans.append((kind, start, end, False))
    # Neighbouring windows can overlap by their margins.
    unique = sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return [{"kind": k, "start": s, "end": e, "by_pattern": b} for k, s, e, b in unique]


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def personal_spans(text: Column, field: Field) -> Column:
    """All personal data in a text: an array of (kind, start, end, by_pattern), in code points, end exclusive.

    The patterns' spans all stay, even where two kinds overlap; the field adds
    spans that touch none of them. Null texts have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([spans_of(t, field) for t in texts], dtype=object)

    return find(text)


def redacted(text: Column, field: Field) -> Column:
    """``text`` with all its personal data replaced by its kind; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, spans_of(t, field)) for t in texts], dtype=object)

    return replace(text)
