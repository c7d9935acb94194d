"""Document fingerprints by consistent weighted sampling, in Spark SQL functions only.

The terms of a text are its runs of five words; a term's weight is one plus the
logarithm of its count. A term enters with as many pieces as it weighs, the
fraction rounded up or down by the term's own hash, so that of two weights the
smaller one's pieces are always among the larger one's. Two texts therefore share
pieces in proportion to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.

A hash deals the pieces out to ``SAMPLES`` bins and the lowest hash wins its bin,
so one hash per piece gives the whole fingerprint. A bin without pieces is left
open and counts in a comparison only if the other text has pieces there.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 128
TERM_WORDS = 5

_BIN_AT = 63 - (SAMPLES - 1).bit_length()

_SPACES = "\t\n\x0b\x0c\r"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _piece(*of: Column) -> Column:
    """Bin, rank and identity of a piece, from the highest bits to the lowest of one hash that is never negative."""
    return F.shiftrightunsigned(F.xxhash64(*of), 1)


def _term_hashes(text: Column) -> Column:
    plain = F.lower(text)
    for space in _SPACES:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    last = F.lit(TERM_WORDS - 1)
    return _bound(
        F.array_remove(F.split(plain, " "), ""),
        lambda w: F.when(
            F.size(w) > 0,
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - last, F.lit(1))), lambda i: _piece(F.slice(w, i, TERM_WORDS))),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _pieces(term: Column, count: Column) -> Column:
    """The pieces of a term that occurs ``count`` times; the first is the term's own hash."""
    rounding = F.hash(term).bitwiseAND(F.lit((1 << 24) - 1)) / float(1 << 24)
    last = F.floor(F.log(count) + rounding).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda j: F.when(j == 0, term).otherwise(_piece(term, j)))


def _counted_pieces(h: Column) -> Column:
    """Pieces of sorted terms of which some occur more than once."""
    return _bound(
        F.filter(F.sequence(F.lit(0), F.size(h)), lambda i: F.coalesce(F.get(h, i) != F.get(h, i - 1), F.lit(True))),
        lambda starts: F.flatten(
            F.transform(
                F.slice(starts, F.lit(1), F.size(starts) - 1),
                lambda at, k: _pieces(F.get(h, at), (F.get(starts, k + 1) - at).cast("double")),
            )
        ),
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: at most one sample for each of ``SAMPLES`` bins, as sorted integers.

    Equal texts have equal fingerprints. A null text is an empty one, without
    samples. A text of fewer than five words has its whole word sequence as its one term.
    """
    pieces = _bound(
        F.sort_array(_term_hashes(F.coalesce(text, F.lit("")))),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), h).otherwise(F.sort_array(_counted_pieces(h))),
    )
    return _bound(
        pieces,
        lambda s: F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.shiftright(x, _BIN_AT) != F.shiftright(F.get(s, i - 1), _BIN_AT), F.lit(True))),
            lambda x: (F.shiftleft(F.shiftright(x, _BIN_AT), 16) + x.bitwiseAND(F.lit(0xFFFF))).cast("int"),
        ),
    )


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample: its bin and its identity."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The similarity (0 to 1) of the texts behind two fingerprints: the share of bins with the same sample.

    Bins that are open in both do not count. Two empty texts are alike (1).
    """
    bins = F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(bins))


def standard_error(similarity: float) -> float:
    """How far the likeness of two long texts strays from their ``similarity``, as a standard deviation."""
    return math.sqrt(similarity * (1 - similarity) / SAMPLES)
