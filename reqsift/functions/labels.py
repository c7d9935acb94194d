"""Label parsing: raw classification text to an integer class.

Rule: strip Python white space; a finite decimal number (optional sign, digits
with an optional fraction, optional exponent) is truncated toward zero; else the
lower-cased word is looked up (normal/benign give 0, anomalous/attack give 1);
anything else is unparsed (null).
"""

from __future__ import annotations

from reqsift.config import LABEL_WORDS
from reqsift.functions.text import py_strip, sql_string

# A plain decimal number as the label rule accepts it: no 'd'/'f' suffixes,
# no 'nan' or 'inf', no hexadecimal.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_label(expr: str) -> str:
    """SQL turning the raw label text ``expr`` into an int, or null when unparsed."""
    stripped = py_strip(expr)
    words = " ".join(
        f"WHEN {sql_string(word)} THEN {value}" for word, value in LABEL_WORDS.items()
    )
    as_number = f"try_cast(try_cast({stripped} AS DOUBLE) AS INT)"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN regexp_like({stripped}, {sql_string(NUMBER_PATTERN)}) THEN {as_number} "
        f"ELSE (CASE lower({stripped}) {words} ELSE NULL END) END"
    )
