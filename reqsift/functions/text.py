"""Text helpers shared by the cleaning and feature expressions.

All helpers return Spark SQL expression text, so the same expression can run
inside a DataFrame ``select`` (through ``F.expr``) and inside a persisted
``SQLTransformer`` stage of a fitted model.

Character classes follow Python's ``str`` methods, because the request logs are
defined in those terms: white space is ``str.isspace``, digits ``str.isdigit``,
upper case ``str.isupper``. The sets are derived from Python's own Unicode
database by rule, so they stay exact for every code point Python knows.
"""

from __future__ import annotations

import sys
from functools import lru_cache


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _chars_where(predicate) -> str:
    return "".join(chr(c) for c in range(sys.maxunicode + 1) if predicate(chr(c)))


@lru_cache(maxsize=None)
def python_whitespace() -> str:
    """The 29 characters for which ``str.isspace`` is true."""
    return _chars_where(str.isspace)


@lru_cache(maxsize=None)
def python_digits() -> str:
    """Every character for which ``str.isdigit`` is true (Numeric_Type Decimal or Digit)."""
    return _chars_where(str.isdigit)


@lru_cache(maxsize=None)
def python_uppercase() -> str:
    """Every character for which ``str.isupper`` is true (the Unicode Uppercase property)."""
    return _chars_where(str.isupper)


def regex_class(chars: str) -> str:
    """A Java regex character class matching exactly ``chars``, written as code-point ranges."""
    codes = sorted({ord(c) for c in chars})
    parts = []
    start = prev = None
    for code in codes:
        if start is None:
            start = prev = code
        elif code == prev + 1:
            prev = code
        else:
            parts.append((start, prev))
            start = prev = code
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts
    )
    return "[" + body + "]"


def whitespace_class() -> str:
    return regex_class(python_whitespace())


def py_strip(expr: str) -> str:
    """SQL for Python's ``str.strip()`` (removes every ``str.isspace`` character at both ends)."""
    return f"trim(BOTH {sql_string(python_whitespace())} FROM {expr})"


def count_chars_in(expr: str, chars: str) -> str:
    """SQL counting the code points of ``expr`` that belong to the set ``chars``."""
    return f"(char_length({expr}) - char_length(translate({expr}, {sql_string(chars)}, '')))"


def count_literal(expr: str, needle: str) -> str:
    """SQL counting non-overlapping, left-to-right occurrences of ``needle`` (like ``str.count``)."""
    if needle == "":
        return f"(char_length({expr}) + 1)"
    n = len(needle)
    removed = f"char_length(replace({expr}, {sql_string(needle)}, ''))"
    core = f"(char_length({expr}) - {removed})"
    return core if n == 1 else f"({core} div {n})"


def split_words(expr: str) -> str:
    """SQL for Python's ``str.split()``: the non-empty runs between white space."""
    return f"filter(split({expr}, {sql_string(whitespace_class() + '+')}), w -> w != '')"
