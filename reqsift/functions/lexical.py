"""The twelve lexical request features as Spark SQL expressions.

Each function returns SQL text over the columns ``url``, ``body`` and
``raw_request`` (the stripped ``url + ' ' + body``). Everything is a built-in
expression, so a projection of all twelve stays inside whole-stage codegen,
except entropy, which uses higher-order array functions.
"""

from __future__ import annotations

from reqsift.config import SPECIAL_CHARACTERS, SUSPICIOUS_KEYWORDS
from reqsift.functions.text import (
    count_chars_in,
    count_literal,
    python_digits,
    python_uppercase,
    sql_string,
)

FEATURE_NAMES = (
    "url_length",
    "body_length",
    "request_length",
    "special_char_count",
    "special_char_ratio",
    "parameter_count",
    "unique_special_char_count",
    "digit_count",
    "digit_ratio",
    "uppercase_ratio",
    "suspicious_keyword_count",
    "entropy",
)

COUNT_FEATURES = tuple(n for n in FEATURE_NAMES if not n.endswith("ratio") and n != "entropy")

# Features drawn as histograms, with their bin counts; digit_count is not profiled.
PROFILED_FEATURE_BINS = (
    ("request_length", 60),
    ("url_length", 60),
    ("body_length", 60),
    ("special_char_count", 60),
    ("special_char_ratio", 50),
    ("parameter_count", 40),
    ("unique_special_char_count", 30),
    ("digit_ratio", 50),
    ("uppercase_ratio", 50),
    ("suspicious_keyword_count", 40),
    ("entropy", 60),
)


def ratio(count_sql: str, length_sql: str) -> str:
    return f"(CASE WHEN {length_sql} = 0 THEN 0D ELSE CAST({count_sql} AS DOUBLE) / {length_sql} END)"


def special_char_count(t: str, chars=SPECIAL_CHARACTERS) -> str:
    if all(len(c) == 1 for c in chars) and len(set(chars)) == len(chars):
        return count_chars_in(t, "".join(chars))
    return "(" + " + ".join(count_literal(t, c) for c in chars) + ")"


def unique_special_char_count(t: str, chars=SPECIAL_CHARACTERS) -> str:
    return "(" + " + ".join(f"CAST(instr({t}, {sql_string(c)}) > 0 AS BIGINT)" for c in chars) + ")"


def parameter_count(t: str) -> str:
    return f"({count_literal(t, '=')} + {count_literal(t, '&')})"


def digit_count(t: str) -> str:
    return count_chars_in(t, python_digits())


def uppercase_count(t: str) -> str:
    return count_chars_in(t, python_uppercase())


def keyword_count(lowered: str, keyword: str) -> str:
    return count_literal(lowered, keyword.lower())


def suspicious_keyword_count(t: str, keywords=SUSPICIOUS_KEYWORDS) -> str:
    lowered = f"lower({t})"
    return "(" + " + ".join(keyword_count(lowered, k) for k in keywords) + ")"


def entropy(t: str, max_length: int = 2048) -> str:
    """Shannon entropy in bits of the first ``max_length`` code points.

    The characters are sorted so that equal ones are adjacent; one pass over
    the sorted array then adds ``p * log2(p)`` for every run.
    """
    u = f"substring({t}, 1, {int(max_length)})"
    run_term = "IF(a.r > 0, (a.r / a.n) * log2(a.r / a.n), 0D)"
    step = (
        "(a, x) -> IF(a.c = x, named_struct('n', a.n, 'c', x, 'r', a.r + 1, 's', a.s), "
        f"named_struct('n', a.n, 'c', x, 'r', 1, 's', a.s + {run_term}))"
    )
    start = f"named_struct('n', CAST(char_length({u}) AS DOUBLE), 'c', CAST(NULL AS STRING), 'r', 0, 's', 0D)"
    total = f"aggregate(array_sort(split({u}, '')), {start}, {step}, a -> a.s + {run_term})"
    return f"(CASE WHEN char_length({t}) = 0 THEN 0D ELSE 0D - {total} END)"


def feature_expressions(
    url: str = "url",
    body: str = "body",
    t: str = "raw_request",
    special_characters=SPECIAL_CHARACTERS,
    suspicious_keywords=SUSPICIOUS_KEYWORDS,
    max_entropy_length: int = 2048,
) -> dict[str, str]:
    """SQL for every feature, keyed by its name, in output order."""
    length = f"CAST(char_length({t}) AS BIGINT)"
    special = f"CAST({special_char_count(t, special_characters)} AS BIGINT)"
    digits = f"CAST({digit_count(t)} AS BIGINT)"
    return {
        "url_length": f"CAST(char_length({url}) AS BIGINT)",
        "body_length": f"CAST(char_length({body}) AS BIGINT)",
        "request_length": length,
        "special_char_count": special,
        "special_char_ratio": ratio(special, length),
        "parameter_count": f"CAST({parameter_count(t)} AS BIGINT)",
        "unique_special_char_count": unique_special_char_count(t, special_characters),
        "digit_count": digits,
        "digit_ratio": ratio(digits, length),
        "uppercase_ratio": ratio(uppercase_count(t), length),
        "suspicious_keyword_count": f"CAST({suspicious_keyword_count(t, suspicious_keywords)} AS BIGINT)",
        "entropy": entropy(t, max_entropy_length),
    }


def feature_select_sql(source: str = "__THIS__", **kwargs) -> str:
    """A ``SELECT *, <features> FROM source`` statement, e.g. for an ``SQLTransformer``."""
    cols = ", ".join(f"{sql} AS {name}" for name, sql in feature_expressions(**kwargs).items())
    return f"SELECT *, {cols} FROM {source}"
