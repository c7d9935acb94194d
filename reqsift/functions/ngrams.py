"""N-gram analyzers as Spark SQL array expressions.

Three analyzers, all over the Unicode lower-cased text:

* ``char_wb``: character n-grams inside each white-space separated word, the
  word padded with one space per side; a word shorter than ``n`` is emitted
  whole, once.
* ``char``: character n-grams sliding over the whole text after runs of two or
  more white-space characters are collapsed to one space.
* ``word``: n-grams of tokens, a token being a maximal run of two or more word
  characters (letters, digits, underscore), joined by single spaces.

Each returns SQL for an ``array<string>`` holding every emitted gram, repeats
included, so counts per gram are the term frequencies.
"""

from __future__ import annotations

from reqsift.functions.text import split_words, sql_string, whitespace_class

# Maximal runs of two or more word characters: letters, digits (Unicode
# categories L and N, which is exactly Python's str.isalnum) and underscore.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def let(value: str, name: str, body: str) -> str:
    """SQL evaluating ``value`` once and binding it to the lambda variable ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def all_substrings(s: str, n: int) -> str:
    """SQL for every length-``n`` substring of ``s`` (in code points), in no particular order.

    Offset ``i`` (0 <= i < n) contributes the non-overlapping chunks starting at
    i, i + n, i + 2n, ...; together they start at every position exactly once.
    Each chunk list is one linear regex scan, so a long text costs O(n * length)
    instead of one string copy per gram.
    """
    pattern = sql_string("(?s).{" + str(int(n)) + "}")
    parts = [f"regexp_extract_all(substring({s}, {i + 1}), {pattern}, 0)" for i in range(n)]
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def char_wb_grams(t: str, min_n: int = 3, max_n: int = 5) -> str:
    words = split_words(f"lower({t})")
    per_n = ", ".join(all_substrings("p", n) for n in range(min_n, max_n + 1))
    body = f"IF(char_length(p) < {min_n}, array(p), concat({per_n}))"
    per_word = "w -> " + let("concat(' ', w, ' ')", "p", body)
    return f"flatten(transform({words}, {per_word}))"


def collapsed_text(t: str) -> str:
    """SQL for the lower-cased text with every run of two or more white-space characters as one space."""
    return f"regexp_replace(lower({t}), {sql_string(whitespace_class() + '{2,}')}, ' ')"


def word_tokens(t: str) -> str:
    return f"regexp_extract_all(lower({t}), {sql_string(WORD_TOKEN_PATTERN)}, 0)"


def char_grams(t: str, min_n: int = 3, max_n: int = 5) -> str:
    per_n = ", ".join(all_substrings("s", n) for n in range(min_n, max_n + 1))
    return let(collapsed_text(t), "s", f"concat({per_n})")


def word_grams(t: str, min_n: int = 3, max_n: int = 5) -> str:
    body = (
        f"flatten(transform(sequence({min_n}, {max_n}), n -> "
        f"IF(size(tk) >= n, transform(sequence(1, size(tk) - n + 1), i -> array_join(slice(tk, i, n), ' ')), "
        f"CAST(array() AS ARRAY<STRING>))))"
    )
    return let(word_tokens(t), "tk", body)


ANALYZERS = {"char_wb": char_wb_grams, "char": char_grams, "word": word_grams}


def grams_sql(t: str, analyzer: str = "char_wb", ngram_range: tuple[int, int] = (3, 5)) -> str:
    """SQL for the gram array of the text column ``t`` under ``analyzer``."""
    try:
        build = ANALYZERS[analyzer]
    except KeyError:
        raise ValueError(f"unknown analyzer {analyzer!r}; expected one of {sorted(ANALYZERS)}") from None
    lo, hi = ngram_range
    if not 1 <= lo <= hi:
        raise ValueError(f"bad ngram_range {ngram_range!r}")
    return build(t, lo, hi)


def symbols_sql(t: str, analyzer: str) -> str:
    """SQL for what the grams of ``analyzer`` are cut from: a text, or its tokens for "word"."""
    return {"char_wb": f"lower({t})", "char": collapsed_text(t), "word": word_tokens(t)}[analyzer]
