"""Tokenizer patterns and token expressions.

Two tokenizers are used:

* the sentiment scorer splits a headline on any Unicode whitespace
  (including the no-break space) and keeps punctuation attached;
* the word statistics extract word tokens: a Unicode letter, digit or
  underscore followed by letters, digits, underscores or ASCII apostrophes.
  Java's ``\\w`` is ASCII-only, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII \s, every Z category character, and the C0/C1
# separators that Python's str.split also treats as whitespace.
WHITESPACE_PATTERN = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"

# A word token of the word statistics.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"

# Leading or trailing ASCII punctuation (the 32 characters of POSIX punct).
EDGE_PUNCT_PATTERN = r"^\p{Punct}+|\p{Punct}+$"

# A token made only of decimal digits.
DIGITS_PATTERN = r"^\p{Nd}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    """Array of whitespace-separated tokens, empty pieces removed."""
    return F.filter(F.split(_col(text), WHITESPACE_PATTERN), lambda t: F.length(t) > 0)


def strip_edge_punct(token) -> Column:
    """Token with leading and trailing ASCII punctuation removed."""
    return F.regexp_replace(_col(token), EDGE_PUNCT_PATTERN, "")


def is_all_caps(token) -> Column:
    """True when the token has a cased letter and no lower-case letter."""
    t = _col(token)
    return (F.upper(t) == t) & (F.lower(t) != t)


def word_tokens(text) -> Column:
    """Word tokens of a text for the word statistics.

    Extract word runs, remove a trailing ``'s`` (either case), then drop
    tokens made only of digits. A null text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)
    no_possessive = F.transform(
        raw, lambda w: F.when(F.lower(w).endswith("'s"),
                              F.substring(w, F.lit(1), F.length(w) - 2)).otherwise(w))
    return F.filter(no_possessive, lambda w: ~w.rlike(DIGITS_PATTERN))
