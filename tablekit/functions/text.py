"""Tokenizers and text expressions, all JVM-side (regular expressions on Unicode
classes), returning ``array<string>`` columns that stay inside whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode classes used by the tokenizers.
WORD_RUN = r"[\p{L}\p{N}_]+"           # letters, digits, underscore
LETTER_DIGIT_APOS_RUN = r"[\p{L}\p{N}']+"  # letters, digits, apostrophes
LETTER_APOS_RUN = r"[\p{L}']+"           # letters and apostrophes
NON_SPACE_RUN = r"(?U)\S+"               # maximal runs of non-white-space

# Characters a Keras-style tokenizer treats as separators (its default filter list).
SEQUENCE_FILTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def runs(col: str | Column, pattern: str) -> Column:
    """All maximal matches of ``pattern`` in order (empty array for null text)."""
    return F.coalesce(F.regexp_extract_all(_c(col), F.lit(pattern), 0), F.array().cast("array<string>"))


def word_tokens(col: str | Column, min_len: int = 2) -> Column:
    """Lower-cased runs of Unicode word characters of at least ``min_len`` characters."""
    toks = runs(F.lower(_c(col)), WORD_RUN)
    return F.filter(toks, lambda t: F.length(t) >= min_len)


def letter_tokens(col: str | Column) -> Column:
    """Lower-cased runs of letters, digits and apostrophes, apostrophes trimmed at
    both ends, empty tokens dropped."""
    toks = runs(F.lower(_c(col)), LETTER_DIGIT_APOS_RUN)
    toks = F.transform(toks, lambda t: F.regexp_replace(t, r"^'+|'+$", ""))
    return F.filter(toks, lambda t: F.length(t) > 0)


def content_tokens(col: str | Column, stopwords: Sequence[str], min_len: int = 3) -> Column:
    """``letter_tokens`` without short tokens, digit-only tokens and stop words."""
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    return F.filter(letter_tokens(col), lambda t: (F.length(t) >= min_len) & ~t.rlike(r"^\p{N}+$")
                    & ~F.array_contains(stop, t))


def sequence_tokens(col: str | Column) -> Column:
    """Lower-case, turn the filter characters into spaces, split on spaces."""
    cleaned = F.translate(F.lower(_c(col)), SEQUENCE_FILTERS, " " * len(SEQUENCE_FILTERS))
    return F.filter(F.split(cleaned, " "), lambda t: F.length(t) > 0)


def lexicon_tokens(col: str | Column) -> Column:
    """Lower-cased runs of letters and apostrophes (splits at every other character)."""
    return runs(F.lower(_c(col)), LETTER_APOS_RUN)


def word_count(col: str | Column) -> Column:
    """Maximal runs of non-white-space characters; null for null text."""
    return F.when(_c(col).isNotNull(), F.regexp_count(_c(col), F.lit(NON_SPACE_RUN))).cast("int")


def bigrams(tokens: Column) -> Column:
    """'first second' for each pair of consecutive tokens."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    return F.filter(pairs, lambda p: p.isNotNull())
