"""Token and formatting expressions.

Tokenisation follows the default analyzer of a bag-of-words count
vectoriser: lowercase the text, then keep every maximal run of two or more
word characters (Unicode letters, digits, underscore).  ``Sci-Fi`` gives
``sci`` and ``fi``; a one-character tag such as ``X`` gives nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column | str) -> Column:
    """Lowercased word tokens of ``text`` in order, repeats kept; [] for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def token_counts(tokens: Column | str) -> Column:
    """``array<struct<term, n>>``: each distinct token with its count, by term."""
    toks = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(
        F.array_sort(F.array_distinct(toks)),
        lambda t: F.struct(
            t.alias("term"),
            F.size(F.filter(toks, lambda x: x == t)).cast("long").alias("n"),
        ),
    )


def squared_norm(counts: Column | str) -> Column:
    """Sum of squared counts of an ``array<struct<term, n>>`` column."""
    cnt = F.col(counts) if isinstance(counts, str) else counts
    return F.aggregate(cnt, F.lit(0).cast("long"), lambda acc, c: acc + c["n"] * c["n"])


def signature(tokens: Column | str) -> Column:
    """A string that is equal for two items exactly when their token multisets are."""
    toks = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.array_join(F.array_sort(toks), " ")


def format_percent(ratio: Column | str) -> Column:
    """Whole percentage text, rounded half to even: 0.125 -> '12%', 18/19 -> '95%'."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return F.when(
        r.isNotNull(),
        F.concat(F.bround(r * 100, 0).cast("long").cast("string"), F.lit("%")),
    )
