"""Matching misspelled names: an edit-distance join without comparing all pairs.

A name of n characters is cut into ``EDITS + 2`` pieces.  If another name is
within EDITS edits, at least two pieces are unchanged in it, and how far they
have moved takes edits too.  So the known names are joined on their pairs of
pieces, and the asked names on every pair of substrings that could be such
pieces; only names that share a pair are compared.  A single piece would not do:
common words and years at the end are shared by ever more names as they grow
in number.  The length n is part of the key.  Names with fewer characters than
pieces have empty pieces, which any name of fitting length has.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PIECES = EDITS + 2
# Two pieces, how far each has moved, and by how much the name is longer than theirs.
FIELDS = ("i", "j", "i_moved", "j_moved", "longer")
WHITE_SPACE = r"[ \t\r\n]+"


def normal_form(name: Column) -> Column:
    """Lower case, without outer white space, and with one space for each inner run."""
    return F.trim(F.regexp_replace(F.lower(name), WHITE_SPACE, " "))


def _pair_key(name: Column, n: Column, pair: Column) -> Column:
    """A hash of the texts in ``name`` where a name of length ``n`` has a pair of pieces; null if outside.

    ``pair`` has the numbers of the pieces (i, j) and how far each has moved.
    """
    texts, inside = [], F.lit(True)
    for piece, moved in (("i", "i_moved"), ("j", "j_moved")):
        start, end = (F.floor(n * at / F.lit(PIECES)).cast("int") for at in (pair[piece], pair[piece] + 1))
        inside &= (start + pair[moved] >= 0) & (end + pair[moved] <= F.char_length(name))
        texts.append(F.substring(name, start + pair[moved] + 1, end - start))
    return F.when(inside, F.xxhash64(n, pair["i"], pair["j"], *texts))


def _pair_keys(name: Column, edits: int) -> Column:
    """Keys of every pair of pieces that a name within ``edits`` edits of ``name`` can share with it."""
    pairs = [
        F.struct(*(F.lit(value).alias(field) for field, value in zip(FIELDS, (*pair, *moved), strict=True)))
        for pair in combinations(range(PIECES), 2)
        for moved in product(range(-edits, edits + 1), repeat=3)
        # Edits before the first piece, between the two, and after the second.
        if abs(moved[0]) + abs(moved[1] - moved[0]) + abs(moved[2] - moved[1]) <= edits
    ]
    keys = F.transform(F.array(*pairs), lambda pair: _pair_key(name, F.char_length(name) - pair["longer"], pair))
    return F.array_distinct(F.array_compact(keys))


def near_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs within EDITS edits of the distinct names in ``asked`` and ``known`` (column ``name``).

    Returns asked, known and distance.  Frequent pairs of pieces are spread by
    adaptive execution, which splits their side of the join.
    """
    # A set number of partitions is not merged; the work is large beside its input.
    spread = 4 * asked.sparkSession.sparkContext.defaultParallelism
    left, right = (
        names.repartition(spread, "name").select(
            F.col("name").alias(side), F.explode(_pair_keys(F.col("name"), edits)).alias("pair")
        )
        for names, side, edits in ((asked, "asked", EDITS), (known, "known", 0))
    )
    distance = F.levenshtein("asked", "known", EDITS)
    pairs = left.join(right, "pair").select("asked", "known", distance.alias("distance"))
    return pairs.where(F.col("distance") >= 0).distinct()
