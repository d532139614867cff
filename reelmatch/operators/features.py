"""Bag-of-words features of the genre strings: tokens, vocabulary, term counts.

The item-term matrix is kept in long form, one row per non-zero cell
``(line_no, term, n)``; counts are raw (no IDF).  Per-item counting uses
higher-order array functions, so no shuffle is needed until terms are
grouped across items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.text import signature, squared_norm, token_counts, word_tokens
from reelmatch.operators.ordering import with_row_index


def with_vectors(items: DataFrame, text_col: str = "genres", binary: bool = False) -> DataFrame:
    """Add ``tokens``, ``counts`` (term, n structs), ``nn`` (squared norm) and ``sig``.

    With ``binary`` every token counts once, which turns the cosine of the
    count vectors into the set formula |A and B| / sqrt(|A| |B|).
    """
    toks = word_tokens(text_col)
    if binary:
        toks = F.array_distinct(toks)
    return (
        items.withColumn("tokens", toks)
        .withColumn("counts", token_counts("tokens"))
        .withColumn("nn", squared_norm("counts"))
        .withColumn("sig", signature("tokens"))
    )


def tokenize(items: DataFrame, text_col: str = "genres") -> DataFrame:
    """``line_no, tokens, n_tokens`` for every item."""
    toks = word_tokens(text_col)
    return items.select(
        "line_no", toks.alias("tokens"), F.size(toks).cast("int").alias("n_tokens")
    )


def vocabulary(items: DataFrame, text_col: str = "genres") -> DataFrame:
    """Distinct tokens numbered from 0 in code-point order: ``term, term_id``."""
    terms = items.select(F.explode(word_tokens(text_col)).alias("term")).distinct()
    return with_row_index(terms, ["term"], "term_id").select(
        "term", F.col("term_id").cast("long")
    )


def term_counts(items: DataFrame, text_col: str = "genres") -> DataFrame:
    """Sparse item-term matrix: ``line_no, term, term_id, n`` for non-zero cells."""
    cells = items.select(
        "line_no", F.explode(token_counts(word_tokens(text_col))).alias("c")
    ).select("line_no", F.col("c.term").alias("term"), F.col("c.n").alias("n"))
    return cells.join(vocabulary(items, text_col), "term").select(
        "line_no", "term", "term_id", "n"
    )


def term_matrix_shape(items: DataFrame, text_col: str = "genres") -> DataFrame:
    """One row: n_items, n_terms, nonzero cells and items without tokens."""
    toks = word_tokens(text_col)
    per_item = items.select(toks.alias("t")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(F.size(F.array_distinct("t"))), F.lit(0)).cast("long").alias("nonzero"),
        F.count_if(F.size("t") == 0).cast("long").alias("empty_items"),
    )
    n_terms = items.select(F.explode(toks).alias("term")).agg(
        F.count_distinct("term").cast("long").alias("n_terms")
    )
    return one_row(per_item, n_terms).select("n_items", "n_terms", "nonzero", "empty_items")


def genre_token_frequency(items: DataFrame, text_col: str = "genres") -> DataFrame:
    """Each token with its occurrences, the items holding it, and its place by occurrences."""
    cells = items.select(F.explode(token_counts(word_tokens(text_col))).alias("c"))
    freq = cells.groupBy(F.col("c.term").alias("term")).agg(
        F.sum("c.n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("items"),
    )
    ranked = with_row_index(freq, [F.col("occurrences").desc(), F.col("term")], "place")
    return ranked.select("term", "occurrences", "items", (F.col("place") + 1).alias("place"))


def term_matrix_wide(
    items: DataFrame,
    terms: Sequence[str],
    text_col: str = "genres",
    prefix: str = "t_",
    label_cols: Sequence[str] = ("line_no", "title"),
) -> DataFrame:
    """Dense view: one row per item, one ``<prefix><term>`` count column per term.

    ``terms`` is the (bounded) list of columns to show; absent terms are 0.
    Built per row from a term -> count map, so it needs no pivot shuffle.
    """
    counts = F.map_from_entries(token_counts(word_tokens(text_col)))
    with_map = items.withColumn("_rm_counts", counts)
    cols = [F.coalesce(F.col("_rm_counts")[t], F.lit(0)).cast("long").alias(f"{prefix}{t}") for t in terms]
    return with_map.select(*label_cols, *cols)


def seeded_pick(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct rows of ``df`` chosen by a seeded hash of ``key`` (all when fewer)."""
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return df.orderBy(order, F.col(key)).limit(n)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row."""
    cols = [c for f in frames for c in f.columns]
    parts = []
    for f in frames:
        parts.append(f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in cols]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def sample_grid(rows: DataFrame, cols: DataFrame, row_name: str = "r", col_name: str = "c") -> DataFrame:
    """Every (row, column) pair of two bounded samples, as struct columns.

    Each sample is gathered into one array (its size is the sample size),
    and the grid is produced by exploding both arrays.
    """
    left = rows.agg(F.collect_list(F.struct(*rows.columns)).alias("_rm_rows"))
    right = cols.agg(F.collect_list(F.struct(*cols.columns)).alias("_rm_cols"))
    both = one_row(left, right)
    return both.select(F.explode("_rm_rows").alias(row_name), "_rm_cols").select(
        row_name, F.explode("_rm_cols").alias(col_name)
    )


def term_matrix_sample(
    items: DataFrame, n_items: int = 10, n_terms: int = 22, seed: int = 42, text_col: str = "genres"
) -> DataFrame:
    """A seeded n x m sample of the item-term matrix with zeros shown."""
    picked_items = seeded_pick(
        items.select(
            "line_no", "title",
            F.map_from_entries(token_counts(word_tokens(text_col))).alias("m"),
        ),
        "line_no", n_items, seed,
    )
    terms = items.select(F.explode(word_tokens(text_col)).alias("term")).distinct()
    picked_terms = seeded_pick(terms, "term", n_terms, seed)
    grid = sample_grid(picked_items, picked_terms)
    return grid.select(
        F.col("r.line_no").alias("line_no"), F.col("r.title").alias("title"),
        F.col("c.term").alias("term"),
        F.coalesce(F.col("r.m")[F.col("c.term")], F.lit(0)).cast("long").alias("n_count"),
    )
