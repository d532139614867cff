"""Exact top-k by cosine without an item-by-item matrix.

Items whose token multisets are equal have equal vectors, so they score the
same against any query.  The catalog is collapsed into *signatures*, and only
signatures are scored (see :mod:`reelmatch.operators.blocks`):

1. Every signature gets ``sig_id`` (its smallest line), its term counts and
   its squared norm, and keeps its first ``k+1`` items by line; a later item
   of a signature always ranks below those, since ties are broken by line.
2. For each query only the best ``k+1`` signatures by (score, sig_id) can
   contribute: every better signature contributes at least one item that
   ranks before the first item of a worse one.
3. The first items of those signatures, plus the first ``k+1`` items of the
   whole catalog as zero-score candidates, are ranked per query signature.
   Items carry their titles and genres from the start, so the lists are
   complete before they are handed to the queries that share a signature.

Ranking uses ``key = dot^2 / (nn_q * nn_c)``: one division of exact
integers, so equal cosines tie exactly (1/sqrt(3) and 3/sqrt(27) are equal),
as long as the products stay below 2^53.  The reported score is
``sqrt(key)``.  An item without tokens scores 0 against everything.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelmatch.operators.blocks import best_signatures, enough_items, score_blocks
from reelmatch.operators.ordering import with_row_index
from reelmatch.session import ensure_checkpoint_dir

NOTHING_RATED = "cast(array() as array<struct<sig_id: bigint, n: bigint>>) as rated"


@dataclass
class SignatureIndex:
    """The catalog collapsed into signatures.

    sigs:   sig, sig_id, n_items, nn, counts   (one row per signature)
    heads:  sig_id, item                       (first k_plus items per signature)
    first:  place, item                        (first k_plus items overall)

    An ``item`` is a struct of line_no and the attributes asked for.
    """

    sigs: DataFrame
    heads: DataFrame
    first: DataFrame
    k_plus: int


def build_signatures(vectors: DataFrame) -> DataFrame:
    """One stored row per signature: sig, sig_id, n_items, nn and counts."""
    ensure_checkpoint_dir(vectors.sparkSession)
    return vectors.groupBy("sig").agg(
        F.min("line_no").alias("sig_id"),
        F.count(F.lit(1)).alias("n_items"),
        F.first("nn").alias("nn"),
        F.first("counts").alias("counts"),
    ).checkpoint()


def build_index(vectors: DataFrame, k_plus: int, attributes: Sequence[str] = ()) -> SignatureIndex:
    """Index items carrying ``line_no``, ``counts``, ``nn`` and ``sig`` (see features.with_vectors)."""
    sigs = build_signatures(vectors)
    items = vectors.select("sig", "line_no", F.struct("line_no", *attributes).alias("item"))
    in_sig = Window.partitionBy("sig").orderBy("line_no")
    heads = (
        items.withColumn("_rm_p", F.row_number().over(in_sig))
        .where(F.col("_rm_p") <= k_plus)
        .join(sigs.select("sig", "sig_id"), "sig")
        .select("sig_id", "item")
    )
    # A bounded, ordered top-k.
    first = items.orderBy("line_no").limit(k_plus).select(
        F.row_number().over(Window.orderBy("line_no")).alias("place"), "item"
    )
    return SignatureIndex(sigs, heads, first, k_plus)


def signature_lists(index: SignatureIndex, query_sigs: DataFrame) -> DataFrame:
    """The first ``k_plus`` items for every signature in ``query_sigs`` (column ``sig``).

    Returns sig and ``list``, an array of place (from 1), key and item.
    """
    wanted = query_sigs.select("sig").distinct().join(index.sigs, "sig").checkpoint()
    queries = wanted.select(F.col("sig_id").alias("qid"), "counts", "nn", F.expr(NOTHING_RATED))
    pairs = score_blocks(queries, index.sigs.drop("sig"), best_signatures(index.k_plus))
    best = Window.partitionBy("qid").orderBy(F.col("key").desc(), F.col("sig_id"))
    top = pairs.withColumn("_rm_r", F.row_number().over(best)).where(F.col("_rm_r") <= index.k_plus)
    positive = top.join(index.heads, "sig_id").select("qid", "key", "item")
    zero = (
        queries.select("qid", F.explode(F.sequence(F.lit(1), F.lit(index.k_plus))).alias("place"))
        # The first items are k_plus rows.
        .join(F.broadcast(index.first), "place")
        .select("qid", F.lit(0.0).alias("key"), "item")
    )
    candidates = positive.unionByName(zero).groupBy("qid", "item").agg(F.max("key").alias("key"))
    order = Window.partitionBy("qid").orderBy(F.col("key").desc(), F.col("item.line_no"))
    ranked = candidates.withColumn("place", F.row_number().over(order)).where(F.col("place") <= index.k_plus)
    lists = ranked.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("place", "key", "item"))).alias("list"))
    return lists.join(wanted.select(F.col("sig_id").alias("qid"), "sig"), "qid").select("sig", "list")


def _kept(items: Column, query_line: Column, k: int, drop: str) -> Column:
    """The k entries of a list that remain when one is dropped."""
    if drop == "first":
        return F.slice(items, 2, k)
    if drop == "self":
        return F.slice(F.filter(items, lambda x: x["item"]["line_no"] != query_line), 1, k)
    raise ValueError("drop must be 'first' or 'self'")


def recommend_for_queries(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 19,
    drop: str = "first",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """The k recommendations of every query row.

    ``vectors``: the catalog with line_no, counts, nn, sig and ``attributes``.
    ``queries``: one row per query with ``query_line`` (the line of the
    query's item in the catalog) and ``sig`` (that item's signature), plus
    any key columns, which are carried through.

    ``drop="first"`` orders every item, the query's own included, and drops
    the best one, which need not be the query's item when another item has
    the same tokens.  ``drop="self"`` drops the query's own item instead.
    Returns the query columns plus rank (1..k), line_no, the attributes and score.
    """
    lists = signature_lists(build_index(vectors, k + 1, attributes), queries)
    keys = [c for c in queries.columns if c != "sig"]
    # One row for each query until its list is unfolded.
    kept = queries.join(lists, "sig").select(*keys, _kept(F.col("list"), F.col("query_line"), k, drop).alias("list"))
    unfolded = kept.select(*keys, F.posexplode("list").alias("before", "entry"))
    return unfolded.select(
        *keys, (F.col("before") + 1).alias("rank"), "entry.item.*", F.sqrt("entry.key").alias("score")
    )


def query_key(query: Row) -> Column:
    """The key of each catalog item against one item, given as a row of counts and nn."""
    dot = F.lit(0).cast("long")
    if query.counts:
        own = F.create_map(*[F.lit(value) for entry in query.counts for value in (entry.term, entry.n)])
        dot = F.aggregate("counts", dot, lambda sum_, c: sum_ + c["n"] * F.coalesce(own[c["term"]], F.lit(0)))
    squared = dot.cast("double") * dot.cast("double")
    return F.coalesce(F.try_divide(squared, F.col("nn").cast("double") * F.lit(float(query.nn))), F.lit(0.0))


def recommend_for_item(vectors: DataFrame, query: Row, k: int = 19, drop: str = "first") -> DataFrame:
    """The k items most like one catalog item, in a single pass over ``vectors``.

    ``query`` is the item's row.  Returns the catalog's columns with rank and score.
    """
    scored = vectors.withColumn("key", query_key(query))
    if drop == "self":
        scored = scored.where(F.col("line_no") != query.line_no)
    order = [F.col("key").desc(), F.col("line_no")]
    dropped = 1 if drop == "first" else 0
    # At most k + 1 rows are left to be numbered.
    best = scored.orderBy(*order).limit(k + dropped)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)) - dropped)
    return ranked.where(F.col("rank") > 0).withColumn("score", F.sqrt("key"))


def recommend_for_profiles(
    vectors: DataFrame, profiles: DataFrame, rated: DataFrame, k: int = 19, attributes: Sequence[str] = ()
) -> DataFrame:
    """Top k unrated catalog items per user by cosine with the user's profile.

    ``vectors``: the catalog (line_no, counts, nn, sig and ``attributes``).
    ``profiles``: user_id, term, n (the summed token counts of the user's items).
    ``rated``: user_id, line_no of the items each user has rated (excluded).
    Returns user_id, rank (1..k), line_no, the attributes, key and score.

    Signatures are kept per user while fewer than k unrated items lie at
    strictly better scores; where b lie there, a kept signature contributes its
    first ``k - b + r`` items (r = the user's rated items in it), so at least
    the k - b unrated ones that the list may still need.
    Users with fewer than k positive unrated items are filled with the first
    unrated items of the catalog at score 0: the first ``R + 2k`` lines (R =
    the user's rated items) always hold k of them, since every positive item
    there is rated or one of fewer than k positive unrated ones.
    """
    sigs = build_signatures(vectors)
    items = vectors.select("sig", "line_no", F.struct("line_no", *attributes).alias("item")).join(
        sigs.select("sig", "sig_id", "n_items"), "sig"
    )
    in_sig = with_row_index(items, ["line_no"], "_rm_r", group_by=["sig_id"]).select(
        "sig_id", (F.col("_rm_r") + 1).alias("rank_in_sig"), "line_no", "item"
    )
    order = with_row_index(items.select("line_no", "item"), ["line_no"], "_rm_g").select(
        (F.col("_rm_g") + 1).alias("grank"), "line_no", "item"
    )
    cells = profiles.groupBy("user_id").agg(
        F.collect_list(F.struct("term", "n")).alias("counts"), F.sum(F.col("n") * F.col("n")).alias("nn")
    )
    left_out = (
        rated.join(items.select("line_no", "sig_id"), "line_no")
        .groupBy("user_id", "sig_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id").agg(F.collect_list(F.struct("sig_id", "n")).alias("rated"), F.sum("n").alias("n_rated"))
    )
    users = left_out.join(cells, "user_id", "left").withColumnRenamed("user_id", "qid").checkpoint()
    with_tokens = users.where("nn > 0").select("qid", "counts", "nn", "rated")
    scored = score_blocks(with_tokens, sigs.drop("sig"), enough_items(k)).checkpoint()
    by_key = Window.partitionBy("qid").orderBy(F.col("key").desc())
    to_here = by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = Window.partitionBy("qid", "key")
    kept = scored.withColumn("better", F.sum("available").over(to_here) - F.sum("available").over(here)).where(
        (F.col("better") < k) & (F.col("available") > 0)
    )
    last = F.col("rated") + F.least(F.col("available"), k - F.col("better"))
    positive = (
        kept.select("qid", "sig_id", "key", F.explode(F.sequence(F.lit(1).cast("long"), last)).alias("rank_in_sig"))
        .join(in_sig, ["sig_id", "rank_in_sig"])
        .select("qid", "line_no", "key", "item")
    )
    found = scored.groupBy("qid").agg(F.sum("available").alias("n_found"))
    short = users.join(found, "qid", "left").where(F.coalesce("n_found", F.lit(0)) < k)
    zero = (
        short.select("qid", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rated") + 2 * k)).alias("grank"))
        .join(order, "grank")
        .select("qid", "line_no", F.lit(0.0).alias("key"), "item")
    )
    # Candidates and rated items meet in one shuffle by user, which the ranking uses too.
    seen = rated.select("user_id", "line_no", F.lit(None).cast("double").alias("key"), F.lit(None).alias("item"))
    candidates = (
        positive.unionByName(zero)
        .select(F.col("qid").alias("user_id"), "line_no", "key", "item")
        .unionByName(seen)
        .repartition("user_id")
        .groupBy("user_id", "line_no")
        .agg(F.max("key").alias("key"), F.max("item").alias("item"), F.bool_or(F.col("item").isNull()).alias("seen"))
        .where("not seen")
    )
    best = Window.partitionBy("user_id").orderBy(F.col("key").desc(), F.col("item.line_no"))
    return (
        candidates.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "item.*", "key", F.sqrt("key").alias("score"))
    )
