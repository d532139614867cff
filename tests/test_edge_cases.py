"""Hand-built catalogs with missing values, sentinels, repeated titles and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelmatch.functions.text import format_percent, word_tokens
from reelmatch.operators import clean, evaluate, features, profile
from reelmatch.plans.recommend import recommend_all_lists, recommend_in
from reelmatch.sources.csv_lines import csv_rejects, csv_rows

EDGE_ROWS = [
    (1, "Alpha (1990)", "Action|Comedy"),
    (2, "Beta, The (1991)", "Comedy|Action"),
    (3, "Gamma (1992)", "Action|Comedy"),
    (4, "Delta (1993)", "Sci-Fi"),
    (5, "Alpha (1990)", "Drama"),
    (6, "Epsilon (1994)", "-"),
    (7, "Zeta (1995)", None),
    (8, None, "Comedy"),
    (9, "Eta (1996)", "Action|Sci-Fi"),
    (10, "Theta (1997)", "(no genres listed)"),
    (11, "Iota (1998)", "X"),
    (12, "Kappa (1999)", "Comedy|Comedy|Drama"),
    (13, "Epsilon (1994)", "Drama"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, i, t, g) for i, t, g in EDGE_ROWS]
    return spark.createDataFrame(rows, "line_no long, movie_id long, title string, genres string")


@pytest.fixture(scope="module")
def edge_catalog(edge):
    return features.with_vectors(clean.clean_catalog(edge))


def _recs(catalog, title, k, drop="first"):
    rows = recommend_in(catalog, title, k, drop).orderBy("rank").collect()
    return [r["line_no"] for r in rows], [round(r["score"], 6) for r in rows]


def test_null_counts(edge):
    got = {r["column_name"]: r["nulls"] for r in profile.null_counts(edge, "t").collect()}
    assert got == {"line_no": 0, "movie_id": 0, "title": 1, "genres": 1}


def test_distinct_and_value_counts(edge):
    got = {r["column_name"]: r["distinct_values"] for r in profile.distinct_count(edge, ["genres"]).collect()}
    assert got == {"genres": 11}
    counts = {r["genres"]: r["n"] for r in profile.value_counts(edge, "genres").collect()}
    assert len(counts) == 10
    assert counts["Action|Comedy"] == 2 and counts["Drama"] == 2


def test_describe_item_ids(edge):
    row = profile.describe_numeric([("t", edge.select("movie_id"))]).collect()[0]
    assert (row["n"], row["mean"], row["min_value"], row["max_value"]) == (13, 7.0, 1.0, 13.0)
    assert round(row["std"], 6) == 3.89444
    assert (row["q1"], row["median"], row["q3"]) == (4.0, 7.0, 10.0)


def test_sentinel_keeps_missing(edge):
    assert clean.drop_sentinel(edge).count() == 12
    assert clean.drop_sentinel(edge).where("line_no = 7").count() == 1


def test_prepare_catalog_order_matters(edge):
    rows = clean.prepare_catalog(edge).orderBy("pos").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 9, 10, 11, 12, 13]
    assert [r["pos"] for r in rows] == list(range(9))


def test_cleaning_is_idempotent(edge):
    once = clean.clean_catalog(edge)
    twice = clean.clean_catalog(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_vocabulary_and_counts(edge):
    cat = clean.clean_catalog(edge)
    vocab = [r["term"] for r in features.vocabulary(cat).orderBy("term_id").collect()]
    assert vocab == ["action", "comedy", "drama", "fi", "genres", "listed", "no", "sci"]
    cells = features.term_counts(cat).collect()
    assert len(cells) == 17
    assert {(r["line_no"], r["term"]): r["n"] for r in cells}[(12, "comedy")] == 2
    assert not [r for r in cells if r["line_no"] == 11]
    shape = features.term_matrix_shape(cat).collect()[0]
    assert (shape["n_items"], shape["n_terms"], shape["nonzero"], shape["empty_items"]) == (9, 8, 17, 1)


@pytest.mark.parametrize(
    "title, drop, lines, scores",
    [
        ("Alpha (1990)", "first", [2, 3, 12, 9], [1.0, 1.0, 0.632456, 0.408248]),
        ("Gamma (1992)", "first", [2, 3, 12, 9], [1.0, 1.0, 0.632456, 0.408248]),
        ("Gamma (1992)", "self", [1, 2, 12, 9], [1.0, 1.0, 0.632456, 0.408248]),
        ("Delta (1993)", "first", [9, 1, 2, 3], [0.816497, 0.0, 0.0, 0.0]),
        ("Iota (1998)", "first", [2, 3, 4, 9], [0.0, 0.0, 0.0, 0.0]),
    ],
)
def test_recommend_edge_cases(edge_catalog, title, drop, lines, scores):
    assert _recs(edge_catalog, title, 4, drop) == (lines, scores)


def test_short_catalog_and_unknown_title(edge_catalog):
    assert len(_recs(edge_catalog, "Alpha (1990)", 19)[0]) == 8
    assert _recs(edge_catalog, "Nope (2000)", 19) == ([], [])


def test_precision_of_zero_fill(edge_catalog):
    recs = recommend_in(edge_catalog, "Delta (1993)", 4).withColumn("q", F.lit(1))
    row = evaluate.precision_at_k(recs, ["q"]).collect()[0]
    assert (row["returned"], row["relevant"], row["precision"], row["precision_pct"]) == (4, 1, 0.25, "25%")


def test_recommend_all_agrees_with_recommend(edge_catalog):
    lists = recommend_all_lists(edge_catalog, 4).collect()
    for title in ["Alpha (1990)", "Gamma (1992)", "Delta (1993)", "Iota (1998)", "Kappa (1999)"]:
        mine = sorted((r["rank"], r["line_no"]) for r in lists if r["query_title"] == title)
        single = recommend_in(edge_catalog, title, 4).collect()
        assert mine == sorted((r["rank"], r["line_no"]) for r in single)


GOLDEN_TAGS = (
    ["Drama"] * 2 + ["Comedy|Thriller"] * 7 + ["Adventure|Comedy"] * 6
    + ["Adventure|Comedy|Thriller"] * 2 + ["Action|Adventure|Comedy|Thriller"] * 3
    + ["Adventure|Comedy|Crime|Thriller"] + ["Adventure|Thriller"] * 2 + ["Comedy"] * 2
    + ["Adventure|Comedy|Thriller"]
)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(pos, pos, f"Item {pos}", tags) for pos, tags in enumerate(GOLDEN_TAGS)]
    frame = spark.createDataFrame(rows, "line_no long, movie_id long, title string, genres string")
    return features.with_vectors(clean.clean_catalog(frame))


def test_golden_shape(golden):
    lines, _ = _recs(golden, "Item 25", 19, "first")
    assert lines == [16, 25, 17, 18, 19, 20] + list(range(2, 15))
    lines, _ = _recs(golden, "Item 25", 19, "self")
    assert lines == [15, 16, 17, 18, 19, 20] + list(range(2, 15))
    recs = recommend_in(golden, "Item 25", 19).withColumn("q", F.lit(1))
    hist = sorted((r["n"] for r in evaluate.tag_histogram(recs, ["q"]).collect()), reverse=True)
    assert hist == [7, 6, 3, 2, 1]
    prec = evaluate.precision_at_k(recs, ["q"]).collect()[0]
    assert (prec["relevant"], prec["returned"], prec["precision_pct"]) == (19, 19, "100%")


# Made-up export lines for the CSV dialect checks.
CSV_LINES = [
    "﻿movieId,title,genres",
    '1,"Quiet Harbor, The (1995)",Drama',
    '2,"The ""Big"" One, Too (2002)",Comedy\r',
    "3,NA,",
    "4,None,null",
    '5,"",-',
    "",
    "movieId,title,genres",
    '6,"Unterminated (2001),Drama',
    "7,Too,Many,Fields",
    "x8,Bad Id (2003),Drama",
    '9,Quote"Inside (2004),Drama',
]


def test_csv_dialect(spark):
    lines = spark.createDataFrame(
        [("f.csv", i, text) for i, text in enumerate(CSV_LINES)],
        "file_name string, line_no long, line string",
    )
    rows = {r["movie_id"]: (r["title"], r["genres"]) for r in csv_rows(lines).collect()}
    assert rows == {
        1: ("Quiet Harbor, The (1995)", "Drama"),
        2: ('The "Big" One, Too (2002)', "Comedy"),
        3: (None, None),
        4: (None, None),
        5: (None, "-"),
    }
    bad = {r["line_no"]: r["reason"] for r in csv_rejects(lines).collect()}
    assert bad == {8: "bad_quote", 9: "field_count", 10: "bad_id", 11: "bad_quote"}


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Sci-Fi|Film-Noir", ["sci", "fi", "film", "noir"]),
        ("Children's", ["children"]),
        ("Comédie|Ação", ["comédie", "ação"]),
        ("a_b|3D|X", ["a_b", "3d"]),
        ("-", []),
        (None, []),
    ],
)
def test_tokenize(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(word_tokens("g").alias("t")).collect()[0]["t"] == tokens


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v long")
    row = profile.describe_numeric([("t", df)]).collect()[0]
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)


def test_format_percent_rounds_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (18 / 19,), (1.0,), (None,)], "x double")
    got = [r["p"] for r in df.select(format_percent("x").alias("p")).collect()]
    assert got == ["12%", "38%", "95%", "100%", None]


def test_results_do_not_depend_on_partitioning(spark, edge, golden):
    base = sorted(clean.prepare_catalog(edge).collect())
    lists = sorted(recommend_all_lists(golden, 5).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            split = edge.repartition(int(parts))
            assert sorted(clean.prepare_catalog(split).collect()) == base
            assert sorted(recommend_all_lists(golden.repartition(int(parts)), 5).collect()) == lists
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
