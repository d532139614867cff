"""Pairs of similar items are unfolded where they are scored, whatever their number."""

from __future__ import annotations

from reelmatch.operators.features import with_vectors
from reelmatch.plans.recommend import cosine_pairs_in

GENRES = ["Drama", "Drama|War", "War|Drama", "Comedy", "", "Comedy|Comedy|War"]


def test_pairs_are_not_shuffled(spark):
    rows = [(i, f"Title {i}", GENRES[i % 6]) for i in range(60)]
    catalog = with_vectors(spark.createDataFrame(rows, "line_no long, title string, genres string"))
    pairs = cosine_pairs_in(catalog)
    found = {(r.line_a, r.line_b): r for r in pairs.collect()}
    # By signature: Drama 10, Drama and War 20, Comedy 10, Comedy twice and War 10 items.
    assert len(found) == pairs.count() == 10 * (10 + 20) + 20 * (10 + 20 + 10) + 10 * (10 + 10) + 10 * (20 + 10 + 10)
    one = found[0, 7]
    assert (one.title_a, one.title_b, one.genres_b, round(one.score, 6)) == ("Title 0", "Title 7", "Drama|War", 0.707107)
    above = pairs._jdf.queryExecution().sparkPlan().toString().split("MapInArrow")[0]
    assert "Generate" in above and "Join" not in above and "Exchange" not in above
