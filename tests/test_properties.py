"""Random small catalogs: the distributed ranking equals a plain brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelmatch.operators import clean, features
from reelmatch.plans.recommend import recommend_all_lists

TAGS = ["Drama", "Comedy", "Sci-Fi", "drama", "X", "3D", "Film-Noir", "Comédie"]

genre_strings = st.one_of(
    st.none(),
    st.just("-"),
    st.lists(st.sampled_from(TAGS), min_size=1, max_size=4).map("|".join),
)
rows = st.lists(
    st.tuples(st.sampled_from(["A (1)", "B (2)", "C (3)", "D (4)", "E (5)", None]), genre_strings),
    min_size=1,
    max_size=14,
)


def _counts(genres):
    return Counter(re.findall(r"[^\W]{2,}", genres.lower()))


def brute_force(catalog, k):
    """catalog: [(line_no, title, genres)] cleaned; lists as {query_line: [(rank, line_no)]}."""
    out = {}
    vecs = {line: _counts(g) for line, _, g in catalog}
    for q, _, _ in catalog:
        scored = []
        for c, _, _ in catalog:
            a, b = vecs[q], vecs[c]
            dot = sum(a[t] * b[t] for t in a)
            key = 0.0
            if dot > 0:
                na = sum(v * v for v in a.values())
                nb = sum(v * v for v in b.values())
                key = (float(dot) * float(dot)) / (float(na) * float(nb))
            scored.append((-key, c))
        ranked = [c for _, c in sorted(scored)][1:k + 1]
        out[q] = [(i + 1, c) for i, c in enumerate(ranked)]
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_recommend_all_equals_brute_force(spark, data):
    frame = spark.createDataFrame(
        [(i + 1, i + 1, t, g) for i, (t, g) in enumerate(data)],
        "line_no long, movie_id long, title string, genres string",
    )
    cleaned = clean.clean_catalog(frame)
    expected = brute_force(sorted((r["line_no"], r["title"], r["genres"]) for r in cleaned.collect()), 3)
    got = {}
    for r in recommend_all_lists(features.with_vectors(cleaned), 3).collect():
        got.setdefault(r["query_line"], []).append((r["rank"], r["line_no"]))
        assert 0.0 <= r["score"] <= 1.0 + 1e-12 and not math.isnan(r["score"])
    assert {q: sorted(v) for q, v in got.items()} == {q: v for q, v in expected.items() if v}
