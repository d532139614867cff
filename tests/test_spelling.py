"""Title suggestions against comparing every requested title with every catalog title.  Titles are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelmatch.operators.spelling import EDITS, _pair_keys
from reelmatch.plans.catalog import suggest_titles


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelled(title: str, n: int, rng: random.Random) -> str:
    for _ in range(n):
        at = rng.randrange(len(title) + 1)
        title = title[:at] + rng.choice(["", "é", "🙂", " ", "x"]) + title[at + rng.randint(0, 1) :]
    return title


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(6)
    names = ["Moon", "The Moon", "The  Moon", "Éclair", "Sun", "Sub", "Su", "S", "", "東京物語", "A", "ab", "Straße"]
    titles = [f"{name} ({year})" for name in names[:6] for year in (1999, 1998, 2001)] + names
    titles += [" ".join(rng.choices(["red", "blue", "night", "day"], k=rng.randint(1, 5))) + f" ({i % 7 + 1990})" for i in range(60)]
    catalog = [(i, i + 100, title) for i, title in enumerate(dict.fromkeys(titles))]
    asked = [misspelled(rng.choice(titles), rng.randint(0, 4), rng) for _ in range(250)]
    asked += [f"  {titles[0]}\t", titles[1].upper(), titles[2], "abcdefgh", None, None, *asked[:20]]

    def normal(title: str) -> str:
        return re.sub("[ \t\r\n]+", " ", title.lower()).strip(" ")

    expected = []
    known = {title for *_, title in catalog}
    for title, n in Counter(asked).items():
        if title is None or title in known:
            continue
        near = sorted((edits(normal(title), normal(other)), line, movie, other) for line, movie, other in catalog)
        best = [row for row in near if row[0] <= 2][:5]
        expected += [(title, rank, line, movie, other, d, n) for rank, (d, line, movie, other) in enumerate(best, start=1)]
    found = suggest_titles(
        spark.createDataFrame([(title,) for title in asked], "title string"),
        spark.createDataFrame(catalog, "line_no long, movie_id long, title string"),
    )
    assert found.columns == ["requested_title", "rank", "line_no", "movie_id", "title", "distance", "n_requests"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_titles_that_share_one_piece_are_not_compared(spark):
    names = [("red lighthouse (1997)", "big submarines (1997)", 0), ("red lighthouse (1997)", "red lighthouze (1998)", 1)]
    rows = spark.createDataFrame(names, "asked string, known string, near int")
    shared = F.size(F.array_intersect(_pair_keys(F.col("asked"), EDITS), _pair_keys(F.col("known"), 0)))
    assert all((row.shared > 0) == bool(row.near) for row in rows.select("near", shared.alias("shared")).collect())
