"""Ranked search against scoring every document for every query.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(60)] + ["The", "Äpfel", "it's", "x_y", "東京", "a b", "e-mail", "9", "…"]


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    sizes = [count.total() for _, count in counts]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    df = Counter(term for _, count in counts for term in count)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in queries.items():
        scored = []
        for (i, count), size in zip(counts, sizes, strict=True):
            m = 100 - 90 + 90 * size * n // max(total, 1)
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms if count[t]}
            score = sum(w * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m)) for t, w in weights.items())
            if score > 0:
                scored.append((-score, i is None, i or 0))
        ranked = enumerate(sorted(scored)[:10], start=1)
        rows += [(item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in ranked]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(11)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    texts = [" ".join(rng.choices(WORDS, weights, k=int(rng.paretovariate(0.7)) % 400 + 1)) for _ in range(400)]
    texts += [*texts[:30], None, "", " _-\n", "w1 " * 30_000, "word"]
    docs = [(None if i == 5 else i // 2 if i < 20 else i, text) for i, text in enumerate(texts)]
    items = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(25)]
    return docs, [*items, (3, "w5 w6"), (3, "w5 w6"), (90, None), (91, ""), (92, "unknown"), (None, "w2"), (93, "w0")]


def frames(spark, tables):
    docs = spark.createDataFrame([(*row, "x", "y") for row in tables[0]], "doc_id long, text string, term string, ids string")
    return docs.repartition(5), spark.createDataFrame([(*row, 1) for row in tables[1]], "item_id long, text string, rank int")


@pytest.mark.parametrize(("segment_bytes", "terms"), [(16 << 20, 500_000), (3_000, 40)])
def test_search_equals_brute_force(spark, tables, monkeypatch, segment_bytes, terms):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", terms)
    found = search.rank_documents(*frames(spark, tables)).collect()
    assert sorted(map(tuple, found), key=str) == expected(*tables)


def test_empty_tables(spark, tables):
    docs, items = frames(spark, tables)
    none = F.lit(False)
    assert search.rank_documents(docs.where(none), items).count() == 0
    assert search.rank_documents(docs, items.where(none)).count() == 0
