"""Token alignment against a version that looks at every pair of ends in whole texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmatch.llm import alignment

WORDS = "the of and river Ärger niño garçon 東京都 light, over.\nunder it's 12,345 🙂🙂 x=y; \t tab".split(" ")
ODD = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "\n b", "a\n  b\t c", "a▁b c", "<s> </s> <|endoftext|>", "<0x41>",
    "\x00 nul", "\x1c x \x85 y   z", "　wide  space ", "é ﬁ", "word " * 3_000, "x" * 20_000,
]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


def expected(texts: list[str | None], definition: str, model: bytes) -> list[tuple]:
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_vocabulary(a), alignment.piece_vocabulary(b)
    rows, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelled = {b"".join(bytes_a[i] for i in ids_a), b"".join(bytes_b[i] for i in ids_b)}
        if not text or spelled != {(" " + text).encode()}:
            rows.append(None)
            continue
        ends_a, ends_b = (
            np.cumsum([len(v[i]) for i in ids]).tolist() for v, ids in ((bytes_a, ids_a), (bytes_b, ids_b))
        )
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in cuts]
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for i, end in zip(ids, ends, strict=True):
                groups[next(g for g, cut in enumerate(cuts) if end <= cut)][side].append(i)
        links = [(i, j) for i, e in zip(ids_a, ends_a, strict=True) for j, f in zip(ids_b, ends_b, strict=True) if e == f]
        counts.update(links)
        rows.append((len(ids_a), len(ids_b), groups, links))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    result = []
    for row in rows:
        if row is None:
            result.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(counts[link] == highest[link[1]] for link in links)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result.append((n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    return result


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_alignment_equals_brute_force(spark, sides):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [*texts[:5], *ODD[:-2]]
    # Ids repeat and one is missing; columns named like the results are not touched.
    ids = [None, 7, 7, *range(3, len(texts))]
    rows = [(i, text, "x", str(n)) for n, (i, text) in enumerate(zip(ids, texts, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a string").repartition(3)
    found = alignment.align_tokens(docs, *sides).select("doc_id", *COLUMNS).collect()
    wanted = [(i, *row) for i, row in zip(ids, expected(texts, *sides), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_long_and_no_texts(spark, sides):
    docs = spark.createDataFrame(list(enumerate(ODD[-2:])), "doc_id long, text string")
    found = alignment.align_tokens(docs, *sides).orderBy("doc_id").collect()
    assert [row.n_groups == row.n_links > 0 for row in found] == [True, True]
    assert found[0].n_best == found[0].n_links
    assert alignment.align_tokens(docs.where(F.lit(False)), *sides).count() == 0
