"""Corpus operators against brute-force versions on small tables with odd rows.

All texts are made up for the tests, personal data and corrupted records included.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmatch.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language,
    passages,
    personal_data,
    preferences,
    resampling,
    simhash,
    token_records,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, mark string"
WORDS = "the of and river stone Ärger niño garçon light over under Moon moon sun tree house road".split()


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(60)]
    near = [" ".join([*text.split()[:-1], "changed"]) for text in prose[:10]]
    joined = [f"{a}\n{b}" for a, b in zip(prose[:8], prose[20:28], strict=True)]
    odd = [
        None, "", " ", "\n", "\t two  spaces \n\n and more ", "a", "\x01 mark\x1c!", "ÄÖ ABC", "äÖ abc",
        "word " * 20_000, "x" * 50_000, "don't we'll  123 4,5 🙂🙂", "　wide  space ",
    ]
    return [*prose, *prose[:15], *(text.upper() for text in prose[:5]), *near, *joined, *odd]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "s", 1, "other", "column") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def odd_ids(spark):
    """A null id, an id given to two texts, and a whole row twice."""
    long = " ".join(WORDS)
    rows = [(None, long), (None, long), (1, long), (1, "other text"), (2, "other text"), (2, "other text")]
    return spark.createDataFrame([(i, t, None, None, None, "a", "b") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_exact_copies_equal_brute_force(docs, texts):
    folded = {i: re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for i, text in texts}
    groups = defaultdict(list)
    for i, text in folded.items():
        groups[text].append(i)
    found = by_id(exact_dedup.label_exact_copies(docs))
    for i, text in folded.items():
        group = groups[text]
        expected = (max(group), len(group), i == max(group), sha(text))
        assert found[i][1:] == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_copies_of_odd_ids_keep_one_row_each(odd_ids, empty):
    labels = exact_dedup.label_exact_copies(odd_ids).where("kept").collect()
    assert sorted((row.keep_id, row.group_size) for row in labels) == [(1, 3), (2, 3)]
    assert exact_dedup.drop_exact_copies(odd_ids).count() == 2
    assert exact_dedup.label_exact_copies(empty).count() == 0


def slow_fingerprint(text: str | None) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(marks: list[int]) -> list[int]:
    root = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and root[i] != root[j]:
                high, low = max(root[i], root[j]), min(root[i], root[j])
                root = [low if r == high else r for r in root]
    return root


def test_near_copies_equal_brute_force(docs, texts):
    marks = [slow_fingerprint(text) for _, text in texts]
    found = by_id(simhash.label_near_copies(docs))
    roots = brute_components(marks)
    assert [found[i].fingerprint for i, _ in texts] == [f"{mark:016x}" for mark in marks]
    assert [found[i].component_id for i, _ in texts] == roots
    assert sorted(by_id(simhash.drop_near_copies(docs))) == sorted(set(roots))


def test_near_copies_of_odd_ids(odd_ids, empty):
    # Document 1 is the smallest of its groups; 2 repeats its other text; null ids stay.
    kept = simhash.drop_near_copies(odd_ids)
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "1", "None", "None"]
    assert simhash.label_near_copies(empty).count() == 0


def test_links_connect_chains_and_large_buckets(spark, monkeypatch):
    rng = random.Random(3)
    chain = [0]
    for _ in range(60):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    marks = sorted({*chain, *(rng.getrandbits(64) for _ in range(100))})
    roots = brute_components(marks)

    def partition(left, right) -> list[int]:
        root = list(range(len(marks)))
        for a, b in zip(left, right, strict=True):
            i, j = root[marks.index(int(a))], root[marks.index(int(b))]
            root = [min(i, j) if r in (i, j) else r for r in root]
        return root

    members = np.array(marks, np.uint64)
    assert partition(*simhash.bucket_links(members)) == roots
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 1)
    assert partition(*simhash.bucket_links(members)) == roots
    signed = spark.createDataFrame([(simhash._signed(mark),) for mark in marks], "mark long")
    links = simhash.fingerprint_links(signed).collect()
    unsigned = [(row.a % (1 << 64), row.b % (1 << 64)) for row in links]
    assert partition(*zip(*unsigned, strict=True)) == roots


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_bpe_equals_the_tokenizer_library(docs, texts, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_id(bpe.encode_documents(docs, ranks))
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        assert found[i].ids == ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == sha(" ".join(map(str, ids)))
        assert found[i].decoded_sha256 == sha(text or "")


def test_merges_that_open_lower_ranks_are_applied_word_by_word():
    # "bc" has the higher rank, yet only merging it makes "abc" (lower rank) possible.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"bc": 257, b"cd": 258}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    replay = bpe.MergeReplay(ranks, r"\S+")
    for text in ("abc", "abcd", "bcabcabc", "xbcd abcabcd"):
        assert replay.encode_texts([text]) == [library.encode_ordinary(text)]


def test_token_records_round_trip(spark, docs, texts, tmp_path, monkeypatch):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    files = token_records.write_token_records(docs, definition, f"{tmp_path}/records")
    found = by_id(token_records.read_token_records(spark, files))
    start = 0
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert found[i][1:] == (start, len(ids), crc)
        start += len(ids)


def test_damaged_records_are_reported(tmp_path):
    good = token_records.frame(b"payload")
    for place in (0, 9, 14, len(good) - 1):
        damaged = bytearray(good)
        damaged[place] ^= 1
        (tmp_path / "file").write_bytes(damaged)
        with open(tmp_path / "file", "rb") as file, pytest.raises(ValueError, match="damaged"):
            token_records.read_record(file, 0)


def test_repeated_passages_equal_brute_force(docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    found = by_id(passages.remove_repeated_passages(docs))
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(13)}
        kept = " ".join(word for at, word in enumerate(own) if at not in gone)
        assert found[i][1:] == (len(own), len(gone), kept)


def test_matching_statistics_equal_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        added = [rng.choices("abc", k=rng.randint(1, 30)) for _ in range(4)]
        automaton = passages.SuffixAutomaton()
        for words in added:
            automaton.add(words)
        query = rng.choices("abcd", k=40)
        runs = {tuple(words[i:j]) for words in added for i in range(len(words)) for j in range(i, len(words) + 1)}
        longest = [max(k for k in range(end + 1) if tuple(query[end - k : end]) in runs) for end in range(1, 41)]
        assert automaton.matches(query) == longest


def test_passages_shared_in_part_and_repeated_within_a_document(spark):
    """Made-up texts: long runs of one word, and one passage in most documents."""
    line = " ".join(WORDS)
    texts = [f"{i} {line} {i} {line} {i}" for i in range(60)]
    texts += ["go " * 3_000 + "stop " + "go " * 3_000, "go " * 14, " ".join(WORDS[1:14]), " ".join(WORDS[1:13])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    removed = {i: row.n_removed for i, row in by_id(passages.remove_repeated_passages(rows, shards=3)).items()}
    assert removed == {0: 0} | dict.fromkeys(range(1, 60), 2 * len(WORDS)) | {60: 0, 61: 14, 62: 13, 63: 0}


def match_in_rounds(rows: list[dict]) -> tuple[set, list[dict]]:
    """The words removed, as (doc_id, place), and the rows that went to the second round."""

    def ordered(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(sorted(rows, key=lambda row: (row["place"], row["doc_id"] or -1)))

    middle = [row for batch in passages._match(iter([ordered(rows)]), split=True) for row in batch.to_pylist()]
    last = [row for batch in passages._match(iter([ordered(middle)])) for row in batch.to_pylist()]
    removed = {(row["doc_id"], start + i) for row in last for start in row["starts"] for i in range(row["size"])}
    return removed, [row for row in middle if row["passage"]]


def test_crowded_anchors_are_split_without_losing_a_window(monkeypatch):
    # Made-up passages: a phrase of 12 or 13 words between words that vary.
    rng = random.Random(6)
    phrase = [f"w{i}" for i in range(13)]
    rows = []
    for i in range(400):
        words = [*rng.choices("abcd", k=3), *phrase[: 12 + i % 2], *rng.choices("abcd", k=3)]
        rows.append({"place": 7, "doc_id": i, "starts": [i], "size": len(words), "passage": " ".join(words), "apart": False})
    whole, sent = match_in_rounds(rows)
    assert whole and not sent
    monkeypatch.setattr(passages, "STATES", 100)
    split, sent = match_in_rounds(rows)
    assert split == whole and sent
    marked = [{"place": 7, "doc_id": None, "starts": None, "size": None, "passage": None, "apart": None}, *rows]
    assert match_in_rounds(marked)[0] == whole


def test_a_phrase_in_most_documents_equals_brute_force(spark):
    """Made-up texts: one phrase of 12 words between few different words."""
    rng = random.Random(8)
    phrase = " ".join(f"w{i}" for i in range(12))
    texts = [f"{' '.join(rng.choices('abcdef', k=3))} {phrase} {' '.join(rng.choices('abcdef', k=3))}" for _ in range(900)]
    first: dict[tuple, int] = {}
    wanted = {}
    for i, text in enumerate(texts):
        windows = [tuple(text.split()[at : at + 13]) for at in range(len(text.split()) - 12)]
        for window in windows:
            first.setdefault(window, i)
        wanted[i] = len({at + k for at, window in enumerate(windows) if first[window] < i for k in range(13)})
    # Small partitions are not crowded themselves and must still meet the windows of the large one.
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    large, small = rows.where("doc_id % 9 > 0").coalesce(1), rows.where("doc_id % 9 = 0").repartition(10)
    found = by_id(passages.remove_repeated_passages(large.union(small)))
    assert {i: row.n_removed for i, row in found.items()} == wanted


def test_small_automata_find_the_same_spans(monkeypatch):
    # Passages with different places may share no 13 words, so their letters differ.
    rng = random.Random(4)
    rows = [
        {"place": place, "doc_id": i, "starts": [i], "size": 30, "passage": f"{place} " * 14 + " ".join(rng.choices([f"a{place}", f"b{place}"], k=16))}
        for place in range(20)
        for i in range(5)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    whole = [found.to_pylist() for found in passages._match(iter([batch]))]
    monkeypatch.setattr(passages, "STATES", 5)
    assert whole == [found.to_pylist() for found in passages._match(iter([batch]))]
    assert len(whole[0]) == 80


def test_repeated_passages_of_odd_ids(odd_ids, empty):
    rows = passages.remove_repeated_passages(odd_ids)
    assert rows.count() == 6
    assert rows.where("n_removed > 0").count() == 0
    assert passages.remove_repeated_passages(empty).count() == 0


def test_personal_data_spans():
    text = (
        "mail ana.b@mail.example.org or x@y, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 "
        "not 4111 1111 1111 1112, call +49 (30) 1234-5678, IBAN DE89 3704 0044 0532 0130 00"
    )
    found = [(kind, text[start:end]) for start, end, kind, _ in personal_data.personal_spans(text)]
    assert ("email", "ana.b@mail.example.org") in found
    assert ("ip", "10.0.0.255") in found
    assert ("phone", "+49 (30) 1234-5678") in found
    assert ("iban", "DE89 3704 0044 0532 0130 00") in found
    assert sum(kind == "card" for kind, _ in found) == 1
    assert sum(kind == "ip" for kind, _ in found) == 1
    assert not [k for *_, k, _ in personal_data.personal_spans("code 123-45-6789") if k == "national_id"]
    assert [k for *_, k, _ in personal_data.personal_spans("SSN 123-45-6789") if k == "national_id"]


def test_accounts_end_where_their_country_says():
    """Made-up account numbers, with words and other numbers right after them."""
    spaced, joined, german = "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "DE89 3704 0044 0532 0130 00"
    for text, expected in (
        (f"{spaced} BIC", [spaced]),
        (f"{joined} FOR", [joined]),
        (f"{spaced} CODE 1234", [spaced]),
        (f"{spaced} {german} 12", [spaced, german]),
        (f"ES00 2100 0418 {german}", [german]),
        (f"{joined}0", []),
    ):
        found = personal_data.personal_spans(text)
        assert [text[start:end] for start, end, kind, _ in found if kind == "iban"] == expected


def test_emails_equal_the_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(9)
    for _ in range(3_000):
        text = "".join(rng.choices("ab.@_- ", k=rng.randint(0, 24)))
        assert list(personal_data.emails(text)) == [m.span() for m in pattern.finditer(text)], text


def test_personal_data_table(docs, empty):
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def edited(item: bytes, edits: int, rng: random.Random) -> bytes:
    result = bytearray(item)
    for _ in range(edits):
        at = rng.randrange(len(result))
        kind = rng.randrange(3)
        if kind == 0:
            result[at] = rng.randrange(97, 123)
        elif kind == 1:
            del result[at]
        else:
            result.insert(at, rng.randrange(97, 123))
    return bytes(result)


def slow_edits_within(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, byte in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (byte != other)))
        row = new
    return min(row)


def test_edit_distance_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(400):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(2))
        assert decontamination.edits_within(item, text) == slow_edits_within(item, text)


def test_edited_items_are_found_at_the_target_recall():
    rng = random.Random(4)
    syllables = ["ra", "to", "mi", "len", "das", "ver", "un", "ki", "so"]
    made = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(35)) for _ in range(60)]
    items = [(number, text.encode()) for number, text in enumerate(made)]
    finder = decontamination.ItemFinder(items)
    texts = [b"before it " + edited(item, finder.allowed(item), rng) + b" after it" for _, item in items * 4]
    found = {(row, item) for row, item, _ in finder.find(texts)}
    hits = sum((row, row % len(items)) in found for row in range(len(texts)))
    assert hits >= 0.95 * len(texts)
    assert all(item == row % len(items) for row, item in found)


@pytest.mark.parametrize("size", [1_500, 3_000, 6_000])
def test_long_edited_items_are_found_at_the_target_recall(size):
    rng = random.Random(size)
    letters = "abcdefghijklmnopqrstuvwxyz     "
    items = [(number, "".join(rng.choices(letters, k=size)).encode()) for number in range(12)]
    finder = decontamination.ItemFinder(items)
    texts = [b"before it " + edited(item, finder.allowed(item), rng) + b" after it" for _, item in items]
    found = [(row, item) for row, item, _ in finder.find(texts)]
    assert len(found) >= decontamination.RECALL * len(texts)
    assert all(item == row for row, item in found)


def test_contaminated_documents_go(spark, docs, empty):
    item = "Which river flows under the oldest stone bridge of the town, and who built it?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    rows = [(900, f"x {item} y"), (901, "clean"), (902, None), (None, item)]
    more = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    found = decontamination.find_benchmark_items(docs.unionByName(more), benchmark).collect()
    assert [(row.item_id, row.edits) for row in found if row.doc_id == 900] == [(1, 0)]
    assert {row.doc_id for row in found} == {900, None}
    kept = decontamination.drop_contaminated(more, benchmark)
    assert {row.doc_id for row in kept.collect()} == {901, 902, None}
    assert decontamination.find_benchmark_items(docs, benchmark.where("false")).count() == 0
    assert decontamination.find_benchmark_items(empty, benchmark).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    trained = language.fit_text_model(language._document_rows(docs.where("doc_id % 2 = 0")))
    # Without its declared language, a document is judged by its text and feed alone.
    rows = language._document_rows(docs.where("doc_id % 2 = 1")).withColumn("declared", F.lit(None).cast("string"))
    found = language.identify_languages(rows, trained).join(docs, F.col("row_id") == F.col("doc_id"))
    share = found.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert share > 0.98


def test_declared_language_and_host_decide_short_texts(spark):
    trained = language.TextModel(("de", "en", "es", "fr"), np.zeros((5, language.TRIGRAM_BUCKETS), np.float32))
    schema = "row_id long, text string, declared string, suffix string, host string"
    rows = [(1, "ok", "fr-FR", "org", "a.org"), (2, "...", "fr", None, None), (3, None, None, None, None)]
    found = {r.row_id: r for r in language.identify_languages(spark.createDataFrame(rows, schema), trained).collect()}
    assert (found[1].language, found[1].kept) == ("fr", True)
    assert [(found[i].language, found[i].kept) for i in (2, 3)] == [(None, False)] * 2


def test_texts_in_other_languages_are_rejected(spark, data_root):
    """Made-up sentences and random letters; every labelled document with letters stays."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rng = random.Random(1)
    foreign = [
        "La biblioteca comunale resta aperta fino a tardi e gli studenti leggono vicino alla finestra.",
        "Городская библиотека открыта допоздна, и студенты читают у окна.",
        "城市图书馆开放到很晚，学生们在窗边读书。",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)),
    ]
    more = spark.createDataFrame([(-1 - i, text, None, "src0") for i, text in enumerate(foreign)], "doc_id long, text string, lang string, source string")
    found = by_id(language.label_languages(docs.select(more.columns).unionByName(more)))
    assert [(found[-1 - i].language, found[-1 - i].kept) for i in range(len(foreign))] == [(None, False)] * len(foreign)
    assert all(found[row.doc_id].kept for row in docs.collect() if any(map(str.isalpha, row.text or "")))


def test_languages_are_those_of_the_labelled_rows(spark):
    """Made-up rows: one language has few of them."""
    texts = {"it-IT": "gli studenti leggono vicino alla finestra", "en": "the students read by the window"}
    rows = [(i, texts[code], code, "s") for i, code in enumerate(["en"] * 30 + ["it-IT"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = by_id(language.label_languages(docs))
    assert [found[i].language for i in range(33)] == ["en"] * 30 + ["it"] * 3


def test_unidentified_documents_go(docs, odd_ids, empty):
    kept = by_id(language.drop_unidentified(docs))
    assert not [i for i, row in kept.items() if not any(map(str.isalpha, row.text or ""))]
    assert set(range(60)) <= set(kept)
    assert language.drop_unidentified(odd_ids).count() == 6
    assert language.label_languages(empty).count() == 0


def test_preference_records(spark):
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    good = [*shared, (1, 2, "user", "Sum?"), (1, 3, "assistant", "Four"), (2, 0, "user", None), (3, 0, None, "a")]
    bad = [*shared, shared[0], (1, 2, "user", "Sum?"), (1, 3, "assistant", "5"), (2, 0, "user", None), (None, 0, "user", "b")]
    sides = [spark.createDataFrame(rows, schema) for rows in (good, bad)]
    found = {row.conv_id: row for row in preferences.format_preferences(*sides).collect()}
    assert set(found) == {1, 2, 3}
    pair = found[1]
    assert pair.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n"
    assert pair.chosen == "<|assistant|>\nFour<|end|>\n"
    assert [pair.chosen[start:end] for start, end in pair.chosen_loss] == ["Four<|end|>\n"]
    assert [pair.rejected[start:end] for start, end in pair.rejected_loss] == ["5<|end|>\n"]
    assert (found[2].prompt, found[2].chosen, found[2].usable) == ("<|user|>\n<|end|>\n", "", False)
    assert (found[3].prompt, found[3].usable) == ("<|unknown|>\na<|end|>\n", False)


def test_resampling_prefers_the_target(spark, data_root, empty):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # Half of the labelled documents stay out of the target, to be judged.
    found = resampling.resample(docs, labels.where("quality = 1 and doc_id % 2 = 0"))
    assert found.where("kept").count() == 800
    held_out = found.join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {row.quality: row.share for row in held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.85 > 0.4 > kept[0]
    assert resampling.resample(empty, labels).count() == 0
