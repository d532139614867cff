"""Importing CSV files: rows and their order must not depend on how the files are split."""

from __future__ import annotations

import random

import pytest

from reelmatch.plans.csv_exports import import_catalog

# Made-up exports: a byte-order mark, carriage returns, a repeated header, bad lines, long and odd titles.
FILES = {
    "b/late.csv": ["movieId,title,genres", '7,"Moon, The (1990)",Drama', "8,Sun (1991),-", "9,Sun (1991),War", "x,Bad id,Drama"],
    "a 100%+é.csv": ["﻿movieId,title,genres\r", "1,Moon (1950),Comedy\r", "2,NA,Drama\r", "", "3,Sun (1991),Drama|War\r"],
    "Z/deep/er/one.csv": ['5,"say ""hi"" (2000)",Drama', '6,"open,Drama', "movieId,title,genres", "4,Moon (1950),War"],
}
CATALOG = [
    ("Z/deep/er/one.csv", 5, 'say "hi" (2000)', "Drama"),
    ("Z/deep/er/one.csv", 4, "Moon (1950)", "War"),
    ("a 100%+é.csv", 3, "Sun (1991)", "Drama|War"),
    ("b/late.csv", 7, "Moon, The (1990)", "Drama"),
]


@pytest.mark.parametrize("split_bytes", ["17", "128m"])
def test_import_of_a_folder(spark, tmp_path, split_bytes):
    for name, lines in FILES.items():
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = import_catalog(spark, f"{tmp_path}/in put", f"{tmp_path}/out{split_bytes}").orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(row) for row in found] == [(i, *row) for i, row in enumerate(CATALOG)]
    rejects = spark.read.parquet(f"{tmp_path}/out{split_bytes}/quarantine").select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("Z/deep/er/one.csv", 1, "bad_quote"), ("b/late.csv", 4, "bad_id")]


def test_one_file_in_many_splits_keeps_its_order(spark, tmp_path):
    rng = random.Random(1)
    titles = [f"Title {i} {'x' * rng.randint(0, 300)}" for i in range(2_000)]
    path = tmp_path / "big.csv"
    path.write_text("".join(f"{i},{title},Drama\n" for i, title in enumerate(titles)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = import_catalog(spark, f"file://{path}").orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(row.file_name, row.title) for row in found] == [("big.csv", title) for title in titles]
