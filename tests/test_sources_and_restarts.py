"""Tables of several files, unfinished writes, long CSV fields and stored schemas."""

from __future__ import annotations

import os

import pytest

from reelmatch.plans import profiles
from reelmatch.plans.catalog import prepare_catalog
from reelmatch.plans.ratings import ratings_ingest
from reelmatch.plans.recommend import app_recommend_requests
from reelmatch.sources.csv_lines import csv_rejects, csv_rows
from reelmatch.streaming import jobs


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The small tables again, each as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("movies", "ratings", "title_requests"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, columns=None) -> list:
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


def test_streams_read_tables_of_several_files(spark, split_tables, sf001):
    ratings = jobs.ratings_stream_ingest(spark, split_tables)
    assert rows(ratings) == rows(ratings_ingest(spark, sf001), ratings.columns)
    catalog = jobs.catalog_stream_prepare(spark, split_tables)
    assert rows(catalog, ["title", "genres"]) == rows(prepare_catalog(spark, sf001), ["title", "genres"])
    served = jobs.request_stream_recommend(spark, split_tables)
    wanted = ["request_id", "rank", "title"]
    assert rows(served, wanted) == rows(app_recommend_requests(spark, sf001), wanted)


def test_unfinished_writes_are_not_taken_as_results(spark, split_tables, sf001, tmp_path):
    for unfinished in ("a/catalog/v=0/killed/_temporary/0", "b/lists/killed/_temporary/0"):
        os.makedirs(f"{tmp_path}/{unfinished}")
    catalog = jobs.catalog_stream_prepare(spark, split_tables, out_root=f"{tmp_path}/a")
    assert catalog.count() == prepare_catalog(spark, sf001).count()
    requests = jobs.request_stream_recommend(spark, split_tables, out_root=f"{tmp_path}/b")
    assert requests.count() > 0


def test_long_csv_fields_do_not_overflow(spark):
    long = "a" * 200_000
    lines = [f'1,"{long}",Drama', f'2,"{long},Drama', "," * 200_000, '3,"say ""hi""",Comedy']
    table = spark.createDataFrame(
        [(i, "f.csv", i + 1, line) for i, line in enumerate(lines)],
        "line_id long, file_name string, line_no long, line string",
    )
    assert [(r.movie_id, r.title) for r in csv_rows(table).orderBy("line_no").collect()] == [(1, long), (3, 'say "hi"')]
    assert [r.reason for r in csv_rejects(table).orderBy("line_no").collect()] == ["bad_quote", "field_count"]


def test_schema_profile_shows_the_stored_columns(spark, sf001, tmp_path):
    for name in profiles.SCHEMA_TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.selectExpr(*reversed(table.columns), "1 AS extra").write.parquet(f"{tmp_path}/{name}.parquet")
    found = profiles.schema_profile(spark, str(tmp_path)).where("table_name = 'movies'").orderBy("position")
    names = ["genres", "title", "movie_id", "line_no", "extra"]
    assert [(r.column_name, r.data_type) for r in found.collect()][-1] == ("extra", "int")
    assert [r.column_name for r in found.collect()] == names
