"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from reelmatch.plans import audience, catalog, csv_exports, profiles, ratings, recommend

CASES = {
    "cleaning_row_counts": (catalog.cleaning_row_counts, catalog.CLEANING_ROW_COUNTS_SQL),
    "prepare_catalog": (catalog.prepare_catalog, catalog.PREPARE_CATALOG_SQL),
    "prepare_catalog_notebook": (catalog.prepare_catalog_notebook, catalog.PREPARE_CATALOG_NOTEBOOK_SQL),
    "cleaning_rejects": (catalog.cleaning_rejects, catalog.CLEANING_REJECTS_SQL),
    "dedup_titles_keep_first": (catalog.dedup_titles_keep_first, catalog.DEDUP_TITLES_KEEP_FIRST_SQL),
    "resolve_request_titles": (catalog.resolve_request_titles, catalog.RESOLVE_REQUEST_TITLES_SQL),
    "tokenize_genres": (catalog.tokenize_genres, catalog.TOKENIZE_GENRES_SQL),
    "vocabulary": (catalog.vocabulary, catalog.VOCABULARY_SQL),
    "term_counts": (catalog.term_counts, catalog.TERM_COUNTS_SQL),
    "term_matrix_shape": (catalog.term_matrix_shape, catalog.TERM_MATRIX_SHAPE_SQL),
    "genre_token_frequency": (catalog.genre_token_frequency, catalog.GENRE_TOKEN_FREQUENCY_SQL),
    "catalog_head": (catalog.catalog_head, catalog.CATALOG_HEAD_SQL),
    "genre_distinct_values": (catalog.genre_distinct_values, catalog.GENRE_DISTINCT_VALUES_SQL),
    "distinct_movie_ids": (catalog.distinct_movie_ids, catalog.DISTINCT_MOVIE_IDS_SQL),
    "genre_value_counts": (catalog.genre_value_counts, catalog.GENRE_VALUE_COUNTS_SQL),
    "genre_frequency_weights": (catalog.genre_frequency_weights, catalog.GENRE_FREQUENCY_WEIGHTS_SQL),
    "distinct_count": (catalog.distinct_count, catalog.DISTINCT_COUNT_SQL),
    "range_partition": (catalog.range_partition, catalog.RANGE_PARTITION_SQL),
    "catalog_signature_stats": (catalog.catalog_signature_stats, catalog.CATALOG_SIGNATURE_STATS_SQL),
    "schema_profile": (profiles.schema_profile, profiles.SCHEMA_PROFILE_SQL),
    "null_counts": (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    "describe_numeric": (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    "shopper_category_counts": (profiles.shopper_category_counts, profiles.SHOPPER_CATEGORY_COUNTS_SQL),
    "ratings_ingest": (ratings.ratings_ingest, ratings.RATINGS_INGEST_SQL),
    "ratings_quarantine": (ratings.ratings_quarantine, ratings.RATINGS_QUARANTINE_SQL),
    "ratings_upsert_latest": (ratings.ratings_upsert_latest, ratings.RATINGS_UPSERT_LATEST_SQL),
    "movie_rating_summary": (audience.movie_rating_summary, audience.MOVIE_RATING_SUMMARY_SQL),
    "new_user_starter_lists": (audience.new_user_starter_lists, audience.NEW_USER_STARTER_LISTS_SQL),
    "csv_scan": (csv_exports.csv_scan, csv_exports.CSV_SCAN_SQL),
    "csv_quarantine": (csv_exports.csv_quarantine, csv_exports.CSV_QUARANTINE_SQL),
    "catalog_concat": (csv_exports.catalog_concat, csv_exports.CATALOG_CONCAT_SQL),
    "recommend": (recommend.recommend, recommend.RECOMMEND_SQL),
    "recommend_drop_self": (recommend.recommend_drop_self, recommend.RECOMMEND_DROP_SELF_SQL),
    "recommend_all": (recommend.recommend_all, recommend.RECOMMEND_ALL_SQL),
    "recommend_all_approx": (recommend.recommend_all_approx, recommend.RECOMMEND_ALL_APPROX_SQL),
    "similarity_row": (recommend.similarity_row, recommend.SIMILARITY_ROW_SQL),
    "set_cosine_row": (recommend.set_cosine_row, recommend.SET_COSINE_ROW_SQL),
    "set_cosine_recommend": (recommend.set_cosine_recommend, recommend.SET_COSINE_RECOMMEND_SQL),
    "cosine_pairs": (recommend.cosine_pairs, recommend.COSINE_PAIRS_SQL),
    "app_recommend_requests": (recommend.app_recommend_requests, recommend.APP_RECOMMEND_REQUESTS_SQL),
    "picker_recommend_titles": (recommend.picker_recommend_titles, recommend.PICKER_RECOMMEND_TITLES_SQL),
    "batch_recommend_titles": (recommend.batch_recommend_titles, recommend.BATCH_RECOMMEND_TITLES_SQL),
    "notebook_recommend_report": (recommend.notebook_recommend_report, recommend.NOTEBOOK_RECOMMEND_REPORT_SQL),
    "recommendation_genre_histogram": (
        recommend.recommendation_genre_histogram, recommend.RECOMMENDATION_GENRE_HISTOGRAM_SQL,
    ),
    "precision_at_k": (recommend.precision_at_k, recommend.PRECISION_AT_K_SQL),
    "catalog_precision_summary": (
        recommend.catalog_precision_summary, recommend.CATALOG_PRECISION_SUMMARY_SQL,
    ),
    "user_profile_recommend": (recommend.user_profile_recommend, recommend.USER_PROFILE_RECOMMEND_SQL),
}

# The odd tables (nulls, repeated rows and keys) at the size of sf0.01; the
# quadratic pair listing is checked on the small tables only.
ON_ODD = sorted(set(CASES) - {"cosine_pairs"})


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ON_ODD)
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_test_tables_exist(sf001, odd):
    for folder in (sf001, odd):
        assert os.path.exists(os.path.join(folder, "movies.parquet"))
