"""Languages of web pages, from made-up pages around the texts of documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmatch.llm.language import page_languages


def test_pages_are_judged_without_their_markup(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null and lang is not null")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # The script and the comment are no text; half of the pages declare no language.
    html = F.format_string(
        "<html%s><script>if (a < b) { return }</script><!-- note --><p class='x'>%s</p></html>",
        F.when(F.col("doc_id") % 2 == 0, F.format_string(" lang='%s'", "lang")).otherwise(""), "text",
    )
    url = F.format_string("https://News.example.%s:80/%d", "lang", "doc_id")
    docs.select(F.col("doc_id").alias("page_id"), html.alias("html"), url.alias("url")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    found = page_languages(spark, str(tmp_path)).join(docs, F.col("page_id") == F.col("doc_id"))
    right, pages = found.select(F.count_if(F.col("language") == F.col("lang")), F.count(F.lit(1))).first()
    assert pages == docs.count()
    assert right >= 0.95 * pages
