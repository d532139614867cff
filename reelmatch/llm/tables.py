"""Reading corpus tables, shipping the package to workers, and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import session
from reelmatch.session import ensure_checkpoint_dir, fresh_path

BATCH_LIMIT = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_AT_ONCE = 3_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Prepare the session for operators that run Python functions on texts.

    Makes this package importable in the workers, and keeps the batches they
    get small, as the usual 10,000 long texts take much memory.  A limit that
    the session was started with stays.
    """
    session.ship_package(spark)
    if not spark.sparkContext.getConf().contains(BATCH_LIMIT):
        spark.conf.set(BATCH_LIMIT, ROWS_AT_ONCE)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without_ids(docs: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; rows without an id stay.

    The ids are written as a table first, so Spark knows their size when it
    plans the join: a short list is broadcast and the texts are not shuffled.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, job)
    dropped.select(F.col("doc_id").alias("dropped_doc_id")).distinct().write.parquet(path)
    ids = spark.read.parquet(path)
    return docs.join(ids, docs["doc_id"] == ids["dropped_doc_id"], "left_anti")
