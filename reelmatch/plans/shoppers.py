"""Purchase prediction from the shopper survey, with Spark ML.

Features are age, income, education level and marital status.  Category
values are compared after trimming and lowercasing; impossible values (an
age outside 18 to 100, a negative income) are treated as missing, missing
numbers are imputed with the training median and flagged, so every row
gets a prediction.  A logistic regression is trained on a random 80% of the
labelled rows; its accuracy and ROC AUC on the other 20% are written beside
the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    QuantileDiscretizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.session import fresh_path
from reelmatch.sources.tables import read_shoppers

CATEGORIES = ("education_level", "marital_status")


def shopper_features(shoppers: DataFrame) -> DataFrame:
    """Cleaned model inputs: age_f, income_f (null when impossible), flags, categories, label."""
    age_ok = F.col("age").between(18, 100)
    income_ok = F.col("income") >= 0
    out = shoppers.select(
        "shopper_id",
        F.when(age_ok, F.col("age")).cast("double").alias("age_f"),
        F.when(income_ok, F.col("income")).cast("double").alias("income_f"),
        (~F.coalesce(age_ok, F.lit(False))).cast("double").alias("age_missing"),
        (~F.coalesce(income_ok, F.lit(False))).cast("double").alias("income_missing"),
        *[F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")).alias(f"{c}_n") for c in CATEGORIES],
        F.when(F.col("purchased") == "Yes", 1.0).when(F.col("purchased") == "No", 0.0).alias("label"),
    )
    return out


def purchase_pipeline() -> Pipeline:
    imputer = Imputer(
        inputCols=["age_f", "income_f"], outputCols=["age_i", "income_i"], strategy="median"
    )
    buckets = QuantileDiscretizer(
        inputCols=["age_i", "income_i"], outputCols=["age_b", "income_b"],
        numBuckets=8, handleInvalid="keep",
    )
    indexers = [
        StringIndexer(inputCol=f"{c}_n", outputCol=f"{c}_x", handleInvalid="keep") for c in CATEGORIES
    ]
    onehot = OneHotEncoder(
        inputCols=[f"{c}_x" for c in CATEGORIES] + ["age_b", "income_b"],
        outputCols=[f"{c}_v" for c in CATEGORIES] + ["age_v", "income_v"],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=["age_i", "income_i", "age_missing", "income_missing", "age_v", "income_v"]
        + [f"{c}_v" for c in CATEGORIES],
        outputCol="raw",
    )
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[imputer, buckets, *indexers, onehot, assemble, scale, model])


def predict(model: PipelineModel, shoppers: DataFrame) -> DataFrame:
    """shopper_id, predicted ('Yes' when p_yes >= 0.5), p_yes for every survey row."""
    scored = model.transform(shopper_features(shoppers))
    p_yes = vector_to_array("probability")[1]
    return scored.select(
        "shopper_id",
        F.when(p_yes >= 0.5, F.lit("Yes")).otherwise(F.lit("No")).alias("predicted"),
        p_yes.alias("p_yes"),
    )


def train(shoppers: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit on 80% of the labelled rows; return the model and held-out metrics."""
    labelled = shopper_features(shoppers).where(F.col("label").isNotNull())
    fit_rows, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = purchase_pipeline().fit(fit_rows)
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    ).evaluate(scored)
    p_yes = vector_to_array("probability")[1]
    metrics = scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg(((p_yes >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"),
    ).withColumn("auc", F.lit(auc))
    return model, metrics


def purchase_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train, keep the model for new survey rows, and predict every shopper."""
    shoppers = read_shoppers(spark, folder)
    model, metrics = train(shoppers)
    root = model_path or fresh_path(spark, "purchase_classifier")
    model.write().save(f"{root}/model")
    metrics.write.parquet(f"{root}/held_out_metrics")
    return predict(PipelineModel.load(f"{root}/model"), shoppers)
