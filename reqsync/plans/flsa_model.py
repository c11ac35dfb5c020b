"""Predict the overtime classification feed B leaves blank.

The daily feed B run writes the classification as exported, so a requisition
exported without one reaches the batch blank. This job learns the
classification from the labelled requisitions (title words, job family,
management level, weekly hours, schedule, department and grade) with a Spark
ML logistic regression and predicts it for the unlabelled ones. Training and
scoring are distributed; only the fitted coefficients sit on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.numbers import coerce_number
from reqsync.plans.common import feed_b
from reqsync.plans.feed_b import latest_values

CATEGORICAL = ("job_family", "management_level", "schedule", "department_name", "grade_code")
FEATURES = ("title", *CATEGORICAL, "weekly_hours")
EXEMPT, NON_EXEMPT = "Exempt", "Non-Exempt"
# Share of labelled requisitions held out to measure accuracy, and the split seed.
HOLDOUT_SHARE = 0.2
SEED = 7


def labelled_requisitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per requisition from its latest export: features and the label (or null)."""
    lines = feed_b(spark, root).where(F.col("key").isNotNull())
    latest = latest_values(lines, "key", "export_date", ["classification", *FEATURES])
    label = (F.when(F.col("classification").isin("Nonexempt", NON_EXEMPT), F.lit(NON_EXEMPT))
             .when(F.col("classification") == EXEMPT, F.lit(EXEMPT)))
    hours = coerce_number(F.col("weekly_hours")).cast("double")
    return latest.select(
        F.col("key").alias("req_number"), label.alias("flsa_label"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(hours, F.lit(0.0)).alias("hours"),
        hours.isNull().cast("double").alias("hours_missing"))


def flsa_pipeline() -> Pipeline:
    """Title words hashed, categories one-hot encoded, hours as numbers, then a
    regularised logistic regression of 'is exempt'."""
    tokens = RegexTokenizer(inputCol="title", outputCol="_words", pattern=r"\W+")
    words = HashingTF(inputCol="_words", outputCol="_title_tf", numFeatures=1 << 12)
    index = StringIndexer(inputCols=list(CATEGORICAL),
                          outputCols=[f"_{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"_{c}_i" for c in CATEGORICAL],
                           outputCols=[f"_{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    features = VectorAssembler(
        inputCols=["_title_tf", *[f"_{c}_v" for c in CATEGORICAL], "hours", "hours_missing"],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[tokens, words, index, onehot, features, model])


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col("flsa_label") == EXEMPT).cast("double"))


def fit(train: DataFrame) -> PipelineModel:
    return flsa_pipeline().fit(_with_label(train))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``req_number``, ``flsa`` and ``p_exempt`` for every row of ``df``."""
    scored = model.transform(df.withColumn("label", F.lit(0.0)))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("req_number", F.when(p >= 0.5, F.lit(EXEMPT)).otherwise(F.lit(NON_EXEMPT))
                         .alias("flsa"), p.alias("p_exempt"), "flsa_label")


def flsa_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted classification of every requisition whose latest export has none,
    from a model fitted on all labelled requisitions."""
    reqs = labelled_requisitions(spark, root).cache()
    model = fit(reqs.where(F.col("flsa_label").isNotNull()))
    return predict(model, reqs.where(F.col("flsa_label").isNull())).drop("flsa_label")


def flsa_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the classifier against always predicting the majority label.

    The labelled requisitions are split at random (fixed seed): a fifth is held
    out, the model is fitted on the rest and scored on it. One row: sizes,
    accuracy, majority label and its accuracy on the same held-out rows.
    """
    labelled = labelled_requisitions(spark, root).where(F.col("flsa_label").isNotNull())
    train, test = labelled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    train, test = train.cache(), test.cache()
    majority = (train.groupBy("flsa_label").count()
                .orderBy(F.col("count").desc(), F.col("flsa_label")).first()[0])
    scored = predict(fit(train), test)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("n_train"), F.count("*").alias("n_holdout"),
        F.avg((F.col("flsa") == F.col("flsa_label")).cast("double")).alias("accuracy"),
        F.lit(majority).alias("majority_label"),
        F.avg((F.col("flsa_label") == F.lit(majority)).cast("double")).alias("majority_accuracy"))
