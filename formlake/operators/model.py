"""Outcome models: train and score a classifier per target (churn, ready,
at_risk) from the as-of feature view and the outcome labels.

Examples are (respondent, as_of) pairs with velocity features known before as_of
and labels over the horizon after it.  Training uses the examples whose horizon
closed before ``train_until``; every example is scored, and the output has the
layout of the predictions table, with a model version per target, so that
``prediction_feedback`` can evaluate the model like any other.

Training is Spark ML's logistic regression: distributed over the examples, with
no data collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGETS = ("churn", "ready", "at_risk")
FEATURES = ["submissions_day", "submissions_30d", "days_since_feature", "has_history"]


def training_examples(feature_view: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with their labels on (respondent_id, as_of), null where unknown."""
    features = feature_view.select(
        "respondent_id", "as_of",
        F.coalesce(F.col("submissions_day"), F.lit(0)).cast("double").alias("submissions_day"),
        F.coalesce(F.col("submissions_30d"), F.lit(0)).cast("double").alias("submissions_30d"),
        F.coalesce(F.datediff(F.to_date("as_of"), F.col("feature_day")), F.lit(9999)).cast("double")
        .alias("days_since_feature"),
        F.col("feature_day").isNotNull().cast("double").alias("has_history"),
    ).dropDuplicates(["respondent_id", "as_of"])
    return features.join(labels.withColumnRenamed("cutoff", "as_of"), ["respondent_id", "as_of"], "left")


def train_and_score(examples: DataFrame, train_until: dt.datetime, version: str,
                    horizon_days: int = 90) -> DataFrame:
    """Fit one model per target on the examples whose horizon closed by ``train_until``
    and score all examples, labelled or not.  Columns follow the predictions table, plus
    ``split``: train, test (as_of at or after ``train_until``) or gap, whose outcomes run
    past the split.  A target without training examples is not scored."""
    closed = F.date_add("as_of", horizon_days) <= F.lit(train_until)
    split = F.when(closed, F.lit("train")).when(F.col("as_of") >= F.lit(train_until), F.lit("test")).otherwise(F.lit("gap"))
    scored_parts = []
    for target in TARGETS:
        labelled = examples.withColumn("label", F.col(target).cast("double"))
        train = labelled.filter(closed & F.col("label").isNotNull())
        if train.isEmpty():
            continue
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]).fit(train)
        scored = model.transform(labelled).select(
            F.lit(f"{version}-{target}").alias("model_version"),
            F.lit(target).alias("target"),
            "respondent_id", "as_of",
            F.lit(horizon_days).alias("horizon_days"),
            vector_to_array("probability")[1].alias("score"),
            (F.col("prediction") == 1.0).alias("predicted"),
            F.current_timestamp().alias("scored_at"),
            split.alias("split"),
        )
        scored_parts.append(scored)
    if not scored_parts:
        raise ValueError(f"no outcome closed by {train_until}: nothing to train on")
    out = scored_parts[0]
    for part in scored_parts[1:]:
        out = out.unionByName(part)
    return out.withColumn(
        "prediction_id",
        F.xxhash64("model_version", "respondent_id", "as_of"),
    )
