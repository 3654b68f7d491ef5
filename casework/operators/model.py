"""Deadline-breach model: learns from closed cases which open cases are likely to miss their
deadline, using what is known when a case starts.

Features are the header process and complement, the hours between start and deadline, and
the weekday and hour of the start. A logistic regression from Spark ML trains on closed,
non-cancelled cases with a real deadline (label: ended after the deadline) and scores open
cases of the same processes. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.relational import micros
from casework.functions.times import is_set
from casework.operators.cases import case_flags


def case_features(cases: DataFrame) -> DataFrame:
    """Per case with a real deadline: start-time features, open flag and (for closed,
    non-cancelled cases) the breach label."""
    f = case_flags()
    c = cases.filter(is_set("deadline_at") & F.col("started_at").isNotNull())
    window_h = (micros(F.col("deadline_at")) - micros(F.col("started_at"))) / F.lit(3.6e9)
    closed = (~f["is_open"]) & (~f["is_cancelled"]) & is_set("ended_at")
    return c.select(
        "case_id",
        F.col("process_id").cast("string").alias("process_key"),
        F.coalesce(F.col("complement_id").cast("string"), F.lit("none")).alias("complement_key"),
        window_h.cast("double").alias("window_hours"),
        F.dayofweek("started_at").cast("double").alias("start_weekday"),
        F.hour("started_at").cast("double").alias("start_hour"),
        F.coalesce(f["is_open"], F.lit(False)).alias("is_open"),
        F.when(closed, (F.col("ended_at") > F.col("deadline_at")).cast("double")).alias("label"),
    )


def breach_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["process_key", "complement_key"], outputCols=["process_ix", "complement_ix"],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["process_ix", "complement_ix"], outputCols=["process_v", "complement_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["process_v", "complement_v", "window_hours", "start_weekday", "start_hour"],
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def train_breach_model(features: DataFrame) -> PipelineModel:
    return breach_pipeline().fit(features.filter(F.col("label").isNotNull()))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Breach probability and prediction for ``rows`` of :func:`case_features`."""
    out = model.transform(rows)
    return out.select(
        "case_id", F.col("process_key").cast("int").alias("process_id"),
        vector_to_array("probability")[1].alias("breach_probability"),
        (F.col("prediction") == 1.0).alias("predicted_breach"),
    )


def deadline_breach_model(cases: DataFrame) -> DataFrame:
    """Scores every open case with a real deadline, from a model trained on closed cases of
    the same processes."""
    feats = case_features(cases).persist()
    model = train_breach_model(feats)
    trained = feats.filter(F.col("label").isNotNull()).select("process_key").distinct()
    open_rows = feats.filter(F.col("is_open")).join(trained, "process_key", "left_semi")
    return score(model, open_rows)
