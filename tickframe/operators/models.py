"""Fitting and scoring trend classifiers with MLlib.

Samples are rows with a fixed-length ``features`` array (resized field
planes or standardised sequences), a ``label`` and a ``split``. Training
uses only ``train`` rows, weighting up-trends ``weight`` against 1, with a
distributed logistic regression; the model is saved, reloaded and applied
to the held-out rows. ``p_up`` is the model's class-1 probability and the
prediction is ``p_up > threshold``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import is_up
from tickframe.functions.fields import planes_of_means
from tickframe.operators import logistic


def training_frame(samples: DataFrame, weight: float = 4.0) -> DataFrame:
    """Rows with ``y``, ``weight`` and an MLlib ``vec`` built from ``features``."""
    y = is_up("label")
    return (samples.where(F.col("label").isNotNull() & F.col("features").isNotNull())
                   .withColumn("y", y.cast("double"))
                   .withColumn("weight", F.when(y == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))
                   .withColumn("vec", array_to_vector(F.col("features").cast("array<double>"))))


def fit_classifier(samples: DataFrame, weight: float = 4.0, max_iter: int = 50,
                   reg_param: float = 0.01) -> LogisticRegressionModel:
    """Class-weighted logistic regression on the ``train`` rows."""
    return fit_classifiers(samples, [weight], max_iter, reg_param)[0]


def fit_classifiers(samples: DataFrame, weights: Sequence[float], max_iter: int = 50,
                    reg_param: float = 0.01) -> list[LogisticRegressionModel]:
    """One :func:`fit_classifier` per up-trend weight, all from the same passes over the ``train`` rows."""
    return [stages[-1][1] for stages in _fit_in_stages(samples, weights, [max_iter], reg_param)]


def _fit_in_stages(samples: DataFrame, weights: Sequence[float], iterations: Sequence[int],
                   reg_param: float) -> list[list[tuple[list[float], LogisticRegressionModel]]]:
    """Per weight: the objective so far and the model after each of these numbers of iterations, or once converged."""
    samples = samples.where(F.col("split") == "train")
    train = training_frame(samples)
    if "means" in samples.columns:  # making fields where they are needed takes less time than bringing them there
        rows = samples.where(F.col("label").isNotNull() & F.col("means").isNotNull()).select("means", is_up("label").cast("double").alias("y"))
        paths = logistic.fit(rows, weights, max(iterations), reg_param, "means", planes_of_means)
    else:
        paths = logistic.fit(train, weights, max(iterations), reg_param)
    if paths is None:  # MLlib defines what a model of one class is
        lr = LogisticRegression(featuresCol="vec", labelCol="y", weightCol="weight", regParam=reg_param)
        model = lr.fit(train)
        objective = list(model.summary.objectiveHistory) if model.hasSummary else []
        return [[(objective, model)] * len(iterations) for _ in weights]
    return [[_stage(samples.sparkSession, path[:n + 1]) for n in iterations] for path in paths]


def _stage(spark: SparkSession, path: Sequence[tuple[float, np.ndarray]]) -> tuple[list[float], LogisticRegressionModel]:
    """The objective at each step and, from the last point, an MLlib model that can be saved and applied."""
    objective, point = [float(value) for value, _ in path], path[-1][1]
    jvm = spark.sparkContext._jvm
    values = spark.sparkContext._gateway.new_array(jvm.double, len(point) - 1)
    for i, value in enumerate(point[:-1]):
        values[i] = float(value)
    vector = jvm.org.apache.spark.ml.linalg.DenseVector(values)
    model = LogisticRegressionModel(jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"LogisticRegression_{uuid.uuid4().hex[:12]}", vector, float(point[-1])))
    model.objective_history = objective
    return objective, model.setFeaturesCol("vec")


def score(model, samples: DataFrame, threshold: float = 0.5,
          keep: Sequence[str] = ("sample_id", "source", "split", "label")) -> DataFrame:
    """Apply a fitted model: ``p_up`` and ``prediction = p_up > threshold``."""
    frame = samples.withColumn("vec", array_to_vector(F.col("features").cast("array<double>")))
    scored = model.transform(frame)
    p = vector_to_array("probability").getItem(1)
    return scored.select(*keep, p.alias("p_up"), (p > F.lit(threshold)).cast("int").alias("prediction"))


def training_history(model: LogisticRegressionModel, spark) -> DataFrame:
    """Objective value per solver iteration of a model just fitted, as a table."""
    history = getattr(model, "objective_history", None) or (list(model.summary.objectiveHistory) if model.hasSummary else [])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def fit_with_history(samples: DataFrame, weight: float = 4.0, epochs: int = 4,
                     iters_per_epoch: int = 10, reg_param: float = 0.01,
                     threshold: float = 0.5) -> tuple[LogisticRegressionModel, DataFrame]:
    """Fit in ``epochs`` stages and record train and validation accuracy after each.

    Stage ``e`` is the solver's state after ``e * iters_per_epoch`` iterations
    (it stops earlier once converged). Returns the last model and
    a table ``epoch, iterations, objective, train_acc_pct, val_acc_pct``;
    each accuracy is one global aggregate over the scored rows.
    """
    model = None
    history = None
    budgets = [epoch * iters_per_epoch for epoch in range(1, epochs + 1)]
    for epoch, (objective, model) in enumerate(_fit_in_stages(samples, [weight], budgets, reg_param)[0], 1):
        scored = score(model, samples.where(F.col("split").isin("train", "val")), threshold)
        correct = (F.col("prediction") == is_up("label")).cast("double")
        row = scored.where(F.col("label").isNotNull()).agg(
            *[(F.lit(100.0) * F.avg(F.when(F.col("split") == s, correct))).alias(f"{s}_acc_pct")
              for s in ("train", "val")])
        row = row.select(F.lit(epoch).alias("epoch"),
                         F.lit(len(objective)).alias("iterations"),
                         F.lit(float(objective[-1]) if objective else None).cast("double").alias("objective"),
                         "train_acc_pct", "val_acc_pct")
        history = row if history is None else history.unionByName(row)
    return model, history


def field_features(fields: DataFrame, size: int = 16, channels: int = 2) -> DataFrame:
    """Fixed-length features from fields of any side: nearest-index resize to
    ``size`` and keep the first ``channels`` planes (the third is all zeros)."""
    from tickframe.functions.arrays import resize
    d = F.col("data")
    resized = F.when(d.isNotNull(), resize(d, F.col("size"), size, channels))
    return fields.withColumn("features", resized)
