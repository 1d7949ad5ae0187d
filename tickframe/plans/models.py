"""Jobs that fit, save, reload and apply trend classifiers."""

from __future__ import annotations

import os
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import is_up
from tickframe.operators import encode as E
from tickframe.operators import metrics as Mx
from tickframe.operators import windows as W
from tickframe.operators import models as M
from tickframe.operators.features import describe_windows
from tickframe.plans.market import stored_trades
from tickframe.session import checkpoint_dir
from tickframe.sources.interim import stored


def samples_for_training(spark: SparkSession, data_dir: str, dataset: str = "angular",
                         size: int = 16, n: int = 7500, seed: int = 42) -> DataFrame:
    """Samples with fixed-length ``features``, from angular fields or sequences.

    What the result is made of is stored: fitting reads it many times and
    scoring once more, and the encodings behind it are costly to recompute.
    """
    if dataset == "angular":
        # Splits on the light windows; features are the first two planes of
        # the fields averaged over ``size`` x ``size`` equal areas.
        t = stored_trades(spark, data_dir)
        assigned = E.angular_splits(None, seed, W.label_time_windows(t, with_ticks=False), ["symbol"])
        # The split is joined to the ticks, which are far smaller than the fields.
        windows = E.encodable_windows(t, labelled=assigned.withColumnRenamed("n", "n_ticks"))
        return E.averaged_angular_features(windows, size, ["sample_id", "source", "split", "label"])
    elif dataset == "sequence":
        from tickframe.plans.sequences import sequence_dataset
        samples = sequence_dataset(spark, data_dir, n, seed) \
            .select("sample_id", F.col("symbol").alias("source"), "split", "label", "features")
    else:
        raise ValueError("dataset must be 'angular' or 'sequence'")
    return stored(samples)


def _model_dir(spark: SparkSession, model_path: str | None) -> str:
    if model_path:
        return model_path
    return os.path.join(checkpoint_dir(spark), f"trend-model-{uuid.uuid4().hex}")


def train_trend_classifier(spark: SparkSession, data_dir: str, dataset: str = "angular",
                           weight: float = 4.0, threshold: float = 0.5,
                           model_path: str | None = None, epochs: int = 4) -> DataFrame:
    """Fit on train rows, save, reload, and score every val and test sample.

    Train and validation accuracy after each training epoch are saved beside
    the model as ``<model_path>/history``.
    """
    samples = samples_for_training(spark, data_dir, dataset)
    model, history = M.fit_with_history(samples, weight, epochs=epochs, threshold=threshold)
    path = _model_dir(spark, model_path)
    model.save(f"{path}/model")
    history.write.parquet(f"{path}/history")
    reloaded = LogisticRegressionModel.load(f"{path}/model")
    held_out = samples.where(F.col("split").isin("val", "test"))
    return M.score(reloaded, held_out, threshold)


def score_with_model(samples: DataFrame, model_path: str, threshold: float = 0.5) -> DataFrame:
    """Score samples with a saved logistic-regression model: name, probability, prediction."""
    model = LogisticRegressionModel.load(model_path)
    return M.score(model, samples, threshold)


def tune_class_weight(spark: SparkSession, data_dir: str, weights=(3.0, 4.0, 8.0),
                      dataset: str = "angular") -> DataFrame:
    """Refit for each up-trend weight; report validation AUC and mark the best.

    Ties go to the smaller weight.
    """
    samples = samples_for_training(spark, data_dir, dataset)
    val = samples.where(F.col("split") == "val")
    results = None
    for w, model in zip(weights, M.fit_classifiers(samples, weights)):
        scored = M.score(model, val).withColumn("y", is_up("label")).withColumn("g", F.lit(float(w)))
        auc = Mx.auc_table(Mx.score_cells(scored.withColumn("pred", F.col("prediction"))
                                          .withColumn("loss", F.lit(0.0)), ["g"]), ["g"])
        results = auc if results is None else results.unionByName(auc)
    # One row per candidate weight, so a window over all rows is tiny.
    best = F.max_by(F.col("g"), F.struct(F.coalesce(F.col("auc"), F.lit(-1.0)), -F.col("g")))
    return results.select(F.col("g").alias("weight"), "n_pos", "n_neg", F.col("auc").alias("val_auc"),
                          (F.col("g") == best.over(Window.partitionBy())).alias("chosen"))


def train_window_classifier(trades: DataFrame, model_path: str, weight: float = 1.0) -> None:
    """Fit the up-trend classifier on what all labelled windows' trades look like, and save it for scoring live windows."""
    labelled = W.label_time_windows(trades, with_ticks=False).select(*W.WINDOW_KEYS, "label")
    samples = stored(describe_windows(trades).join(labelled, W.WINDOW_KEYS).withColumn("split", F.lit("train")))
    M.fit_classifier(samples, weight).save(model_path)


def compare_field_encodings(spark: SparkSession, data_dir: str, path: str | None = None, size: int = 8, seed: int = 42,
                            threshold: float = 0.5) -> DataFrame:
    """Fit the classifier on angular and on Markov fields of the same windows and score the held-out ones with both.

    Fields are averaged over ``size`` x ``size`` areas, so every tick bears on them. Writes both models (``<encoding>``) and
    the table ``comparison`` with accuracy and ROC AUC per encoding and split below ``path``. Returns one row per encoding and
    validation or test window.
    """
    root = path or _model_dir(spark, None)
    market = stored_trades(spark, data_dir)
    light = W.label_time_windows(market, with_ticks=False).where("n_ticks > 2")
    assigned = stored(E.angular_splits(None, seed, light).select(*E.KEYS, "split", "label"))
    windows = stored(E.encodable_windows(market).drop("label").join(assigned, E.KEYS))
    scored = None
    for encoding, fields in (("angular", E.averaged_angular_fields), ("markov", E.averaged_markov_fields)):
        samples = stored(fields(windows, size, assigned.columns).select(*assigned.columns, F.slice("data", 1, 2 * size * size).alias("features")))
        M.fit_classifier(samples, weight=1.0).save(f"{root}/{encoding}")
        rows = M.score(LogisticRegressionModel.load(f"{root}/{encoding}"), samples.where("split != 'train'"), threshold)
        rows = rows.withColumn("encoding", F.lit(encoding))
        scored = rows if scored is None else scored.unionByName(rows)
    scored = stored(scored.select("encoding", "source", "sample_id", "split", "label", "p_up", "prediction"))
    groups = ["encoding", "split"]
    accuracy = scored.groupBy(*groups).agg((100 * F.avg((F.col("prediction") == is_up("label")).cast("double"))).alias("accuracy_pct"))
    auc = Mx.auc_table(Mx.score_cells(scored.withColumn("y", is_up("label")).withColumn("pred", F.col("prediction")).withColumn("loss", F.lit(0.0)), groups), groups)
    accuracy.join(auc, groups, "left").write.parquet(f"{root}/comparison")
    return scored
