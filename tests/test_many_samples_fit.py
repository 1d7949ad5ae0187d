"""Fitting classifiers on many samples: same optimum as MLlib, few passes for all weights, fields made from stored means."""

import uuid

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import functions as F

from tickframe.operators import encode as E
from tickframe.operators import logistic
from tickframe.operators import models as M
from tickframe.session import checkpoint_dir


@pytest.fixture(scope="module")
def samples(spark):
    # Made up for the test: one feature is constant, two are equal, one is large and nearly constant.
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 5))
    x = np.column_stack([x, x[:, 0], np.full(600, 3.0), 1e5 + x[:, 1] * 0.01])
    up = rng.random(600) < 1 / (1 + np.exp(-(x[:, 0] - 2 * x[:, 2])))
    rows = [(str(i), "a", "val" if i % 10 == 0 else "train", "up_trend" if u else "no_up_trend", v.tolist()) for i, (u, v) in enumerate(zip(up, x))]
    return spark.createDataFrame(rows, "sample_id string, source string, split string, label string, features array<double>").repartition(3).cache()


@pytest.mark.parametrize("full_width", [1024, 4])
def test_fits_reach_the_optimum_of_mllib(spark, samples, monkeypatch, full_width):
    monkeypatch.setattr(logistic, "FULL_WIDTH", full_width)
    for weight, model in zip((1.0, 4.0), M.fit_classifiers(samples, (1.0, 4.0), max_iter=200)):
        train = M.training_frame(samples.where("split = 'train'"), weight)
        best = LogisticRegression(featuresCol="vec", labelCol="y", weightCol="weight", maxIter=500, tol=1e-12, regParam=0.01).fit(train)
        path = f"{checkpoint_dir(spark)}/fit-{uuid.uuid4().hex}"
        model.save(path)
        got, want = ([r.p_up for r in M.score(m, samples).orderBy("sample_id").collect()] for m in (LogisticRegressionModel.load(path), best))
        np.testing.assert_allclose(got, want, atol=1e-3)


def test_all_weights_share_few_passes(spark, samples):
    group = f"fit-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "fit")
    M.fit_classifiers(samples, (3.0, 4.0, 8.0))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("", "")
    assert 0 < len(jobs) <= 20


def test_samples_of_one_class_give_a_constant_model(samples):
    model = M.fit_classifier(samples.where("label = 'no_up_trend'"))
    assert {r.prediction for r in M.score(model, samples).collect()} == {0}


def test_features_from_stored_means_equal_the_fields(spark):
    # Made up for the test.
    rows = [("a", str(n), n, [float(i * i % 7) for i in range(n)], [float(i % 3) for i in range(n)], 0.0, 4.0, 0.0, 2.0) for n in (3, 5, 40)]
    windows = spark.createDataFrame(rows, "source string, sample_id string, n_ticks int, price array<double>, quantity array<double>, "
                                          "p_lo double, p_hi double, q_lo double, q_hi double")
    fields = {r.sample_id: r.data[:32] for r in E.averaged_angular_fields(windows, 4).collect()}
    features = E.averaged_angular_features(windows, 4)
    assert {r.sample_id: r.features for r in features.collect()} == fields
    assert {len(r.means) for r in features.select("means").collect()} == {16}
    assert features.where(F.col("features").isNull()).count() == 0
