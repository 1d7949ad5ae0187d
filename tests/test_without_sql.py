"""Jobs whose result SQL cannot state: checked against brute force, exact
counterparts, round trips and held-out scores."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickframe.operators import metrics as M
from tickframe.operators import trades as TR
from tickframe.operators import windows as W
from tickframe.plans import market, models, scoring, sequences, tradelog
from tickframe.session import checkpoint_dir
from tickframe.sources.tables import model_scores, trade_log


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _rank_ok(values: np.ndarray, q: float, p: float, eps: float) -> bool:
    """``q`` is within ``eps`` rank of the ``p``-quantile of ``values``."""
    below = np.mean(values < q)
    at_or_below = np.mean(values <= q)
    return below <= p + eps and at_or_below >= p - eps


def test_approx_auc_is_close_to_exact(spark, sf001):
    exact = {(r["run_name"], r["epoch"], r["split"]): r["auc"]
             for r in scoring.roc_auc(spark, sf001).collect()}
    approx = {(r["run_name"], r["epoch"], r["split"]): r["auc"]
              for r in scoring.approx_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(v - approx[k]) < 1e-3, k


def test_binned_auc_on_large_groups(spark, sf001):
    usable = M.usable_scores(model_scores(spark, sf001))
    keys = ["model_family", "split"]
    exact = {(r["model_family"], r["split"]): r["auc"] for r in M.roc_auc(usable, keys).collect()}
    binned = {(r["model_family"], r["split"]): r["auc"]
              for r in M.approx_auc(usable, bins=50, keys=keys).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert abs(v - binned[k]) <= 1e-9, k


def test_approx_distinct_samples(spark, sf001):
    exact = {(r["model_family"], r["split"]): r["n"] for r in model_scores(spark, sf001)
             .groupBy("model_family", "split").agg(F.countDistinct("sample_id").alias("n")).collect()}
    approx = {(r["model_family"], r["split"]): r["distinct_samples"]
              for r in scoring.approx_distinct_samples(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 2, k


def test_approx_window_tick_quantiles(spark, sf001):
    summary = W.window_summary(market.trades(spark, sf001)).select("symbol", "n_ticks").toPandas()
    got = market.approx_window_tick_quantiles(spark, sf001).toPandas()
    assert set(got["symbol"]) == set(summary["symbol"])
    for _, row in got.iterrows():
        values = summary.loc[summary["symbol"] == row["symbol"], "n_ticks"].to_numpy()
        assert row["n_windows"] == len(values)
        for col, p in (("q50", .5), ("q90", .9), ("q99", .99)):
            assert _rank_ok(values, row[col], p, 1e-3 + 1 / len(values)), (row["symbol"], col)


def test_approx_price_diff_quantiles(spark, sf001):
    trips = TR.round_trips(trade_log(spark, sf001)).toPandas()
    got = tradelog.approx_price_diff_quantiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        col = "price_diff" if row["measure"] == "price_diff" else "duration_minutes"
        values = trips.loc[trips["log_name"] == row["log_name"], col].dropna().astype(float).to_numpy()
        assert row["n"] == len(values)
        for name, p in (("q05", .05), ("q50", .5), ("q95", .95)):
            assert _rank_ok(values, row[name], p, 1e-3 + 1 / len(values)), (row["log_name"], name)


def _np_resize(data: np.ndarray, n: int, size: int) -> np.ndarray:
    planes = data.reshape(3, n, n)
    idx = np.floor((np.arange(size) + 0.5) * n / size).astype(int)
    return planes[:, idx][:, :, idx].reshape(-1)


def test_sequence_dataset_matches_brute_force(spark, sf001):
    n = 500
    data = sequences.sequence_dataset(spark, sf001, n=n).toPandas()
    assert len(data) > 3 and set(data["split"]) == {"train", "val"}
    trades = market.trades(spark, sf001).where(F.col("symbol").rlike("^(TXF|MXF)")).select(
        "symbol", "ts", "seq", F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("quantity")).toPandas()
    trades = trades.sort_values(["symbol", "ts", "seq"])
    trades["block_no"] = trades.groupby("symbol").cumcount() // n
    train = data.loc[data["split"] == "train", ["symbol", "block_no"]]
    train_ticks = trades.merge(train, on=["symbol", "block_no"])
    stats = {}
    for ch in ("price", "quantity"):
        sd = train_ticks[ch].std(ddof=0)
        stats[ch] = (train_ticks[ch].mean(), sd if sd != 0 else 1.0)
    by_block = {k: g for k, g in trades.groupby(["symbol", "block_no"])}
    for _, row in data.iterrows():
        g = by_block[(row["symbol"], row["block_no"])]
        assert len(g) == n
        want = np.concatenate([(g[ch].to_numpy() - stats[ch][0]) / stats[ch][1] for ch in ("price", "quantity")])
        np.testing.assert_allclose(np.array(row["features"]), want.astype(np.float32), rtol=1e-5, atol=1e-4)


def test_trained_model_round_trip_and_held_out_scores(spark, sf0001):
    path = os.path.join(checkpoint_dir(spark), f"model-round-trip-{uuid.uuid4().hex}")
    scored = models.train_trend_classifier(spark, sf0001, model_path=path).toPandas()
    assert set(scored["split"]) <= {"val", "test"} and len(scored) > 0
    assert scored["sample_id"].is_unique or scored[["source", "sample_id"]].duplicated().sum() == 0
    assert scored["p_up"].between(0, 1).all()
    assert (scored["prediction"] == (scored["p_up"] > 0.5).astype(int)).all()
    # The saved model scores the same samples to the same probabilities.
    samples = models.samples_for_training(spark, sf0001).where(F.col("split").isin("val", "test"))
    again = models.score_with_model(samples, f"{path}/model").toPandas()
    merged = scored.merge(again, on=["source", "sample_id"], suffixes=("", "_again"))
    assert len(merged) == len(scored)
    np.testing.assert_allclose(merged["p_up"], merged["p_up_again"], rtol=1e-12)
    history = spark.read.parquet(f"{path}/history").toPandas().sort_values("epoch")
    assert list(history["epoch"]) == [1, 2, 3, 4]
    assert history["train_acc_pct"].between(0, 100).all() and history["val_acc_pct"].between(0, 100).all()
    assert (history["iterations"].diff().dropna() >= 0).all()


def test_class_weight_choice_is_the_best_candidate(spark, sf0001):
    got = models.tune_class_weight(spark, sf0001, weights=(1.0, 4.0)).toPandas()
    assert sorted(got["weight"]) == [1.0, 4.0]
    assert got["chosen"].sum() == 1
    best = got.loc[got["chosen"]].iloc[0]
    aucs = got["val_auc"].fillna(-1.0)
    best_auc = best["val_auc"] if pd.notna(best["val_auc"]) else -1.0
    assert (aucs <= best_auc + 1e-12).all()
    # Ties go to the smaller weight.
    assert best["weight"] == got.loc[aucs >= best_auc - 1e-12, "weight"].min()
