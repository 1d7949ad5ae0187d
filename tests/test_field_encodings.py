"""Averaged Markov fields, and the comparison of both encodings on the same windows."""

import os

import numpy as np
from pyspark.sql import functions as F

from tickframe.operators import encode as E
from tickframe.plans import market, models


def test_averaged_fields_equal_means_of_full_fields(spark, data_root):
    trades = market.stored_trades(spark, os.path.join(data_root, "sf0.001"))
    windows = E.encodable_windows(trades).where("n_ticks BETWEEN 3 AND 60").orderBy("source", "sample_id").limit(40)
    full = {(r["source"], r["sample_id"]): r for r in E.markov_field(windows).collect()}
    got = E.averaged_markov_fields(windows, 3).collect()
    assert len(got) == len(full) > 0
    for r in got:
        whole = full[r["source"], r["sample_id"]]
        n = whole["n"]
        edges = [k * n // 3 for k in range(4)]
        planes = [np.array(whole[c]).reshape(n, n) for c in ("price_field", "quantity_field")]
        want = [p[a:b, c:d].mean() for p in planes for a, b in zip(edges, edges[1:]) for c, d in zip(edges, edges[1:])]
        assert np.allclose(r["data"], want)


def test_both_encodings_score_the_same_windows(spark, data_root, tmp_path):
    root = str(tmp_path / "compared")
    got = models.compare_field_encodings(spark, os.path.join(data_root, "sf0.001"), root, size=3)
    sides = [{tuple(r) for r in got.where(F.col("encoding") == e).select("source", "sample_id", "split", "label").collect()} for e in ("angular", "markov")]
    assert sides[0] and sides[0] == sides[1] and got.count() == 2 * len(sides[0])
    assert got.where("prediction != CAST(p_up > 0.5 AS int) OR NOT p_up BETWEEN 0 AND 1").count() == 0
    table = spark.read.parquet(f"{root}/comparison").collect()
    assert {(r["encoding"], r["split"]) for r in table} == {tuple(r) for r in got.select("encoding", "split").distinct().collect()}
