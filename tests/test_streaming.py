"""Streams stopped and restarted between waves of arriving files end with
the same tables as the batch jobs over all input."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickframe.operators import metrics as M
from tickframe.operators import profit as P
from tickframe.operators import ticks as T
from tickframe.operators import trades as TR
from tickframe.operators import windows as W
from tickframe.sources.tables import exchange_ticks, model_scores, sample_outcomes, trade_log, trade_signals
from tickframe.streaming import jobs as J
from tickframe.streaming.batches import read_batches, run_to_end, write_batch


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="tickframe-stream-", dir="/tmp")
    return f"{root}/in", f"{root}/out", f"{root}/ckpt"


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _arrive(df, cond, files, path, key):
    df.where(cond).repartition(files, key).write.mode("append").parquet(path)


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_tick_ingest_survives_restart(spark, sf, folders):
    inp, out, ckpt = folders
    raw = exchange_ticks(spark, sf).select("seq", "source", "trade_date", "symbol", "price",
                                           "quantity", "match_id", "trade_time")
    # Split by the day in the file name: a file also holds a few rows dated the day before.
    day = F.regexp_extract("source", r"([0-9]{8})", 1)
    first = day < F.lit(raw.agg(F.max(day)).first()[0])
    # Whole day files arrive: each file's rows go to one input file.
    _arrive(raw, first, 3, inp, "source")
    run_to_end(J.start_tick_ingest(spark, inp, out, ckpt, files_per_batch=1))
    _arrive(raw, ~first, 2, inp, "source")
    run_to_end(J.start_tick_ingest(spark, inp, out, ckpt, files_per_batch=1))
    # A restart with nothing new writes nothing twice.
    run_to_end(J.start_tick_ingest(spark, inp, out, ckpt, files_per_batch=1))
    cols = ["seq", "source", "symbol", "ts", "price", "quantity"]
    assert _rows(J.read_ingested_trades(spark, out), cols) == _rows(T.clean_exchange_ticks(raw), cols)
    assert _rows(J.read_ingest_quarantine(spark, out), ["source"]) == \
        _rows(T.quarantine_bad_files(raw), ["source"])


def test_window_labels_emit_each_window_once(spark, sf, folders):
    inp, out, ckpt = folders
    raw = exchange_ticks(spark, sf).select("seq", "source", "trade_date", "symbol", "price",
                                           "quantity", "match_id", "trade_time")
    first = F.col("source") < F.lit(raw.agg(F.max("source")).first()[0])
    _arrive(raw, first, 2, inp, "source")
    run_to_end(J.start_window_labels(spark, inp, out, ckpt, files_per_batch=1))
    _arrive(raw, ~first, 1, inp, "source")
    run_to_end(J.start_window_labels(spark, inp, out, ckpt, files_per_batch=1))
    cols = ["source", "symbol", "window_start", "sample_id", "label"]
    want = W.label_time_windows(T.clean_exchange_ticks(raw), with_ticks=False)
    assert _rows(J.read_window_labels(spark, out), cols) == _rows(want, cols)


def test_round_trips_update_when_the_other_side_arrives(spark, sf, folders):
    inp, out, ckpt = folders
    log = trade_log(spark, sf)
    # Entries arrive first, exits later (and some rows of each in both waves).
    first = F.col("type").contains("Entry") | (F.col("row_id") % 7 == 0)
    _arrive(log, first, 2, inp, "log_name")
    run_to_end(J.start_round_trips(spark, inp, out, ckpt, files_per_batch=1))
    _arrive(log, ~first, 2, inp, "log_name")
    run_to_end(J.start_round_trips(spark, inp, out, ckpt, files_per_batch=1))
    cols = ["log_name", "trade_no", "price_diff", "duration_minutes"]
    assert _rows(J.read_round_trips(spark, out), cols) == _rows(TR.round_trips(log), cols)


def test_profit_and_run_metrics_streams(spark, sf, folders):
    inp, out, ckpt = folders
    signals = trade_signals(spark, sf)
    outcomes = sample_outcomes(spark, sf)
    half = F.col("signal_id") % 2 == 0
    _arrive(signals, half, 2, f"{inp}/signals", "run_name")
    run_to_end(J.start_profit(spark, f"{inp}/signals", f"{out}/profit", f"{ckpt}/profit", outcomes))
    _arrive(signals, ~half, 2, f"{inp}/signals", "run_name")
    run_to_end(J.start_profit(spark, f"{inp}/signals", f"{out}/profit", f"{ckpt}/profit", outcomes))
    cols = ["run_name", "n_trades", "profit", "win_rate", "max_drawdown", "n_missing"]
    assert _rows(J.read_profit(spark, f"{out}/profit"), cols) == _rows(P.profit_report(signals, outcomes), cols)

    scores = model_scores(spark, sf)
    early = F.col("score_id") % 3 == 0
    _arrive(scores, early, 2, f"{inp}/scores", "run_name")
    run_to_end(J.start_run_metrics(spark, f"{inp}/scores", f"{out}/metrics", f"{ckpt}/metrics"))
    _arrive(scores, ~early, 2, f"{inp}/scores", "run_name")
    run_to_end(J.start_run_metrics(spark, f"{inp}/scores", f"{out}/metrics", f"{ckpt}/metrics"))
    got = {(r["run_name"], r["epoch"], r["split"]): (r["n"], r["auc"])
           for r in J.read_run_metrics(spark, f"{out}/metrics").collect()}
    want = {(r["run_name"], r["epoch"], r["split"]): (r["n"], r["auc"])
            for r in M.evaluate(M.usable_scores(scores)).collect()}
    assert got.keys() == want.keys()
    for k, (n, auc) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and auc is None) or abs(got[k][1] - auc) < 1e-12


def test_half_written_batches_are_ignored_and_replays_skipped(spark, folders):
    _, out, _ = folders
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert write_batch(rows, out, 0)
    assert not write_batch(rows, out, 0)
    # A try that died before its commit: a part file without the commit marker.
    spark.createDataFrame([(9, "z")], "k long, v string").write.parquet(f"{out}/batch_id=1/attempt=0-died")
    os.remove(f"{out}/batch_id=1/attempt=0-died/_SUCCESS")
    got = sorted((r["k"], r["batch_id"]) for r in read_batches(spark, out, "k long, v string").collect())
    assert got == [(1, 0), (2, 0)]
    assert write_batch(spark.createDataFrame([(3, "c")], "k long, v string"), out, 1)
    got = sorted((r["k"], r["batch_id"]) for r in read_batches(spark, out, "k long, v string").collect())
    assert got == [(1, 0), (2, 0), (3, 1)]
