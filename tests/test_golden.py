"""Small hand-built inputs with known answers, one per operator rule.

Every case builds its own rows, including odd ones (NULLs, repeated rows,
padded text, values on bin edges), and checks the exact result.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tickframe.functions.columns import keep_for_windows, normalize_symbol, has_index_prefix
from tickframe.operators import blocks as B
from tickframe.operators import encode as E
from tickframe.operators import metrics as M
from tickframe.operators import profit as P
from tickframe.operators import ticks as T
from tickframe.operators import trades as TR
from tickframe.operators import windows as W

RAW_SCHEMA = ("seq long, source string, trade_date string, symbol string, price string, "
              "quantity string, match_id string, trade_time string")
TRADE_SCHEMA = "seq long, source string, symbol string, ts timestamp_ntz, price decimal(18,4), quantity long"


def raw_row(seq, match, qty, source="2024/20240102_ch001.tsv", price="17000", symbol="TXFA4",
            time="08:45:00.000001"):
    return (seq, source, "20240102", symbol, price, qty, match, time)


def close(a, b, tol=1e-6):
    return all(math.isclose(x, y, abs_tol=tol) for x, y in zip(a, b, strict=True))


# Deduplication and quarantine -------------------------------------------------

def test_dedup_keeps_largest_quantity_then_earliest_line(spark):
    rows = [raw_row(0, "a", "9"), raw_row(1, "a", "2"), raw_row(2, "b", "3"), raw_row(3, "b", "3"),
            raw_row(4, "c", "1"), raw_row(5, "c", "4"),
            # The same mark in another file is another match.
            raw_row(6, "a", "1", source="2024/20240102_ch002.tsv"),
            # A NULL mark cannot be deduplicated and is dropped.
            raw_row(7, None, "5")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = sorted(r["seq"] for r in T.dedup_matches(raw).collect())
    assert kept == [0, 2, 5, 6]
    again = sorted(r["seq"] for r in T.dedup_matches(T.dedup_matches(raw)
                                                        .withColumn("trade_date", F.lit("20240102")))
                   .collect())
    assert again == kept


def test_a_broken_row_rejects_its_whole_file(spark):
    good = "2024/20240102_ch001.tsv"
    bad = "2024/20240102_ch002.tsv"
    rows = [raw_row(0, "1", "1", source=good), raw_row(1, "2", "2", source=good),
            raw_row(2, "1", "1", source=bad), raw_row(3, "2", "1", source=bad, price="bad"),
            raw_row(4, "3", "1", source=bad, time="08:45:01")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    trades = T.clean_exchange_ticks(raw).collect()
    assert sorted(r["seq"] for r in trades) == [0, 1]
    q = T.quarantine_bad_files(raw).collect()
    assert len(q) == 1
    row = q[0].asDict()
    assert row["source"] == bad
    assert (row["total_rows"], row["bad_rows"], row["bad_price"], row["bad_time"]) == (3, 2, 1, 1)


def test_clean_parses_types_and_normalises_symbols(spark):
    rows = [raw_row(0, "1", "3", symbol=" TXFA4    ", price="17000.5", time="08:45:00.123")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    r = T.clean_exchange_ticks(raw).collect()[0]
    assert r["symbol"] == "TXFA4"
    assert r["price"] == Decimal("17000.5000")
    assert r["quantity"] == 3
    assert r["ts"] == dt.datetime(2024, 1, 2, 8, 45, 0, 123000)


# Symbols ----------------------------------------------------------------------

def test_symbol_filters(spark):
    df = spark.createDataFrame([("TXFA4     ",), ("MXFA4",), ("TXFA4/B4",), ("TEFA4",), (" TXFB4",)], "s string")
    got = {r["n"]: (r["w"], r["b"]) for r in df.select(
        normalize_symbol("s").alias("n"), keep_for_windows(normalize_symbol("s")).alias("w"),
        has_index_prefix(normalize_symbol("s")).alias("b")).collect()}
    assert got == {"TXFA4": (True, True), "MXFA4": (True, True), "TXFA4_B4": (False, True),
                   "TEFA4": (False, False), "TXFB4": (True, True)}


# Windows and labels -----------------------------------------------------------

def _trades(spark, ticks, source="2024/20240102_ch001.tsv", symbol="TXFA4"):
    rows = [(i, source, symbol, dt.datetime(2024, 1, 2, *t), Decimal(p), 1)
            for i, (t, p) in enumerate(ticks)]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def test_window_start_is_aligned_to_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 8, 45, 49, 900000),)], "ts timestamp_ntz")
    start = df.select(W.window_start("ts", 50).alias("w")).collect()[0]["w"]
    assert start == dt.datetime(2024, 1, 2, 8, 45, 0)
    with pytest.raises(ValueError):
        W.window_start("ts", 7)


def test_labels_use_next_adjacent_window_and_drop_gaps_and_last(spark):
    trades = _trades(spark, [((8, 45, 0), "100"), ((8, 45, 49), "101"), ((8, 45, 50), "106"),
                             ((8, 46, 40), "111"), ((8, 48, 20), "200")])
    got = {r["sample_id"]: r["label"] for r in W.label_time_windows(trades).collect()}
    assert got == {"TXFA4_20240102_084550": "up_trend", "TXFA4_20240102_084640": "no_up_trend"}
    nxt = {r["sample_id"]: r["label"] for r in W.label_next_observed(trades).collect()}
    # Across the gap the next observed window is the one at 08:48:20.
    assert nxt["TXFA4_20240102_084820"] == "up_trend"


def test_windows_keep_files_and_contracts_apart(spark):
    a = _trades(spark, [((8, 45, 0), "100"), ((8, 45, 50), "110")])
    b = _trades(spark, [((8, 45, 0), "100"), ((8, 45, 50), "101")], source="2024/20240102_ch002.tsv")
    spread = _trades(spark, [((8, 45, 0), "1"), ((8, 45, 50), "50")], symbol="TXFA4_B4")
    got = sorted((r["source"], r["label"]) for r in W.label_time_windows(a.union(b).union(spread)).collect())
    assert got == [("2024/20240102_ch001.tsv", "up_trend"), ("2024/20240102_ch002.tsv", "no_up_trend")]


# Encoders ---------------------------------------------------------------------

def _arrays(spark, *series):
    return spark.createDataFrame([(list(map(float, s)),) for s in series], "v array<double>")


def test_standardize_sample_uses_population_deviation(spark):
    df = spark.createDataFrame([("s", "a", [1.0, 3.0], [5.0, 5.0])],
                               "source string, sample_id string, price array<double>, quantity array<double>")
    feats = E.standardize_sample(df).collect()[0]["features"]
    assert close(feats, [-1.0, 1.0, 0.0, 0.0])


# Splits -----------------------------------------------------------------------


def test_split_by_contract_holds_out_a_fifth(spark):
    ts = dt.datetime(2024, 1, 2, 9, 0)
    rows = [("TXFA4", i, ts, "up_trend") for i in range(11)] + [("MXFA4", i, ts, "no_up_trend") for i in range(4)]
    blocks = spark.createDataFrame(rows, "symbol string, block_no long, first_ts timestamp_ntz, label string")
    counts = {(r["symbol"], r["split"]): r["count"]
              for r in B.split_by_contract(blocks).groupBy("symbol", "split").count().collect()}
    assert counts == {("TXFA4", "val"): 2, ("TXFA4", "train"): 9, ("MXFA4", "train"): 4}


# Profit -----------------------------------------------------------------------

SIGNAL_SCHEMA = "signal_id long, run_name string, sample_name string, prediction string"
OUTCOME_SCHEMA = "sample_name string, if_trade decimal(18,4)"


def _signals(spark):
    names = [f"TXFA4_20240102_0900{s:02d}" for s in range(5)]
    rows = [(i, "run", n, "Do action") for i, n in enumerate(names)]
    rows += [(10, "run", names[1], "Do action"),                      # repeated row
             (11, "run", "TXFA4_20240102_091000", "Do action "),      # trailing space: not traded
             (12, "run", "MXFA4_20240102_090000", "Do action"),       # other product: not traded
             (13, "run", "TXFA4_20240102_092000", "Do action"),       # no outcome row
             (14, "run", "TXFA4_20240102_093000.png", "Do action"),   # null outcome, image name
             (15, "idle", names[0], "No Action")]
    outcomes = [(n, Decimal(p)) for n, p in zip(names, ["-10", "4", "-3", "12", "0"], strict=True)]
    outcomes += [("TXFA4_20240102_093000", None), ("TXFA4_20240102_091000", Decimal(50))]
    return spark.createDataFrame(rows, SIGNAL_SCHEMA), spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def test_profit_win_rate_and_drawdown(spark):
    signals, outcomes = _signals(spark)
    rep = {r["run_name"]: r.asDict() for r in P.profit_report(signals, outcomes).collect()}
    run = rep["run"]
    assert (run["n_trades"], float(run["profit"]), run["win_rate"], float(run["max_drawdown"]),
            run["n_missing"]) == (5, 600.0, 0.4, 600.0, 2)
    idle = rep["idle"]
    assert (idle["n_trades"], float(idle["profit"]), idle["win_rate"], idle["max_drawdown"]) == (0, 0.0, None, None)


def test_drawdown_from_a_zero_peak(spark):
    signals, outcomes = _signals(spark)
    trades = P.attach_outcomes(P.kept_signals(signals), outcomes)
    row = P.drawdown_by_time(trades).collect()[0]
    assert float(row["max_drawdown"]) == 2000.0
    curve = [float(r["cum_pnl"]) for r in P.equity_curve(trades).orderBy("trade_index").collect()]
    assert curve == [-2000.0, -1200.0, -1800.0, 600.0, 600.0]


def test_missing_outcomes_say_why(spark):
    signals, outcomes = _signals(spark)
    got = {r["sample_name"]: r["reason"] for r in P.missing_outcomes(P.kept_signals(signals), outcomes).collect()}
    assert got == {"TXFA4_20240102_092000": "absent", "TXFA4_20240102_093000": "null"}


# Trade logs -------------------------------------------------------------------

LOG_SCHEMA = "row_id long, log_name string, trade_no long, type string, date_time string, price_twd decimal(18,2)"


def test_round_trips_pair_first_rows_in_file_order(spark):
    rows = [(1, "L", 1, "Exit Long", "2024-01-02 09:01:30", Decimal("17010")),
            (2, "L", 1, "Entry Long", "2024-01-02 09:00:00", Decimal("17000")),
            (3, "L", 1, "Exit Long", "2024-01-02 09:00:30", Decimal("17099")),
            (4, "L", 2, "Entry Short", "2024-01-02 10:00:00", Decimal("17050")),
            (5, "L", 2, "Exit Short", "n/a", Decimal("17020")),
            (6, "L", 3, "Entry Long", "2024-01-02 11:00:00", Decimal("17000")),
            (7, "L", 4, "exit long", "2024-01-02 11:00:00", Decimal("17000"))]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r["trade_no"]: (r["price_diff"], r["duration_minutes"]) for r in TR.round_trips(log).collect()}
    assert got[1] == (Decimal("10.00"), 1.5)
    assert got[2] == (Decimal("-30.00"), None)
    assert got[3] == (None, None)
    # A lower-case exit does not contain 'Exit': no side is found.
    assert got[4] == (None, None)
    missing = {r["trade_no"]: r["missing"] for r in TR.unmatched_trades(log).collect()}
    assert missing == {3: "exit", 4: "both"}


def test_histogram_bins_are_left_closed_with_a_closed_last_bin(spark):
    values = [-100.0, -0.5, 0.0, 99.0, 100.0, 100.5, None]
    trips = spark.createDataFrame([("L", i, v, None) for i, v in enumerate(values)],
                                  "log_name string, trade_no long, price_diff double, duration_minutes double")
    hist = TR.histograms(trips)
    counts = {r["bin"]: r["count"] for r in hist.where("measure = 'price_diff' AND count > 0").collect()}
    assert counts == {0: 1, 99: 1, 100: 1, 199: 2}
    assert hist.where("measure = 'price_diff'").count() == 200
    assert hist.where("measure = 'duration'").count() == 400


# Scores -----------------------------------------------------------------------

def _scores(spark):
    pairs = [(1, .9), (1, .6), (0, .6), (1, .4), (0, .2), (0, .1)]
    rows = [("r", 1, "val", f"s{i}", "up_trend" if y else ("no_trend" if i % 2 else "no_up_trend"),
             [0.0, math.log(p / (1 - p))]) for i, (y, p) in enumerate(pairs)]
    rows += [("r", 1, "val", "bad1", None, [0.0, 1.0]), ("r", 1, "val", "bad2", "up_trend", None)]
    schema = "run_name string, epoch int, split string, sample_id string, label string, logits array<double>"
    return M.usable_scores(spark.createDataFrame(rows, schema))


def test_auc_and_losses(spark):
    usable = _scores(spark)
    assert math.isclose(M.roc_auc(usable).collect()[0]["auc"], 5 / 6, abs_tol=1e-9)
    loss = M.weighted_cross_entropy(usable).collect()[0]
    assert math.isclose(loss["loss"], 0.462879, abs_tol=1e-6)
    assert math.isclose(loss["weighted_loss"], 0.491647, abs_tol=1e-6)
    for bins in (1, 4, 1000):
        approx = M.approx_auc(usable, bins=bins).collect()[0]["auc"]
        assert math.isclose(approx, 5 / 6, abs_tol=1e-9)


def test_confusion_accuracy_and_precision(spark):
    usable = _scores(spark)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion_matrix(usable).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    acc = M.accuracy(usable).collect()[0]
    assert math.isclose(acc["acc_argmax_pct"], 200 / 3, abs_tol=1e-6)
    precs = [r["precision"] for r in M.precision_by_class(usable).orderBy("class_index").collect()]
    assert close(precs, [2 / 3, 2 / 3])
    ev = M.evaluate(usable).collect()[0]
    assert (ev["n"], ev["tn"], ev["fp"], ev["fn"], ev["tp"]) == (6, 2, 1, 1, 2)


def test_precision_of_a_class_never_predicted_is_zero(spark):
    rows = [("r", 1, "val", "a", "up_trend", [1.0, 0.0]), ("r", 1, "val", "b", "no_up_trend", [2.0, 0.0])]
    schema = "run_name string, epoch int, split string, sample_id string, label string, logits array<double>"
    usable = M.usable_scores(spark.createDataFrame(rows, schema))
    precs = {r["class_index"]: r["precision"] for r in M.precision_by_class(usable).collect()}
    assert precs == {0: 0.5, 1: 0.0}
    assert M.roc_auc(usable).collect()[0]["auc"] == 1.0


# Tick blocks --------------------------------------------------------------------

def test_tick_blocks_label_by_next_block_and_drop_the_tail(spark):
    t0 = dt.datetime(2024, 1, 2, 9, 0, 0)
    # Block 0 is up (block 1 ends at 106, 6 above 100); block 1 is not (block 2
    # ends at 109, exactly 5 above 104); block 2 has no successor; the tail is short.
    ticks = [(1, 0, "100"), (2, 0, "101"), (3, 1, "99"),        # two ticks share a time
             (4, 2, "104"), (5, 3, "103"), (6, 4, "106"),
             (7, 5, "100"), (8, 6, "100"), (9, 7, "109"),
             (10, 8, "90"), (11, 9, "91")]
    rows = [(seq, "2024/20240102_ch001.tsv", "TXFA4_B4", t0 + dt.timedelta(seconds=s), Decimal(p), 1)
            for seq, s, p in ticks]
    # Another contract with one full block only: nothing to label it by.
    rows += [(20 + i, "2024/20240102_ch001.tsv", "MXFA4", t0, Decimal("5"), 1) for i in range(3)]
    rows += [(30, "2024/20240102_ch001.tsv", "TEFA4", t0, Decimal("1"), 1)]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    got = {r["block_no"]: (r["sample_id"], r["label"], float(r["first_price"]), float(r["last_price"]))
           for r in B.label_tick_blocks(trades, n=3).collect()}
    assert got == {0: ("TXFA4_B4_20240102_090002_0", "up_trend", 100.0, 99.0),
                   1: ("TXFA4_B4_20240102_090005_1", "no_up_trend", 104.0, 106.0)}


def test_forward_outcomes_and_gaps(spark):
    trades = _trades(spark, [((8, 45, 0), "100"), ((8, 45, 49), "101"), ((8, 45, 50), "106"),
                             ((8, 46, 40), "111"), ((8, 48, 20), "200")])
    points = {r["sample_id"]: float(r["if_trade"]) for r in W.forward_outcomes(trades).collect()}
    assert points == {"TXFA4_20240102_084550": 5.0, "TXFA4_20240102_084640": 5.0}
    gaps = {r["sample_id"]: r["gap_seconds"] for r in W.label_next_observed(trades).collect()}
    assert gaps == {"TXFA4_20240102_084550": 0, "TXFA4_20240102_084640": 0, "TXFA4_20240102_084820": 50}
