"""Votes, tuned thresholds, luck, strategy accounts, prices on offer and lines of day files, checked on small rows made up for the tests."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.plans import strategies, trading
from tickframe.operators.ticks import clean_with_quarantine

DAY = dt.datetime(2024, 1, 2, 9)


def test_a_run_votes_once_on_each_sample(spark):
    rows = [("a", "S1", "Do action"), ("a", "S1.png", "No Action"), ("b", "S1", "do action"), ("c", "S1.png", "Do action"),
            ("a", "S2", "Do action"), ("b", "S2", "No Action"), ("a", "S3.png.png", "Do action")]
    got = trading.majority_signals(spark.createDataFrame(rows, "run_name string, sample_name string, prediction string"))
    assert {tuple(r) for r in got.select("sample_name", "n_runs", "n_votes", "prediction").collect()} == {
        ("S1", 3, 2, "Do action"), ("S2", 2, 1, "No Action"), ("S3.png", 1, 1, "Do action")}


def test_thresholds_below_a_probability(spark):
    close = [k / 100 + d for k in range(101) for d in (-1e-9, -1e-17, 0, 1e-17, 1e-9) if 0 <= k / 100 + d <= 1] + [0.07 * 3, 0.1 + 0.2, 0.57 + 1e-16]
    got = spark.createDataFrame([(p,) for p in close], "p double").select("p", trading.steps_below(F.col("p")).alias("n")).collect()
    for p, n in got:
        assert n == sum(k / 100 < p for k in range(1, 100)), p


def test_luck_against_all_sets(spark):
    rng = random.Random(3)
    runs = {"mixed": ([rng.randrange(-40, 40) / 4 for _ in range(12)], 4), "ties": ([1, 1, 1, 0, 0, 0, 0], 3), "all": ([5, -3, 2], 3), "none": ([5, -3], 0)}
    rows = [(run, Decimal(str(p)), int(i < n)) for run, (points, n) in runs.items() for i, p in enumerate(points)]
    candidates = spark.createDataFrame(rows, "run_name string, if_trade decimal(18,4), traded int")
    got = {r["run_name"]: r for r in trading.luck_of_trades(candidates).collect()}
    for run, (points, n) in runs.items():
        sums = [sum(s) for s in itertools.combinations(points, n)]
        r = got[run]
        assert (r["n_candidates"], r["n_trades"], float(r["points"])) == (len(points), n, sum(points[:n]))
        if n:
            assert abs(r["p_luck"] - sum(s >= sum(points[:n]) for s in sums) / len(sums)) < 0.02
            assert abs(r["expected_points"] - n * sum(points) / len(points)) < 1e-9
        else:
            assert r["p_luck"] is None and r["expected_points"] is None
    assert got["all"]["p_luck"] == 1
    again = trading.luck_of_trades(candidates.orderBy(F.desc("if_trade"))).collect()
    assert {r["run_name"]: r for r in again} == got


def test_trades_held_at_once(spark):
    def at(minutes):
        return DAY + dt.timedelta(minutes=minutes)
    trips = [("a", 1, at(0), at(10), 5), ("a", 2, at(5), at(15), -7), ("a", 3, at(10), at(20), 1), ("a", 4, at(12), at(12), 2), ("b", 1, at(6), at(7), 3),
             ("b", 2, at(1), None, None), ("c", 1, None, None, None)]
    got = strategies.strategy_profit(spark.createDataFrame(trips, "log_name string, trade_no long, entry_ts timestamp_ntz, exit_ts timestamp_ntz, points int")
                                     .withColumn("points", F.col("points").cast("decimal(19,2)")))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 4, 0, Decimal(1), 0.75, Decimal(7), 2), ("b", 1, 1, Decimal(3), 1.0, Decimal(0), 1), ("c", 0, 1, Decimal(0), None, None, 0),
        (None, 5, 2, Decimal(4), 0.8, Decimal(7), 3)}


def test_prices_on_offer(spark):
    market = spark.createDataFrame([("TXFB4", DAY, 100), ("TXFB4", DAY + dt.timedelta(seconds=59.9), 104), ("TXFC4", DAY, 110), ("TXFB4", DAY + dt.timedelta(seconds=60), 1)],
                                   "symbol string, ts timestamp_ntz, price int").withColumn("price", F.col("price").cast("decimal(18,4)"))
    rows = [(1, DAY, "102", "offered", 0), (2, DAY, "104", "offered", 0), (3, DAY + dt.timedelta(seconds=30), "106.5", "not offered", 2.5), (4, DAY, "99", "not offered", 1),
            (5, DAY, None, "unreadable", None), (6, None, "102", "unreadable", None), (7, DAY + dt.timedelta(hours=1), "102", "no trades", None)]
    log = spark.createDataFrame([(n, "log", 1, ts, price and Decimal(price)) for n, ts, price, *_ in rows],
                                "row_id long, log_name string, trade_no long, ts timestamp_ntz, price_twd decimal(18,2)")
    got = {r["row_id"]: (r["status"], None if r["off_by"] is None else float(r["off_by"])) for r in strategies.check_prices(log, market).collect()}
    assert got == {n: (status, away) for n, _, _, status, away in rows}


def test_consensus_writes_sorted_signals_and_a_report(spark, sf001, tmp_path):
    rows = trading.consensus_backtest(spark, sf001, str(tmp_path)).collect()
    lines = (tmp_path / "signals" / "consensus.csv").read_text().splitlines()
    assert lines == ["Futures's ID _ Timestamp,Prediction"] + sorted(f"{r['sample_name']},{r['prediction']}" for r in rows)
    traded = [r["if_trade"] for r in rows if r["prediction"] == "Do action" and r["sample_name"].startswith("TXF") and r["if_trade"] is not None]
    report = spark.read.option("header", True).csv(str(tmp_path / "report")).first()
    assert int(report["n_trades"]) == len(traded) and float(report["profit"]) == float(200 * sum(traded))


def test_marks_are_thinned_out_before_the_shuffle(spark):
    rows = [(n, f"{n % 2}.tsv", "20240102", "TXFB4", "100", str(n % 7), str(n % 50), "09:00:00.5") for n in range(400)]
    raw = spark.createDataFrame(rows, "seq long, source string, trade_date string, symbol string, price string, quantity string, match_id string, trade_time string")
    found, _ = clean_with_quarantine(raw, many_parts=True)
    best = {}
    for n, source, *_, quantity, mark, _ in rows:
        best[source, mark] = min(best.get((source, mark), (0, n)), (-int(quantity), n))
    assert sorted(r["seq"] for r in found.collect()) == sorted(n for _, n in best.values())
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in plan and "REPARTITION" not in found._jdf.queryExecution().executedPlan().toString()
