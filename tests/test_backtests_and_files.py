"""Fills, confirmed trips, held-out days and the writers that name their files, checked on small rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.oracle import diff, duck
from tickframe.operators.spans import events_in_spans
from tickframe.plans import backtests, sequences, signals

DAY = dt.datetime(2024, 1, 2, 9)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def test_events_in_spans_against_all_pairs(spark):
    rng = random.Random(4)
    spans = [(k, rng.choice("ab"), at(rng.randrange(-300, 300))) for k in range(60)] + [(60, "a", None)]
    events = [(k, rng.choice("abc"), at(rng.randrange(-3000, 3000) / 10)) for k in range(300)] + [(300, "a", None)]
    got = events_in_spans(spark.createDataFrame(spans, "span int, key string, span_start timestamp_ntz"),
                          spark.createDataFrame(events, "event int, key string, at timestamp_ntz"), 50, ["key"])
    want = {(s[0], e[0]) for s in spans for e in events if s[1] == e[1] and s[2] and e[2] and s[2] <= e[2] < s[2] + dt.timedelta(seconds=50)}
    rows = [(r["span"], r["event"]) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_fills_of_empty_and_single_trade_spans(spark):
    trades = [(1, "TXFB4", at(-50), 10), (2, "TXFB4", at(-0.5), 11), (3, "TXFB4", at(-0.5), 12), (4, "TXFB4", at(0), 13), (5, "TXFB4", at(49.9), 14),
              (6, "TXFB4", at(50), 15), (7, "TXFB4_C4", at(0), 99)]
    market = spark.createDataFrame(trades, "seq long, symbol string, ts timestamp_ntz, price int").withColumn("price", F.col("price").cast("decimal(18,4)"))
    names = {"TXFB4_20240102_090000": (12, 13, 14, 1), "TXFB4_20240102_090050": (14, 15, 15, 0), "TXFB4_20240102_090200": (None,) * 4,
             "TXFB4/C4_20240102_090000": (None, 99, 99, 0), "TXFB4": (None,) * 4, "TXFC4_20240102_090000": (None,) * 4}
    kept = spark.createDataFrame([("run", n) for n in names], "run_name string, sample_name string")
    got = {r["sample_name"]: tuple(r)[2:] for r in backtests.fill_prices(kept, market).collect()}
    assert got == names


def test_held_out_days(spark):
    def windows(days):
        return spark.createDataFrame([(DAY + dt.timedelta(days=d),) for d in range(days) for _ in range(2)], "window_start timestamp_ntz")
    for days, late in ((1, 0), (2, 1), (9, 1), (10, 2), (15, 3)):
        found = backtests.last_days(windows(days))
        assert found == [(DAY + dt.timedelta(days=d)).date() for d in range(days - late, days)]


def test_out_of_time_backtest_writes_model_signals_and_report(spark, sf001, tmp_path):
    root = str(tmp_path / "out")
    got = backtests.out_of_time_backtest(spark, sf001, root)
    rows = got.collect()
    assert rows and all((r["p_up"] > 0.5) == (r["action"] == "Do action") and 0 <= r["p_up"] <= 1 for r in rows)
    assert spark.read.option("header", True).csv(f"{root}/signals").count() == len(rows)
    bought = sorted((r["sample_id"], r["source"], r["if_trade"]) for r in rows if r["action"] == "Do action" and r["symbol"].startswith("TXF"))
    report = spark.read.option("header", True).csv(f"{root}/report").first()
    running, peak, fall = 0, None, 0
    for _, _, points in bought:
        running += 200 * points
        peak = running if peak is None else max(peak, running)
        fall = max(fall, peak - running)
    assert (int(report["n_trades"]), float(report["profit"]), float(report["max_drawdown"])) == (len(bought), float(running), float(fall))


def test_split_folders_of_small_blocks(spark, sf001, tmp_path):
    root = str(tmp_path / "folders")
    got = sequences.write_split_folders(spark, sf001, root, n=400)
    assert got.count() > 400 and diff(got, duck(sf001), sequences.split_folders_sql(400)) is None
    written = list((tmp_path / "folders").glob("*/*/*/*.csv"))
    blocks = got.select("year", "split", "label", "sample_id").distinct().collect()
    assert sorted("/".join(map(str, r)) + ".csv" for r in blocks) == sorted(str(f.relative_to(root)) for f in written)
    assert {len(f.read_text().splitlines()) for f in written} == {401}
    assert written[0].read_text().startswith("Price,Quantity\n")


def test_first_rows_of_small_files(spark, tmp_path):
    texts = {"A/A_1": "line,if_trade\n1,2.5\n2,1\n", "A/A_2": "line,if_trade\r\n1,\r\n2,1\r\n", "B/B_1": "line,if_trade\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    got = {f"{r['contract']}/{r['sample_name']}": r["if_trade"] for r in signals.outcomes_in_files(spark, str(tmp_path)).collect()}
    assert {k: v and float(v) for k, v in got.items()} == {"A/A_1": 2.5, "A/A_2": None, "B/B_1": None}


def test_many_small_files_need_few_tasks(spark, tmp_path):
    (tmp_path / "A").mkdir()
    for k in range(600):
        (tmp_path / f"A/A_{k}.csv").write_text(f"line,if_trade\n1,{k}\n" if k else "")
    found = signals.outcomes_in_files(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(int(r["if_trade"]) for r in found.collect()) == list(range(1, 600))
