"""Jobs that trade signals on recorded trades, on strategy logs, and on days that a model has never seen."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import DO_ACTION, NO_ACTION, name_contract, name_time
from tickframe.operators import models as M
from tickframe.operators import profit as P
from tickframe.operators import windows as W
from tickframe.operators.features import describe_windows
from tickframe.operators.spans import events_in_spans
from tickframe.operators.trades import long_trips
from tickframe.plans.market import TRADES_CTE, stored_trades, trades
from tickframe.plans.tradelog import TIMES_CTE
from tickframe.sources.files import write_report_csv
from tickframe.sources.interim import scratch_path, stored
from tickframe.sources.tables import trade_log, trade_signals

SAMPLE_SECONDS = 50


def _before(seconds: int) -> F.Column:
    return F.expr(f"INTERVAL {seconds} SECONDS")


def fill_prices(kept: DataFrame, market: DataFrame, seconds: int = SAMPLE_SECONDS) -> DataFrame:
    """The prices around each signal of ``kept`` (``run_name``, ``sample_name``) in the trades of ``market``.

    Samples end on whole seconds. So trades are first summed up to the first and last price of each contract and second;
    these few rows, not the trades, meet the distinct ends of samples. One row per signal, with nulls where nothing traded.
    """
    ends = kept.select("run_name", "sample_name", F.translate(name_contract("sample_name"), "/", "_").alias("contract"), name_time("sample_name").alias("sample_end"))
    per_second = (market.groupBy(F.col("symbol").alias("contract"), F.date_trunc("SECOND", "ts").cast("timestamp_ntz").alias("at"))
                  .agg(F.min(F.struct("ts", "seq", "price"))["price"].alias("first_price"), F.max(F.struct("ts", "seq", "price"))["price"].alias("last_price")))
    spans = ends.select("contract", "sample_end").distinct().withColumn("span_start", F.col("sample_end") - _before(seconds))
    met = events_in_spans(spans, per_second, 2 * seconds, ["contract"])
    before, after = (F.when(c, F.col("at")) for c in (F.col("at") < F.col("sample_end"), F.col("at") >= F.col("sample_end")))
    prices = met.groupBy("contract", "sample_end").agg(
        F.max_by("last_price", before).alias("decision_price"), F.min_by("first_price", after).alias("entry_price"), F.max_by("last_price", after).alias("exit_price"))
    return (ends.join(prices, ["contract", "sample_end"], "left")
            .select("run_name", "sample_name", "decision_price", "entry_price", "exit_price", (F.col("exit_price") - F.col("entry_price")).alias("points")))


def backtest_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run's signals could really have been bought and sold for, by the recorded trades."""
    return fill_prices(P.kept_signals(trade_signals(spark, data_dir)), trades(spark, data_dir).where(F.col("symbol").startswith("TXF")))


def confirmed_trips(trips: DataFrame, kept: DataFrame, seconds: int = SAMPLE_SECONDS) -> DataFrame:
    """Trips per run and log that one of the run's signals confirms: ``run_name``, ``log_name``, ``n_confirmed``, ``sum_confirmed``.

    Trips are summed up per entry time first, and a run's signals are times without contracts; each trip counts once.
    """
    entries = trips.groupBy("log_name", F.col("entry_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum("price_diff").alias("total"))
    signals = kept.select("run_name", name_time("sample_name").alias("span_start")).distinct()
    once = events_in_spans(signals, entries, seconds).groupBy("run_name", "log_name", "at").agg(F.max("n").alias("n"), F.max("total").alias("total"))
    return once.groupBy("run_name", "log_name").agg(F.sum("n").alias("n_confirmed"), F.sum("total").alias("sum_confirmed"))


def filter_strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each strategy's long trades do better when a run signals an up-trend at their entry; one row per run and log."""
    log, signals = trade_log(spark, data_dir), trade_signals(spark, data_dir)
    trips = long_trips(log)
    per_log = trips.groupBy("log_name").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("price_diff").alias("total"))
    logs = log.select("log_name").distinct().join(per_log, "log_name", "left")
    pairs = signals.select("run_name").distinct().crossJoin(logs)  # names only: these pairs are the report
    found = pairs.join(confirmed_trips(trips, P.kept_signals(signals)), ["run_name", "log_name"], "left")
    zero = F.lit(0).cast("bigint")
    return found.select("run_name", "log_name", F.coalesce("n_trips", zero).alias("n_trips"), F.coalesce("n_confirmed", zero).alias("n_confirmed"),
                        (F.col("total").cast("double") / F.col("n_trips")).alias("avg_diff"),
                        (F.col("sum_confirmed").cast("double") / F.col("n_confirmed")).alias("avg_diff_confirmed"))


def last_days(windows: DataFrame, share: float = 0.2) -> list:
    """The last ``share`` of the trading dates, at least one; none when there is a single date. One row per date reaches the driver."""
    days = sorted(r[0] for r in windows.select(F.to_date("window_start")).distinct().collect())
    return days[-max(1, int(share * len(days))):] if len(days) > 1 else []


def out_of_time_backtest(spark: SparkSession, data_dir: str, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Fit the up-trend classifier on earlier days, then signal and trade the last fifth of the days.

    Writes the fitted ``model``, the ``signals`` (CSV with header) and the profit ``report`` below ``path``. Returns
    the signals, one per held-out window. With trades on a single date there is nothing to hold out and no row.
    """
    root = path or scratch_path(spark, "out-of-time")
    market = stored_trades(spark, data_dir)
    labelled = W.label_time_windows(market, with_ticks=False)
    samples = stored(labelled.join(describe_windows(market).drop("n_ticks"), W.WINDOW_KEYS))
    held_out = last_days(samples)
    late = F.to_date("window_start").isin(held_out) if held_out else F.lit(False)
    if held_out:
        M.fit_classifier(samples.where(~late).withColumn("split", F.lit("train")), weight=1.0).save(f"{root}/model")
        scored = M.score(LogisticRegressionModel.load(f"{root}/model"), samples.where(late), threshold, keep=samples.columns)
    else:
        scored = samples.where(late).withColumn("p_up", F.lit(0.0))
    signals = stored(scored.select(
        "source", "sample_id", "symbol", "window_start", "label", "p_up", F.when(F.col("p_up") > threshold, DO_ACTION).otherwise(NO_ACTION).alias("action"),
        (F.col("next_last_price") - F.col("last_price")).alias("if_trade")))
    write_report_csv(signals, f"{root}/signals", order_by=["sample_id", "source"])
    bought = signals.where((F.col("action") == DO_ACTION) & F.col("symbol").startswith("TXF"))
    named = bought.select(F.lit("out_of_time").alias("run_name"), F.col("sample_id").alias("sample_name"), "source", "if_trade")
    write_report_csv(P.curve_figures(P.equity_curve(named, order=["sample_name", "source"])), f"{root}/report")
    return signals


# Reference SQL (DuckDB) for the jobs above.
KEPT_CTE = r"""
kept AS (
  SELECT DISTINCT run_name, regexp_replace(sample_name, '\.png$', '') AS sample_name
  FROM trade_signals WHERE prediction = 'Do action' AND sample_name LIKE 'TXF%'),
timed AS (
  SELECT *, replace(left(sample_name, length(sample_name) - 16), '/', '_') AS contract,
         try_strptime(right(sample_name, 15), '%Y%m%d_%H%M%S') AS t
  FROM kept)"""

BACKTEST_FILLS_SQL = "WITH " + TRADES_CTE + "," + KEPT_CTE + r"""
SELECT run_name, sample_name, arg_max(price, (ts, seq)) FILTER (WHERE ts < t) AS decision_price,
       arg_min(price, (ts, seq)) FILTER (WHERE ts >= t) AS entry_price,
       arg_max(price, (ts, seq)) FILTER (WHERE ts >= t) AS exit_price, exit_price - entry_price AS points
FROM timed LEFT JOIN trades ON symbol = contract AND ts >= t - INTERVAL 50 SECOND AND ts < t + INTERVAL 50 SECOND
GROUP BY 1, 2"""

FILTER_STRATEGY_TRADES_SQL = "WITH " + TIMES_CTE + "," + KEPT_CTE + r""",
firsts AS (
  SELECT log_name, trade_no, arg_min(type, row_id) FILTER (WHERE side = 'Entry') AS type,
         arg_min_null(ts, row_id) FILTER (WHERE side = 'Entry') AS entered,
         arg_min_null(price_twd, row_id) FILTER (WHERE side = 'Exit') - arg_min_null(price_twd, row_id) FILTER (WHERE side = 'Entry') AS diff
  FROM typed GROUP BY 1, 2),
trips AS (SELECT * FROM firsts WHERE diff IS NOT NULL AND entered IS NOT NULL AND contains(type, 'Long')),
marked AS (
  SELECT r.run_name, p.log_name, diff,
         EXISTS (SELECT 1 FROM timed s WHERE s.run_name = r.run_name AND s.t <= p.entered AND p.entered < s.t + INTERVAL 50 SECOND) AS confirmed
  FROM trips p, (SELECT DISTINCT run_name FROM trade_signals) r)
SELECT r.run_name, l.log_name, count(diff) AS n_trips, count(diff) FILTER (WHERE confirmed) AS n_confirmed,
       avg(CAST(diff AS DOUBLE)) AS avg_diff, avg(CAST(diff AS DOUBLE)) FILTER (WHERE confirmed) AS avg_diff_confirmed
FROM (SELECT DISTINCT run_name FROM trade_signals) r CROSS JOIN (SELECT DISTINCT log_name FROM trade_log) l
LEFT JOIN marked m ON m.run_name = r.run_name AND m.log_name = l.log_name GROUP BY 1, 2"""
