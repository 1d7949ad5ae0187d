"""Signals to trades, and the profit, win rate and drawdown they give.

A signal file row names a sample (``<contract>_<yyyyMMdd_HHmmss>``, image
runs append ``.png``) and a prediction. Only rows predicting exactly
``'Do action'`` on the chosen contract prefix are traded, a repeated
``(run, sample)`` once. Each trade earns the sample's outcome in points,
worth ``multiplier`` (200) each. Running profit and drawdown follow the
trades in sample-name order, as the signal files are written, computed with
the chunked scan so one large run is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import DO_ACTION, name_contract, name_time, strip_png
from tickframe.operators.scan import running_peak

POINT_VALUE = 200
MONEY = "decimal(38,4)"


def kept_signals(signals: DataFrame, prefix: str = "TXF", action: str = DO_ACTION) -> DataFrame:
    """Distinct ``(run_name, sample_name)`` of traded signals, names without '.png' or '.csv'."""
    stem = F.regexp_replace("sample_name", r"\.(png|csv)$", "")
    named = signals.select("run_name", stem.alias("sample_name"), "prediction")
    return (named.where((F.col("prediction") == action) & F.col("sample_name").startswith(prefix))
                 .select("run_name", "sample_name").distinct())


def attach_outcomes(kept: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kept signals with a non-null outcome, matched exactly on the name."""
    o = outcomes.where(F.col("if_trade").isNotNull()).select("sample_name", "if_trade")
    return kept.join(o, "sample_name", "inner").select("run_name", "sample_name", "if_trade")


def missing_outcomes(kept: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kept signals without a usable outcome: 'absent' or 'null'."""
    o = outcomes.select("sample_name", F.lit(True).alias("_present"), "if_trade")
    j = kept.join(o, "sample_name", "left")
    reason = F.when(F.col("_present").isNull(), F.lit("absent")).when(F.col("if_trade").isNull(),
                                                                     F.lit("null"))
    return j.where(reason.isNotNull()).select("run_name", "sample_name", reason.alias("reason"))


def equity_curve(trades: DataFrame, multiplier: int = POINT_VALUE, order: Sequence[str] = ("sample_name",)) -> DataFrame:
    """Trades in name order with per-trade profit, running profit and drawdown.

    ``order`` must tell a run's trades apart. The peak starts at the first running value (a first loss is no drawdown).
    """
    pnl = (F.col("if_trade") * F.lit(multiplier)).cast(MONEY)
    curve = running_peak(trades.withColumn("pnl", pnl), ["run_name"], order,
                         F.col("pnl"), index="trade_index")
    return curve.select("run_name", F.col("trade_index").cast("bigint").alias("trade_index"),
                        "sample_name", "pnl",
                        F.col("cum").cast(MONEY).alias("cum_pnl"),
                        F.col("drawdown").cast(MONEY).alias("drawdown"))


def curve_figures(curve: DataFrame) -> DataFrame:
    """Trades, profit, win rate and maximum drawdown of each run's ``equity_curve``."""
    return (curve.groupBy("run_name")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum("pnl").cast(MONEY).alias("profit"),
                 (F.count_if(F.col("pnl") > 0) / F.count(F.lit(1))).alias("win_rate"),
                 F.max("drawdown").cast(MONEY).alias("max_drawdown")))


def profit_report(signals: DataFrame, outcomes: DataFrame, prefix: str = "TXF",
                  multiplier: int = POINT_VALUE) -> DataFrame:
    """Per run: trades, profit, win rate, maximum drawdown and missing outcomes.

    Every run of the signal table gives a row; a run without trades has
    0 trades, 0 profit and NULL win rate and drawdown.
    """
    kept = kept_signals(signals, prefix)
    trades = attach_outcomes(kept, outcomes)
    per_run = curve_figures(equity_curve(trades, multiplier))
    missing = missing_outcomes(kept, outcomes).groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_missing"))
    runs = signals.select("run_name").distinct()
    return (runs.join(per_run, "run_name", "left").join(missing, "run_name", "left")
            .select("run_name",
                    F.coalesce(F.col("n_trades"), F.lit(0)).cast("bigint").alias("n_trades"),
                    F.coalesce(F.col("profit"), F.lit(0)).cast(MONEY).alias("profit"),
                    "win_rate",
                    F.col("max_drawdown").cast(MONEY).alias("max_drawdown"),
                    F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing")))


def drawdown_by_time(trades: DataFrame, multiplier: int = POINT_VALUE) -> DataFrame:
    """Maximum drawdown with trades in time order and the peak starting at zero."""
    t = trades.withColumn("_t", name_time("sample_name"))
    curve = running_peak(t, ["run_name"], ["_t", "sample_name"], F.col("if_trade"),
                         initial_peak=F.lit(0))
    return (curve.groupBy("run_name")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 (F.max("drawdown") * F.lit(multiplier)).cast(MONEY).alias("max_drawdown"),
                 (F.sum("if_trade") * F.lit(multiplier)).cast(MONEY).alias("final_profit")))


def profit_by_contract(trades: DataFrame, multiplier: int = POINT_VALUE) -> DataFrame:
    """Trades, profit and win rate per run and contract."""
    return (trades.withColumn("contract", name_contract("sample_name"))
            .groupBy("run_name", "contract")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 (F.sum("if_trade") * F.lit(multiplier)).cast(MONEY).alias("profit"),
                 (F.count_if(F.col("if_trade") > 0) / F.count(F.lit(1))).alias("win_rate")))


def profit_by_day(trades: DataFrame, multiplier: int = POINT_VALUE) -> DataFrame:
    """Daily trades and profit per run, with the cumulative profit over days.

    The running sum is over one row per run and day, so it stays small.
    """
    from pyspark.sql import Window
    daily = (trades.withColumn("trade_day", F.to_date(name_time("sample_name")))
             .groupBy("run_name", "trade_day")
             .agg(F.count(F.lit(1)).alias("n_trades"),
                  (F.sum("if_trade") * F.lit(multiplier)).cast(MONEY).alias("profit")))
    w = (Window.partitionBy("run_name").orderBy("trade_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cum_profit", F.sum("profit").over(w).cast(MONEY))


def validate_signals(signals: DataFrame, quarantine: bool = False) -> DataFrame:
    """Per run: rows, allowed and other predictions, repeats and conflicts.

    With ``quarantine=True`` return instead the rows whose prediction is
    neither allowed action.
    """
    from tickframe.functions.columns import NO_ACTION
    allowed = F.col("prediction").isin(DO_ACTION, NO_ACTION)
    if quarantine:
        return signals.where(~allowed)
    per_row = signals.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == DO_ACTION).alias("n_act"),
        F.count_if(F.col("prediction") == NO_ACTION).alias("n_no"),
        F.count_if(~allowed).alias("n_other"))
    repeats = (signals.groupBy("run_name", "sample_name", "prediction").count()
               .groupBy("run_name").agg(F.sum(F.col("count") - 1).alias("n_repeated")))
    conflicts = (signals.groupBy("run_name", strip_png("sample_name").alias("stem"))
                 .agg(F.count_distinct("prediction").alias("k"))
                 .groupBy("run_name").agg(F.count_if(F.col("k") > 1).alias("n_conflict")))
    return (per_row.join(repeats, "run_name", "inner").join(conflicts, "run_name", "inner")
            .select("run_name", "n_rows", "n_act", "n_no", "n_other",
                    F.col("n_repeated").cast("bigint").alias("n_repeated"), "n_conflict"))


def parse_sample_names(signals: DataFrame) -> DataFrame:
    """Stem, contract and window time of each signal's sample name."""
    stem = strip_png("sample_name")
    return signals.select("signal_id", stem.alias("stem"), name_contract(stem).alias("contract"),
                          name_time(stem).alias("window_end"))
