"""Jobs that decide what to trade: signal files read back, votes of several runs, tuned thresholds, and whether a result is luck."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import DO_ACTION, NO_ACTION, p_up, strip_png
from tickframe.operators import profit as P
from tickframe.plans.scoring import signal_files
from tickframe.plans.signals import PROFIT_REPORT_SQL
from tickframe.sources.files import SIGNAL_COLUMNS, write_ordered_csv, write_report_csv
from tickframe.sources.interim import scratch_path, stored
from tickframe.sources.tables import model_scores, sample_outcomes, trade_signals

#: Sets of samples drawn for each run: ``DRAWS`` in each of ``DRAW_TASKS`` tasks. The share found is off by 0.0032 at one standard deviation.
DRAWS, DRAW_TASKS = 1_000, 25
#: Thresholds tried are 1/100, 2/100 and so on, below 1.
STEPS = 100


def backtest_scored_runs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each run's test scores as a signal file, read the files back and report what trading them would have earned."""
    return P.profit_report(stored(signal_files(spark, data_dir, path)), sample_outcomes(spark, data_dir))


def majority_signals(signals: DataFrame) -> DataFrame:
    """One row per sample: the runs that list it, those that would trade it, and the action of more than half of them.

    A run has one vote on a sample, however often it lists it, and votes for trading if any of its rows does.
    """
    votes = (signals.groupBy(strip_png("sample_name").alias("sample_name"), "run_name")
             .agg(F.max((F.col("prediction") == DO_ACTION).cast("int")).alias("vote")))
    counted = votes.groupBy("sample_name").agg(F.count(F.lit(1)).alias("n_runs"), F.sum("vote").alias("n_votes"))
    return counted.withColumn("prediction", F.when(2 * F.col("n_votes") > F.col("n_runs"), DO_ACTION).otherwise(NO_ACTION))


def consensus_backtest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Let all runs vote on each sample and trade the majority's signals as if they were one run's.

    Writes ``signals/consensus.csv``, sorted by sample name, and the profit ``report`` below ``path``. Returns the
    signals with their votes and outcomes.
    """
    root = path or scratch_path(spark, "consensus")
    outcomes = sample_outcomes(spark, data_dir)
    combined = stored(majority_signals(trade_signals(spark, data_dir)).join(outcomes.select("sample_name", "if_trade"), "sample_name", "left"))
    one_run = combined.withColumn("run_name", F.lit("consensus"))
    write_ordered_csv(one_run, f"{root}/signals", "run_name", ["sample_name"], dict(zip(SIGNAL_COLUMNS, ["sample_name", "prediction"])))
    write_report_csv(P.profit_report(one_run.drop("if_trade"), outcomes), f"{root}/report")
    return combined


def steps_below(p: F.Column) -> F.Column:
    """How many of the thresholds 1/100 to 99/100 lie strictly below ``p``.

    ``p * 100`` may be rounded to either side of a whole number, so its two neighbours are compared with ``p`` itself.
    """
    near = F.floor(p * STEPS)
    exact = F.when((near + 1) / STEPS < p, near + 1).when(near / STEPS < p, near).otherwise(near - 1)
    return F.least(F.greatest(exact, F.lit(0)), F.lit(STEPS - 1)).cast("int")


def tune_trade_threshold(spark: SparkSession, data_dir: str, prefix: str = "TXF") -> DataFrame:
    """Per run: the up-trend threshold with the greatest validation profit, and what the test samples earn at it and at one half.

    Validation samples are those of the run's last epoch. Rows are summed up by the number of thresholds they pass before
    anything is compared, so what follows has at most a hundred rows per run, epoch and split. On equal profits the
    highest threshold wins; a run without usable rows gets the highest one.
    """
    scores = model_scores(spark, data_dir)
    usable = scores.where(F.col("split").isin("val", "test") & F.col("logits").isNotNull() & F.col("sample_id").startswith(prefix))
    points = sample_outcomes(spark, data_dir).where("if_trade IS NOT NULL").select(F.col("sample_name").alias("sample_id"), "if_trade")
    passed = (usable.join(points, "sample_id").select("run_name", "split", "epoch", "if_trade", steps_below(p_up("logits")).alias("passed"))
              .groupBy("run_name", "split", "epoch", "passed").agg(F.count(F.lit(1)).alias("n"), F.sum("if_trade").alias("points")))
    runs = scores.groupBy("run_name").agg(F.max("epoch").alias("last_epoch"))
    counted = (passed.join(runs, "run_name").where("passed > 0 AND (split = 'test' OR epoch = last_epoch)")
               .withColumn("step", F.explode(F.sequence(F.lit(1), "passed"))))
    sums = []
    for split in ("val", "test"):
        own = F.col("split") == split
        sums += [F.sum(F.when(own, F.col("n"))).alias(f"{split}_trades"), F.sum(F.when(own, F.col("points"))).alias(f"{split}_points")]
    by_step = counted.groupBy("run_name", "step").agg(*sums)
    grid = runs.select("run_name", F.explode(F.sequence(F.lit(1), F.lit(STEPS - 1))).alias("step")).join(by_step, ["run_name", "step"], "left")
    full = grid.select("run_name", "step", *(F.coalesce(f"{s}_trades", F.lit(0)).cast("bigint").alias(f"{s}_trades") for s in ("val", "test")),
                       *((F.coalesce(f"{s}_points", F.lit(0)) * P.POINT_VALUE).cast(P.MONEY).alias(f"{s}_profit") for s in ("val", "test")))
    best = F.struct("val_profit", "step")
    return full.groupBy("run_name").agg(
        (F.max_by("step", best) / STEPS).alias("threshold"),
        *(F.max_by(c, best).alias(c) for c in ("val_trades", "val_profit", "test_trades", "test_profit")),
        F.max(F.when(F.col("step") == STEPS // 2, F.col("test_profit"))).alias("test_profit_half"))


def _count_lucky(seed: int):
    """Draw sets of samples of one run, from how many samples have each outcome, and count those that earn as much as its trades."""
    def count(key: tuple, outcomes: pd.DataFrame) -> pd.DataFrame:
        run, task = key
        outcomes = outcomes.sort_values("units")
        draws = np.random.default_rng([seed, crc32(run.encode()), int(task)]).multivariate_hypergeometric(
            outcomes["n"].to_numpy(), int(outcomes["n_trades"].iloc[0]), size=DRAWS, method="marginals")
        lucky = (draws @ outcomes["units"].to_numpy() >= outcomes["target"].iloc[0]).sum()
        return pd.DataFrame({"run_name": [run], "lucky": [int(lucky)]})
    return count


def luck_of_trades(candidates: DataFrame, seed: int = 7) -> DataFrame:
    """Per run: how often as many of its samples, picked at random, earn at least what its trades did.

    ``candidates`` has ``run_name``, ``if_trade`` and ``traded`` (0 or 1), one row per sample that could be traded. Only the number of
    samples with each outcome matters, so the draws work on these counts: their rows grow with the price steps that
    outcomes take, not with the samples. Sums are compared as whole numbers of 1/10,000 point. ``p_luck`` is null without trades.
    """
    units = (F.col("if_trade") * 10_000).cast("bigint")
    by_outcome = stored(candidates.groupBy("run_name", units.alias("units")).agg(F.count(F.lit(1)).alias("n"), F.sum("traded").alias("taken")))
    runs = by_outcome.groupBy("run_name").agg(
        F.sum("n").alias("n_candidates"), F.sum("taken").alias("n_trades"), F.sum(F.col("units") * F.col("taken")).alias("target"),
        (F.sum(F.col("units") * F.col("n")) / F.sum("n") / 10_000).alias("mean_points"))
    drawn = (by_outcome.join(runs.where("n_trades > 0"), "run_name").select("run_name", "units", "n", "n_trades", "target")
             .withColumn("task", F.explode(F.sequence(F.lit(1), F.lit(DRAW_TASKS))))
             .groupBy("run_name", "task").applyInPandas(_count_lucky(seed), "run_name string, lucky long"))
    shares = drawn.groupBy("run_name").agg((F.sum("lucky") / (DRAWS * DRAW_TASKS)).alias("p_luck"))
    return runs.join(shares, "run_name", "left").select(
        "run_name", "n_candidates", "n_trades", (F.col("target").cast("decimal(34,0)") / 10_000).cast(P.MONEY).alias("points"),
        F.when(F.col("n_trades") > 0, F.col("n_trades") * F.col("mean_points")).alias("expected_points"), "p_luck")


def signal_luck_test(spark: SparkSession, data_dir: str, prefix: str = "TXF", seed: int = 7) -> DataFrame:
    """Whether each run's trading result is more than luck; one row per run, also for one that lists nothing that could be traded."""
    signals = trade_signals(spark, data_dir)
    listed = (signals.groupBy("run_name", strip_png("sample_name").alias("sample_name"))
              .agg(F.max((F.col("prediction") == DO_ACTION).cast("int")).alias("traded")).where(F.col("sample_name").startswith(prefix)))
    outcomes = sample_outcomes(spark, data_dir).where("if_trade IS NOT NULL").select("sample_name", "if_trade")
    found = luck_of_trades(listed.join(outcomes, "sample_name"), seed)
    zero = F.lit(0).cast("bigint")
    return (signals.select("run_name").distinct().join(found, "run_name", "left")
            .select("run_name", F.coalesce("n_candidates", zero).alias("n_candidates"), F.coalesce("n_trades", zero).alias("n_trades"),
                    F.coalesce("points", F.lit(0).cast(P.MONEY)).alias("points"), "expected_points", "p_luck"))


# Reference SQL (DuckDB) for the jobs above.
# The profit report on signals made from scores; it cuts one ending off a sample's name.
BACKTEST_SCORED_RUNS_SQL = r"""
WITH trade_signals AS (
  SELECT run_name, sample_id || '.png' AS sample_name, CASE WHEN logits[2] > logits[1] THEN 'Do action' ELSE 'No Action' END AS prediction
  FROM model_scores WHERE split = 'test' AND logits IS NOT NULL),""" + PROFIT_REPORT_SQL.removeprefix("WITH ")

CONSENSUS_BACKTEST_SQL = r"""
WITH votes AS (
  SELECT DISTINCT regexp_replace(sample_name, '\.png$', '') AS sample_name, run_name,
         bool_or(prediction = 'Do action') OVER (PARTITION BY run_name, regexp_replace(sample_name, '\.png$', '')) AS vote
  FROM trade_signals)
SELECT v.sample_name, count(*) AS n_runs, count(*) FILTER (WHERE vote) AS n_votes,
       CASE WHEN avg(CAST(vote AS INTEGER)) > 0.5 THEN 'Do action' ELSE 'No Action' END AS prediction, any_value(if_trade) AS if_trade
FROM votes v LEFT JOIN sample_outcomes o ON o.sample_name = v.sample_name GROUP BY 1"""

TUNE_TRADE_THRESHOLD_SQL = r"""
WITH u AS (
  SELECT s.run_name, split, epoch, 200 * if_trade AS earned, 1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up
  FROM model_scores s JOIN sample_outcomes o ON o.sample_name = s.sample_id
  WHERE logits IS NOT NULL AND if_trade IS NOT NULL AND sample_id LIKE 'TXF%'),
runs AS (SELECT run_name, max(epoch) AS last_epoch FROM model_scores GROUP BY 1),
tried AS (
  SELECT r.run_name, CAST(k AS DOUBLE) / 100 AS t,
         count(earned) FILTER (WHERE split = 'val' AND epoch = last_epoch) AS val_trades,
         coalesce(sum(earned) FILTER (WHERE split = 'val' AND epoch = last_epoch), 0) AS val_profit,
         count(earned) FILTER (WHERE split = 'test') AS test_trades, coalesce(sum(earned) FILTER (WHERE split = 'test'), 0) AS test_profit
  FROM runs r CROSS JOIN range(1, 100) g(k) LEFT JOIN u ON u.run_name = r.run_name AND p_up > CAST(k AS DOUBLE) / 100
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY val_profit DESC, t DESC) AS place FROM tried)
SELECT a.run_name, a.t AS threshold, a.val_trades, a.val_profit, a.test_trades, a.test_profit, b.test_profit AS test_profit_half
FROM ranked a JOIN tried b ON b.run_name = a.run_name AND b.t = 0.5 WHERE a.place = 1"""
