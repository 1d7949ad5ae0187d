"""Jobs over signal files and sample outcomes: trades, profit and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import profit as P
from tickframe.sources.files import read_first_rows
from tickframe.sources.tables import sample_outcomes, trade_signals


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = P.kept_signals(trade_signals(spark, data_dir))
    return P.attach_outcomes(kept, sample_outcomes(spark, data_dir))


def outcomes_in_files(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of each sample in a tree ``<contract>/<sample_name>.csv``: the value on its first line, whatever follows."""
    found = read_first_rows(spark, root, "line int, if_trade decimal(18,4)")
    return found.select(F.col("folder").alias("contract"), F.col("name").alias("sample_name"), "if_trade")


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each traded TXF signal with its outcome in points."""
    return _trades(spark, data_dir)


def missing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded signals whose sample has no usable outcome."""
    kept = P.kept_signals(trade_signals(spark, data_dir))
    return P.missing_outcomes(kept, sample_outcomes(spark, data_dir))


def profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: trades, profit, win rate, maximum drawdown, missing outcomes."""
    return P.profit_report(trade_signals(spark, data_dir), sample_outcomes(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's trades in order with profit, running profit and drawdown."""
    return P.equity_curve(_trades(spark, data_dir))


def drawdown_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum drawdown in time order with the peak starting at zero."""
    return P.drawdown_by_time(_trades(spark, data_dir))


def profit_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, trades and win rate per run and contract."""
    return P.profit_by_contract(_trades(spark, data_dir))


def profit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profit per run with the cumulative profit."""
    return P.profit_by_day(_trades(spark, data_dir))


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run counts of repeated rows and predictions outside the two actions."""
    return P.validate_signals(trade_signals(spark, data_dir))


def quarantined_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal rows whose prediction is neither allowed action."""
    return P.validate_signals(trade_signals(spark, data_dir), quarantine=True)


def parse_sample_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem, contract and window time of each signal's sample name."""
    return P.parse_sample_names(trade_signals(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.
TRADES_CTE = r"""
kept AS (
  SELECT DISTINCT run_name, regexp_replace(sample_name, '\.png$', '') AS sample_name
  FROM trade_signals
  WHERE prediction = 'Do action' AND regexp_replace(sample_name, '\.png$', '') LIKE 'TXF%'),
trades AS (
  SELECT k.run_name, k.sample_name, o.if_trade
  FROM kept k JOIN sample_outcomes o ON k.sample_name = o.sample_name
  WHERE o.if_trade IS NOT NULL)"""

CURVE_CTE = TRADES_CTE + r""",
curve AS (
  SELECT run_name, sample_name, if_trade,
         row_number() OVER w AS trade_index,
         CAST(200 * if_trade AS DECIMAL(38,4)) AS pnl,
         sum(200 * if_trade) OVER w AS cum_pnl
  FROM trades WINDOW w AS (PARTITION BY run_name ORDER BY sample_name ROWS UNBOUNDED PRECEDING)),
dd AS (
  SELECT *, max(cum_pnl) OVER (PARTITION BY run_name ORDER BY sample_name ROWS UNBOUNDED PRECEDING)
            - cum_pnl AS drawdown
  FROM curve)"""

ATTACH_OUTCOMES_SQL = "WITH " + TRADES_CTE + "\nSELECT * FROM trades"

MISSING_OUTCOMES_SQL = "WITH " + TRADES_CTE + r"""
SELECT k.run_name, k.sample_name,
       CASE WHEN o.sample_name IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM kept k LEFT JOIN sample_outcomes o ON k.sample_name = o.sample_name
WHERE o.sample_name IS NULL OR o.if_trade IS NULL"""

EQUITY_CURVE_SQL = "WITH " + CURVE_CTE + r"""
SELECT run_name, trade_index, sample_name, pnl, CAST(cum_pnl AS DECIMAL(38,4)) AS cum_pnl,
       CAST(drawdown AS DECIMAL(38,4)) AS drawdown
FROM dd"""

PROFIT_REPORT_SQL = "WITH " + CURVE_CTE + r""",
per_run AS (
  SELECT run_name, count(*) AS n_trades, sum(pnl) AS profit,
         count(*) FILTER (WHERE if_trade > 0) / count(*) AS win_rate, max(drawdown) AS max_drawdown
  FROM dd GROUP BY 1),
miss AS (
  SELECT k.run_name, count(*) AS n_missing
  FROM kept k LEFT JOIN sample_outcomes o ON k.sample_name = o.sample_name
  WHERE o.sample_name IS NULL OR o.if_trade IS NULL GROUP BY 1),
runs AS (SELECT DISTINCT run_name FROM trade_signals)
SELECT r.run_name, coalesce(p.n_trades, 0) AS n_trades,
       CAST(coalesce(p.profit, 0) AS DECIMAL(38,4)) AS profit, p.win_rate,
       CAST(p.max_drawdown AS DECIMAL(38,4)) AS max_drawdown, coalesce(m.n_missing, 0) AS n_missing
FROM runs r LEFT JOIN per_run p USING (run_name) LEFT JOIN miss m USING (run_name)"""

DRAWDOWN_BY_TIME_SQL = "WITH " + TRADES_CTE + r""",
t AS (
  SELECT *, CASE WHEN regexp_full_match(sample_name, '.*_[0-9]{8}_[0-9]{6}')
                 THEN try_strptime(right(sample_name, 15), '%Y%m%d_%H%M%S') END AS t
  FROM trades),
c AS (
  SELECT *, sum(if_trade) OVER w AS cum FROM t
  WINDOW w AS (PARTITION BY run_name ORDER BY t NULLS FIRST, sample_name ROWS UNBOUNDED PRECEDING)),
p AS (
  SELECT *, greatest(0, max(cum) OVER (PARTITION BY run_name ORDER BY t NULLS FIRST, sample_name
                                       ROWS UNBOUNDED PRECEDING)) AS peak FROM c)
SELECT run_name, count(*) AS n_trades, CAST(200 * max(peak - cum) AS DECIMAL(38,4)) AS max_drawdown,
       CAST(200 * sum(if_trade) AS DECIMAL(38,4)) AS final_profit
FROM p GROUP BY 1"""

PROFIT_BY_CONTRACT_SQL = "WITH " + TRADES_CTE + r"""
SELECT run_name,
       CASE WHEN regexp_full_match(sample_name, '.*_[0-9]{8}_[0-9]{6}')
            THEN left(sample_name, length(sample_name) - 16) END AS contract,
       count(*) AS n_trades, CAST(200 * sum(if_trade) AS DECIMAL(38,4)) AS profit,
       count(*) FILTER (WHERE if_trade > 0) / count(*) AS win_rate
FROM trades GROUP BY 1, 2"""

PROFIT_BY_DAY_SQL = "WITH " + TRADES_CTE + r""",
d AS (
  SELECT run_name,
         CAST(CASE WHEN regexp_full_match(sample_name, '.*_[0-9]{8}_[0-9]{6}')
                   THEN try_strptime(right(sample_name, 15), '%Y%m%d_%H%M%S') END AS DATE) AS trade_day,
         count(*) AS n_trades, CAST(200 * sum(if_trade) AS DECIMAL(38,4)) AS profit
  FROM trades GROUP BY 1, 2)
SELECT *, CAST(sum(profit) OVER (PARTITION BY run_name ORDER BY trade_day ROWS UNBOUNDED PRECEDING)
               AS DECIMAL(38,4)) AS cum_profit
FROM d"""

VALIDATE_SIGNALS_SQL = r"""
WITH r AS (
  SELECT run_name, count(*) AS n_rows,
         count(*) FILTER (WHERE prediction = 'Do action') AS n_act,
         count(*) FILTER (WHERE prediction = 'No Action') AS n_no,
         count(*) FILTER (WHERE prediction NOT IN ('Do action', 'No Action')) AS n_other
  FROM trade_signals GROUP BY 1),
rep AS (
  SELECT run_name, sum(c - 1) AS n_repeated
  FROM (SELECT run_name, sample_name, prediction, count(*) AS c FROM trade_signals GROUP BY ALL)
  GROUP BY 1),
conf AS (
  SELECT run_name, count(*) FILTER (WHERE k > 1) AS n_conflict
  FROM (SELECT run_name, regexp_replace(sample_name, '\.png$', '') AS stem,
               count(DISTINCT prediction) AS k FROM trade_signals GROUP BY 1, 2)
  GROUP BY 1)
SELECT r.*, CAST(rep.n_repeated AS BIGINT) AS n_repeated, conf.n_conflict
FROM r JOIN rep USING (run_name) JOIN conf USING (run_name)"""

PARSE_SAMPLE_NAMES_SQL = r"""
WITH s AS (SELECT signal_id, regexp_replace(sample_name, '\.png$', '') AS stem FROM trade_signals)
SELECT signal_id, stem,
       CASE WHEN regexp_full_match(stem, '.*_[0-9]{8}_[0-9]{6}') THEN left(stem, length(stem) - 16) END AS contract,
       CASE WHEN regexp_full_match(stem, '.*_[0-9]{8}_[0-9]{6}')
            THEN try_strptime(right(stem, 15), '%Y%m%d_%H%M%S') END AS window_end
FROM s"""
