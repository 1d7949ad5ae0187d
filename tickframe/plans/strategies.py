"""Jobs that judge strategy logs: what each strategy earned, and whether the market offered its prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import keep_for_windows, parse_log_time
from tickframe.operators.scan import running_peak
from tickframe.operators.trades import earned_trips
from tickframe.plans.market import TRADES_CTE, trades
from tickframe.plans.tradelog import TIMES_CTE
from tickframe.sources.interim import stored
from tickframe.sources.tables import trade_log

POINTS = "decimal(38,2)"


def strategy_profit(trips: DataFrame) -> DataFrame:
    """Figures of every log, and of all logs as one account, whose ``log_name`` is null.

    ``trips`` has one row per log and trade number with ``entry_ts``, ``exit_ts`` and ``points``, which is null where there is
    no complete trade. Trades follow each other by exit time for the drawdown. For the most trades held at once, openings and
    closings are summed up per moment first; a trade that closes no later than it opens is never held.
    """
    both = stored(trips.withColumn("account", F.explode(F.array("log_name", F.lit(None).cast("string")))))
    done = both.where("points IS NOT NULL")
    counts = both.groupBy("account").agg(F.count("points").alias("n_trades"), F.count_if(F.col("points").isNull()).alias("n_skipped"),
                                         F.coalesce(F.sum("points"), F.lit(0)).cast(POINTS).alias("points"), F.count_if(F.col("points") > 0).alias("n_won"))
    falls = (running_peak(done, ["account"], ["exit_ts", "log_name", "trade_no"], F.col("points"))
             .groupBy("account").agg(F.max("drawdown").cast(POINTS).alias("max_drawdown")))
    moments = (done.where("exit_ts > entry_ts")
               .select("account", F.inline(F.array(F.struct(F.col("entry_ts").alias("at"), F.lit(1).alias("change")),
                                                   F.struct(F.col("exit_ts").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("account", "at").agg(F.sum("change").alias("change")))
    held = running_peak(moments, ["account"], ["at"], F.col("change")).groupBy("account").agg(F.max("cum").alias("max_open"))
    found = counts
    for more in (falls, held):
        named = more.withColumnRenamed("account", "_account")
        found = found.join(named, F.col("account").eqNullSafe(F.col("_account")), "left").drop("_account")
    return found.select(F.col("account").alias("log_name"), "n_trades", "n_skipped", "points",
                        F.when(F.col("n_trades") > 0, F.col("n_won") / F.col("n_trades")).alias("win_rate"), "max_drawdown",
                        F.coalesce("max_open", F.lit(0)).cast("bigint").alias("max_open"))


def strategy_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, win rate, drawdown and most trades held at once, per strategy log and for all logs together."""
    return strategy_profit(earned_trips(trade_log(spark, data_dir)))


def _minute(ts: str) -> Column:
    """The minute as text, as the clock shows it."""
    return F.substring(F.col(ts).cast("string"), 1, 16)


def check_prices(log: DataFrame, market: DataFrame) -> DataFrame:
    """Whether each row of a trade log could have got its price from the trades of ``market`` in its minute.

    Trades are first summed up to each contract's lowest and highest price a minute, and these to one row per minute, which
    holds one range per contract. Each log row then meets one row at most.
    """
    ranges = (market.groupBy(_minute("ts").alias("minute"), "symbol").agg(F.min("price").alias("low"), F.max("price").alias("high"))
              .groupBy("minute").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    rows = log.withColumn("minute", _minute("ts")).join(ranges, "minute", "left")
    price = F.col("price_twd")
    away = F.array_min(F.transform("ranges", lambda r: F.greatest(r["low"] - price, price - r["high"], F.lit(0)))).cast("decimal(21,4)")
    off_by = F.when(F.col("ts").isNotNull() & price.isNotNull(), away)
    status = (F.when(F.col("ts").isNull() | price.isNull(), "unreadable").when(F.col("ranges").isNull(), "no trades")
              .when(off_by == 0, "offered").otherwise("not offered"))
    return rows.select("row_id", "log_name", "trade_no", status.alias("status"), off_by.alias("off_by"))


def check_log_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices in strategy logs that no contract of the traded index had in that minute."""
    log = trade_log(spark, data_dir).withColumn("ts", parse_log_time("date_time"))
    return check_prices(log, trades(spark, data_dir).where(keep_for_windows("symbol", prefixes=("TXF",))))


# Reference SQL (DuckDB) for the jobs above.
STRATEGY_PROFIT_REPORT_SQL = "WITH " + TIMES_CTE + r""",
pairs AS (
  SELECT log_name, trade_no, arg_min_null(type, row_id) FILTER (WHERE side = 'Entry') AS type,
         arg_min_null(ts, row_id) FILTER (WHERE side = 'Entry') AS entered, arg_min_null(ts, row_id) FILTER (WHERE side = 'Exit') AS left_at,
         arg_min_null(price_twd, row_id) FILTER (WHERE side = 'Exit') - arg_min_null(price_twd, row_id) FILTER (WHERE side = 'Entry') AS diff
  FROM typed GROUP BY 1, 2),
trips AS (
  SELECT log_name, trade_no, entered, left_at, CASE WHEN entered IS NULL OR left_at IS NULL THEN NULL WHEN contains(type, 'Short') THEN -diff ELSE diff END AS points
  FROM pairs),
accounts AS (SELECT log_name AS account, * FROM trips UNION ALL SELECT NULL, * FROM trips),
running AS (
  SELECT *, sum(points) OVER (PARTITION BY account ORDER BY left_at, log_name, trade_no ROWS UNBOUNDED PRECEDING) AS cum
  FROM accounts WHERE points IS NOT NULL),
falls AS (
  SELECT account, max(cum) OVER (PARTITION BY account ORDER BY left_at, log_name, trade_no ROWS UNBOUNDED PRECEDING) - cum AS fall FROM running),
held AS (
  SELECT a.account, a.log_name, a.trade_no, count(*) AS n_open
  FROM running a JOIN running b ON a.account IS NOT DISTINCT FROM b.account AND b.entered <= a.entered AND a.entered < b.left_at
  WHERE a.entered < a.left_at GROUP BY 1, 2, 3)
SELECT account AS log_name, count(points) AS n_trades, count(*) - count(points) AS n_skipped, coalesce(sum(points), 0) AS points,
       count(*) FILTER (WHERE points > 0) / nullif(count(points), 0) AS win_rate,
       (SELECT max(fall) FROM falls f WHERE f.account IS NOT DISTINCT FROM a.account) AS max_drawdown,
       coalesce((SELECT max(n_open) FROM held h WHERE h.account IS NOT DISTINCT FROM a.account), 0) AS max_open
FROM accounts a GROUP BY account"""

CHECK_LOG_FILLS_SQL = "WITH " + TIMES_CTE + "," + TRADES_CTE + r""",
ranges AS (
  SELECT date_trunc('minute', ts) AS minute, symbol, min(price) AS low, max(price) AS high
  FROM trades WHERE symbol LIKE 'TXF%' AND length(symbol) <= 5 GROUP BY 1, 2),
near AS (
  SELECT minute, price_twd, min(greatest(low - price_twd, price_twd - high, 0)) AS off_by
  FROM ranges JOIN (SELECT DISTINCT date_trunc('minute', ts) AS minute, price_twd FROM typed WHERE price_twd IS NOT NULL) USING (minute) GROUP BY 1, 2)
SELECT row_id, log_name, trade_no,
       CASE WHEN ts IS NULL OR t.price_twd IS NULL THEN 'unreadable' WHEN off_by IS NULL THEN 'no trades' WHEN off_by = 0 THEN 'offered' ELSE 'not offered' END AS status, off_by
FROM typed t LEFT JOIN near n ON n.minute = date_trunc('minute', t.ts) AND n.price_twd = t.price_twd"""
