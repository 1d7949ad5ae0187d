"""What the up-trend label would mean under other window widths and point thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import windows as W
from tickframe.plans.market import TRADES_CTE, trades
from tickframe.sources.interim import stored

#: Window widths in seconds, all multiples of the first, and the highest threshold in points.
WIDTHS, MOST_POINTS = (10, 20, 50, 100, 200, 300, 600), 20


def _wider(summary: DataFrame, width: int) -> DataFrame:
    """Windows of ``width`` seconds from the first and last prices of narrower ones."""
    starts = summary.withColumnRenamed("window_start", "part").withColumn("window_start", W.window_start("part", width))
    return starts.groupBy(*W.WINDOW_KEYS).agg(F.min(F.struct("part", "first_price"))["first_price"].alias("first_price"),
                                              F.max(F.struct("part", "last_price"))["last_price"].alias("last_price"))


def compare_label_rules(market: DataFrame, widths: Sequence[int] = WIDTHS, most: int = MOST_POINTS) -> DataFrame:
    """Labelled windows, up-trends and what was left to gain, for each width and each threshold from 1 to ``most`` points.

    Trades are read once, for the narrowest windows; wider ones are put together from these. Windows are then counted by how many
    thresholds their moves exceed, so that each threshold is a sum over few rows. Every width and threshold has a row.
    """
    narrow = stored(W.window_summary(W.index_window_trades(market), widths[0]).select(*W.WINDOW_KEYS, "first_price", "last_price"))
    labelled = reduce(DataFrame.unionByName, (
        W.label_windows(_wider(narrow, w), w).select(F.lit(w).alias("width_seconds"), "first_price", "last_price", "next_last_price") for w in widths))

    def exceeded(move: F.Column) -> F.Column:
        return F.least(F.greatest(F.ceil(move) - 1, F.lit(0)), F.lit(most)).cast("int")

    counted = (labelled.groupBy("width_seconds", exceeded(F.col("next_last_price") - F.col("first_price")).alias("up"),
                                exceeded(F.col("last_price") - F.col("first_price")).alias("own"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("next_last_price") - F.col("last_price")).alias("left_over")))
    rules = (market.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, widths))).alias("width_seconds"))
             .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(most)))))
    up = F.col("up") >= F.col("threshold")
    total = F.sum(F.when(up, F.col("n")))
    zero = F.lit(0).cast("bigint")
    return rules.join(counted, "width_seconds", "left").groupBy("width_seconds", "threshold").agg(
        F.coalesce(F.sum("n"), zero).alias("n_windows"), F.coalesce(total, zero).alias("n_up"),
        F.coalesce(F.sum(F.when(up & (F.col("own") >= F.col("threshold")), F.col("n"))), zero).alias("n_own"),
        (F.sum(F.when(up, F.col("left_over"))).cast("double") / total).alias("avg_next"))


def choose_label_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the up-trend labels of 140 pairs of a window width and a threshold, over all files and contracts together."""
    return compare_label_rules(trades(spark, data_dir))


# Reference SQL (DuckDB) for the job above.
CHOOSE_LABEL_RULE_SQL = "WITH " + TRADES_CTE + r""",
widths AS (SELECT unnest([10, 20, 50, 100, 200, 300, 600]) AS width),
summary AS (
  SELECT width, source, symbol, to_timestamp(width * floor(epoch(ts) / width)) AS t, first(price ORDER BY ts, seq) AS first_price, last(price ORDER BY ts, seq) AS last_price
  FROM trades, widths WHERE (symbol LIKE 'TXF%' OR symbol LIKE 'MXF%') AND length(symbol) <= 5 GROUP BY 1, 2, 3, 4),
nexts AS (
  SELECT *, lead(t) OVER w AS next_t, lead(last_price) OVER w AS next_last FROM summary WINDOW w AS (PARTITION BY width, source, symbol ORDER BY t)),
labelled AS (SELECT * FROM nexts WHERE epoch(next_t) = epoch(t) + width)
SELECT w.width AS width_seconds, k AS threshold, count(l.width) AS n_windows, count(*) FILTER (WHERE next_last - first_price > k) AS n_up,
       count(*) FILTER (WHERE next_last - first_price > k AND last_price - first_price > k) AS n_own,
       avg(CAST(next_last - last_price AS DOUBLE)) FILTER (WHERE next_last - first_price > k) AS avg_next
FROM widths w CROSS JOIN range(1, 21) g(k) LEFT JOIN labelled l ON l.width = w.width GROUP BY 1, 2"""
