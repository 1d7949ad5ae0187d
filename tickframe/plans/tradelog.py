"""Jobs over strategy trade logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import parse_log_time
from tickframe.operators import trades as T
from tickframe.sources.files import ROUND_TRIP_COLUMNS, read_csv_lines, write_ordered_csv, write_report_csv
from tickframe.sources.interim import scratch_path
from tickframe.sources.tables import trade_log


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's side and leniently read time."""
    return T.parse_log_times(trade_log(spark, data_dir))


def typed_log_lines(log: DataFrame) -> DataFrame:
    """Every line of exported logs with its place in the file and its time."""
    return log.select("log_name", F.col("row_id").alias("line_no"), "trade_no", "type",
                      parse_log_time("date_time").alias("date_time"), "price_twd")


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price difference and holding time per log and trade number."""
    return T.round_trips(trade_log(spark, data_dir))


def write_round_trips(trips: DataFrame, path: str) -> None:
    """One header CSV folder per log (``log_name=<log>``), rows by trade number,
    with the report's column names."""
    names = {ours: theirs for theirs, ours in ROUND_TRIP_COLUMNS.items()}
    out = trips.select("log_name", *[trips[c].alias(names[c]) for c in names])
    write_report_csv(out, path, partition_by="log_name", order_by=["log_name", names["trade_no"]])


def round_trip_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each log's round trips as one CSV, in the order in which the log first mentions the trades, and read the files back."""
    root = path or scratch_path(spark, "round-trips")
    log = trade_log(spark, data_dir)
    firsts = log.groupBy("log_name", "trade_no").agg(F.min("row_id").alias("first_row_id"))
    trips = T.round_trips(log).join(firsts, ["log_name", "trade_no"])
    write_ordered_csv(trips, root, "log_name", ["first_row_id"], ROUND_TRIP_COLUMNS)
    lines = read_csv_lines(spark, root, "`Trade` bigint, `Price Difference TWD` decimal(19,2), `Duration (Minutes)` double")
    return lines.select(F.regexp_replace("file_name", r"\.csv$", "").alias("log_name"), "line_no",
                        *(F.col(f"`{theirs}`").alias(ours) for theirs, ours in ROUND_TRIP_COLUMNS.items()))


def round_trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log, price-difference and holding-time histograms with every bin."""
    return T.histograms(T.round_trips(trade_log(spark, data_dir)))


def pooled_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same histograms pooled over all logs."""
    return T.histograms(T.round_trips(trade_log(spark, data_dir)), keys=())


def trade_numbers_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log's trade numbers in order of first appearance."""
    return T.trade_numbers_in_order(trade_log(spark, data_dir))


def unmatched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades lacking an entry or an exit row."""
    return T.unmatched_trades(trade_log(spark, data_dir))


def holding_time_by_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip count, pairing success and statistics per log."""
    return T.holding_time_by_log(T.round_trips(trade_log(spark, data_dir)))


def validate_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty-row counts per log before pairing."""
    return T.validate_trade_log(trade_log(spark, data_dir))


def quarantined_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with an odd type or an unreadable time."""
    return T.validate_trade_log(trade_log(spark, data_dir), quarantine=True)


def approx_price_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of round-trip measures per log."""
    return T.quantiles(T.round_trips(trade_log(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above.
TIMES_CTE = r"""
typed AS (
  SELECT *, CASE WHEN contains(type, 'Entry') THEN 'Entry' WHEN contains(type, 'Exit') THEN 'Exit' END AS side,
         coalesce(try_strptime(date_time, '%Y-%m-%d %H:%M'), try_strptime(date_time, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date_time, '%Y/%m/%d %H:%M')) AS ts
  FROM trade_log)"""

TRIPS_CTE = TIMES_CTE + r""",
firsts AS (
  SELECT log_name, trade_no,
         arg_min(price_twd, row_id) FILTER (WHERE side = 'Entry') AS entry_price,
         arg_min(ts, row_id) FILTER (WHERE side = 'Entry') AS entry_ts,
         arg_min(price_twd, row_id) FILTER (WHERE side = 'Exit') AS exit_price,
         arg_min(ts, row_id) FILTER (WHERE side = 'Exit') AS exit_ts,
         count(*) FILTER (WHERE side = 'Entry') AS n_entry,
         count(*) FILTER (WHERE side = 'Exit') AS n_exit
  FROM typed GROUP BY 1, 2),
trips AS (
  SELECT log_name, trade_no, exit_price - entry_price AS price_diff,
         (epoch_us(exit_ts) - epoch_us(entry_ts)) / 60000000.0 AS duration_minutes
  FROM firsts)"""

PARSE_LOG_TIMES_SQL = "WITH " + TIMES_CTE + "\nSELECT row_id, log_name, trade_no, side, ts FROM typed"

ROUND_TRIP_REPORT_SQL = "WITH " + TRIPS_CTE + "\nSELECT * FROM trips"

ROUND_TRIP_FILES_SQL = "WITH " + TRIPS_CTE + r""",
f AS (SELECT log_name, trade_no, min(row_id) AS r FROM trade_log GROUP BY 1, 2)
SELECT log_name, row_number() OVER (PARTITION BY log_name ORDER BY r) AS line_no, trade_no, price_diff, duration_minutes
FROM trips JOIN f USING (log_name, trade_no)"""

UNMATCHED_TRADES_SQL = "WITH " + TRIPS_CTE + r"""
SELECT log_name, trade_no,
       CASE WHEN n_entry = 0 AND n_exit = 0 THEN 'both' WHEN n_entry = 0 THEN 'entry' ELSE 'exit' END AS missing
FROM firsts WHERE n_entry = 0 OR n_exit = 0"""

TRADE_NUMBERS_IN_ORDER_SQL = r"""
WITH f AS (SELECT log_name, trade_no, min(row_id) AS first_row_id FROM trade_log GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY log_name ORDER BY first_row_id) AS position FROM f"""

HOLDING_TIME_BY_LOG_SQL = "WITH " + TRIPS_CTE + r"""
SELECT log_name, count(*) AS n_trades, count(price_diff) AS n_priced, count(duration_minutes) AS n_timed,
       CAST(sum(price_diff) AS DECIMAL(38,2)) AS sum_price_diff, avg(CAST(price_diff AS DOUBLE)) AS avg_price_diff,
       avg(duration_minutes) AS avg_minutes, min(duration_minutes) AS min_minutes,
       max(duration_minutes) AS max_minutes
FROM trips GROUP BY 1"""

VALIDATE_TRADE_LOG_SQL = r"""
WITH g AS (
  SELECT log_name, trade_no, type, date_time, price_twd, count(*) AS k
  FROM trade_log GROUP BY ALL),
t AS (
  SELECT log_name, count(*) AS n_rows,
         count(*) FILTER (WHERE type NOT IN ('Entry Long', 'Entry Short', 'Exit Long', 'Exit Short')) AS n_bad_type,
         count(*) FILTER (WHERE coalesce(try_strptime(date_time, '%Y-%m-%d %H:%M'),
                                         try_strptime(date_time, '%Y-%m-%d %H:%M:%S'),
                                         try_strptime(date_time, '%Y/%m/%d %H:%M')) IS NULL) AS n_bad_time,
         count(*) FILTER (WHERE price_twd IS NULL) AS n_null_price
  FROM trade_log GROUP BY 1)
SELECT t.log_name, t.n_rows, CAST(r.n_repeated AS BIGINT) AS n_repeated, n_bad_type, n_bad_time, n_null_price
FROM t JOIN (SELECT log_name, sum(k - 1) AS n_repeated FROM g GROUP BY 1) r USING (log_name)"""

_HISTOGRAM_TEMPLATE = r"""
binned AS (
  SELECT {keys} 'price_diff' AS measure,
         CASE WHEN price_diff >= -100 AND price_diff <= 100
              THEN least(CAST(floor(CAST(price_diff AS DOUBLE) + 100) AS INTEGER), 199) END AS bin
  FROM trips
  UNION ALL
  SELECT {keys} 'duration',
         CASE WHEN duration_minutes >= 0 AND duration_minutes <= 400
              THEN least(CAST(floor(duration_minutes) AS INTEGER), 399) END
  FROM trips),
grid AS (
  SELECT {gkeys} m.measure, b.bin, m.lo0 + b.bin AS lo
  FROM {groups} (VALUES ('price_diff', -100.0, 200), ('duration', 0.0, 400)) m(measure, lo0, nbins),
       range(0, 400) b(bin)
  WHERE b.bin < m.nbins)
SELECT {fkeys} grid.measure, CAST(grid.bin AS INTEGER) AS bin, CAST(grid.lo AS DOUBLE) AS lo,
       count(binned.bin) AS count
FROM grid LEFT JOIN binned ON {on} grid.measure = binned.measure AND grid.bin = binned.bin
GROUP BY ALL"""

ROUND_TRIP_HISTOGRAMS_SQL = "WITH " + TRIPS_CTE + ",\n" + _HISTOGRAM_TEMPLATE.format(
    keys="log_name,", gkeys="g.log_name,", fkeys="grid.log_name,",
    groups="(SELECT DISTINCT log_name FROM trips) g,", on="grid.log_name = binned.log_name AND")

POOLED_HISTOGRAMS_SQL = "WITH " + TRIPS_CTE + ",\n" + _HISTOGRAM_TEMPLATE.format(
    keys="", gkeys="", fkeys="", groups="", on="")
