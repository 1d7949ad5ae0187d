"""Jobs over the raw exchange rows: cleaning, quarantine and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as T
from tickframe.operators import windows as W
from tickframe.sources.tables import exchange_ticks

RAW_COLUMNS = ["seq", "source", "trade_date", "symbol", "price", "quantity", "match_id",
               "trade_time"]


def raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange_ticks(spark, data_dir).select(*RAW_COLUMNS)


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.clean_exchange_ticks(raw_ticks(spark, data_dir))


def stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trades, checkpointed once for jobs that read them several times.

    The checkpoint goes to the session's shared checkpoint folder; it cuts
    the lineage so that cleaning is not repeated by each branch of a job and
    a lost executor does not send the job back to the raw files.
    """
    from tickframe.session import checkpoint_dir
    checkpoint_dir(spark)
    return trades(spark, data_dir).checkpoint(eager=True)


def clean_exchange_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed trade per match from every file without a broken row."""
    return trades(spark, data_dir)


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files to reject, with the number of rows breaking each rule."""
    return T.quarantine_bad_files(raw_ticks(spark, data_dir))


def parse_raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its six fields typed and an ``ok`` flag."""
    return T.parse_raw_ticks(raw_ticks(spark, data_dir))


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match mark and file, over all files."""
    return T.dedup_matches(raw_ticks(spark, data_dir))


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw symbol spellings, their contract ids and filter flags."""
    return T.normalize_symbols(raw_ticks(spark, data_dir))


def window_summary(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Tick count and prices of every window of every contract and file."""
    return W.window_summary(trades(spark, data_dir), width)


def label_time_windows(spark: SparkSession, data_dir: str, width: int = 50,
                       threshold: float = 5) -> DataFrame:
    """Labelled 50-second windows of index futures, with their ticks."""
    return W.label_time_windows(trades(spark, data_dir), width, threshold)


def write_windows(windows: DataFrame, path: str) -> None:
    """Store labelled windows (with their ticks) partitioned by year and contract."""
    (windows.withColumn("year", F.year("window_start"))
            .write.partitionBy("year", "symbol").parquet(path))


def up_trend_windows(spark: SparkSession, data_dir: str, width: int = 50,
                     threshold: float = 5) -> DataFrame:
    """Which windows of each index contract are labelled up-trends."""
    return W.up_trend_windows(trades(spark, data_dir), width, threshold)


def label_next_observed(spark: SparkSession, data_dir: str, width: int = 50,
                        threshold: float = 5) -> DataFrame:
    """Windows labelled by the next window with trades, however far."""
    return W.label_next_observed(trades(spark, data_dir), width, threshold)


def forward_outcomes(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Points gained by acting at the end of each labelled window."""
    return W.forward_outcomes(trades(spark, data_dir), width)


def label_balance(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Labelled windows and up-trend share per contract and day."""
    windows = W.label_time_windows(trades(spark, data_dir), width, with_ticks=False)
    return W.label_balance(windows).select("symbol", "trade_day", "n_windows", "n_up", "up_share")


def window_density(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """How many ticks windows hold per contract, and how many are encodable."""
    return W.window_density(trades(spark, data_dir), width)


def sample_id_collisions(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Sample names that more than one file produces."""
    windows = W.label_time_windows(trades(spark, data_dir), width, with_ticks=False)
    return W.sample_id_collisions(windows)


def approx_window_tick_quantiles(spark: SparkSession, data_dir: str,
                                 width: int = 50) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ticks per window."""
    return W.window_tick_quantiles(W.window_summary(trades(spark, data_dir), width))


# Reference SQL (DuckDB). The CTE chain mirrors the rules stated in the
# operators: parse, reject bad files, keep one fill per match, window, label.
PARSED_CTE = r"""
parsed AS (
  SELECT seq, source, symbol, match_id,
         TRY_CAST(price AS DECIMAL(18,4)) AS price,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
               AND regexp_full_match(trade_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
              THEN try_strptime(trade_date || ' ' || trade_time, '%Y%m%d %H:%M:%S.%f') END AS ts
  FROM exchange_ticks)"""

TRADES_CTE = PARSED_CTE + r""",
bad AS (
  SELECT DISTINCT source FROM parsed
  WHERE price IS NULL OR quantity IS NULL OR match_id IS NULL OR ts IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, match_id ORDER BY quantity DESC, seq) AS rn
  FROM parsed WHERE source NOT IN (SELECT source FROM bad)),
trades AS (
  SELECT seq, source, replace(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '/', '_') AS symbol,
         ts, price, quantity
  FROM ranked WHERE rn = 1)"""

SUMMARY_CTE = TRADES_CTE + r""",
summary AS (
  SELECT source, symbol, time_bucket(INTERVAL 50 SECOND, ts, date_trunc('day', ts)) AS window_start,
         count(*) AS n_ticks,
         first(price ORDER BY ts, seq) AS first_price,
         last(price ORDER BY ts, seq) AS last_price,
         min(price) AS min_price, max(price) AS max_price,
         sum(quantity) AS total_quantity
  FROM trades GROUP BY 1, 2, 3)"""

LABELLED_CTE = SUMMARY_CTE + r""",
index_summary AS (
  SELECT * FROM summary
  WHERE (symbol LIKE 'TXF%' OR symbol LIKE 'MXF%') AND length(symbol) <= 5),
nexts AS (
  SELECT *, window_start + INTERVAL 50 SECOND AS window_end,
         lead(window_start) OVER (PARTITION BY source, symbol ORDER BY window_start) AS next_start,
         lead(last_price) OVER (PARTITION BY source, symbol ORDER BY window_start) AS next_last_price
  FROM index_summary),
labelled AS (
  SELECT source, symbol, window_start, window_end,
         symbol || '_' || strftime(next_start, '%Y%m%d_%H%M%S') AS sample_id,
         n_ticks, first_price, last_price, next_last_price,
         CASE WHEN next_last_price - first_price > 5 THEN 'up_trend' ELSE 'no_up_trend' END AS label
  FROM nexts WHERE next_start = window_end)"""

CLEAN_EXCHANGE_TICKS_SQL = "WITH " + TRADES_CTE + "\nSELECT * FROM trades"

QUARANTINE_BAD_FILES_SQL = "WITH " + PARSED_CTE + r"""
SELECT source, count(*) AS total_rows,
       count(*) FILTER (WHERE price IS NULL OR quantity IS NULL OR match_id IS NULL OR ts IS NULL) AS bad_rows,
       count(*) FILTER (WHERE price IS NULL) AS bad_price,
       count(*) FILTER (WHERE quantity IS NULL) AS bad_quantity,
       count(*) FILTER (WHERE match_id IS NULL) AS bad_match,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time
FROM parsed GROUP BY source HAVING bad_rows > 0"""

PARSE_RAW_TICKS_SQL = "WITH " + PARSED_CTE + r"""
SELECT seq, source, symbol, ts, price, quantity, match_id,
       (price IS NOT NULL AND quantity IS NOT NULL AND match_id IS NOT NULL AND ts IS NOT NULL) AS ok
FROM parsed"""

DEDUP_MATCHES_SQL = r"""
WITH typed AS (
  SELECT seq, source, match_id, symbol, price,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(quantity AS BIGINT) END AS quantity, trade_time
  FROM exchange_ticks),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, match_id ORDER BY quantity DESC, seq) AS rn
  FROM typed WHERE match_id IS NOT NULL AND quantity IS NOT NULL)
SELECT seq, source, match_id, symbol, price, quantity, trade_time FROM ranked WHERE rn = 1"""

NORMALIZE_SYMBOLS_SQL = r"""
WITH c AS (SELECT symbol AS raw_symbol, count(*) AS n_rows FROM exchange_ticks GROUP BY 1),
s AS (SELECT raw_symbol, replace(regexp_replace(raw_symbol, '^\s+|\s+$', '', 'g'), '/', '_') AS symbol,
             n_rows FROM c)
SELECT raw_symbol, symbol,
       (symbol LIKE 'TXF%' OR symbol LIKE 'MXF%') AND length(symbol) <= 5 AS keep_window,
       (symbol LIKE 'TXF%' OR symbol LIKE 'MXF%') AS keep_block,
       n_rows
FROM s"""

WINDOW_SUMMARY_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

LABEL_TIME_WINDOWS_SQL = "WITH " + LABELLED_CTE + r""",
tick_lists AS (
  SELECT source, symbol, time_bucket(INTERVAL 50 SECOND, ts, date_trunc('day', ts)) AS window_start,
         list({'ts': ts, 'seq': seq, 'price': price, 'quantity': quantity} ORDER BY ts, seq) AS ticks
  FROM trades GROUP BY 1, 2, 3)
SELECT l.source, l.symbol, l.window_start, l.window_end, l.sample_id, l.n_ticks,
       l.first_price, l.last_price, l.label, t.ticks
FROM labelled l JOIN tick_lists t USING (source, symbol, window_start)"""

UP_TREND_WINDOWS_SQL = "WITH " + LABELLED_CTE + r"""
SELECT source, symbol, window_start, sample_id, first_price, next_last_price,
       next_last_price - first_price AS move
FROM labelled WHERE label = 'up_trend'"""

LABEL_NEXT_OBSERVED_SQL = "WITH " + LABELLED_CTE.split(",\nlabelled AS")[0] + r"""
SELECT source, symbol, window_start,
       symbol || '_' || strftime(next_start, '%Y%m%d_%H%M%S') AS sample_id,
       CASE WHEN next_last_price - first_price > 5 THEN 'up_trend' ELSE 'no_up_trend' END AS label,
       CAST(epoch(next_start) - epoch(window_start) - 50 AS BIGINT) AS gap_seconds
FROM nexts WHERE next_start IS NOT NULL"""

FORWARD_OUTCOMES_SQL = "WITH " + LABELLED_CTE + r"""
SELECT source, sample_id, next_last_price - last_price AS if_trade FROM labelled"""

LABEL_BALANCE_SQL = "WITH " + LABELLED_CTE + r"""
SELECT symbol, CAST(window_start AS DATE) AS trade_day, count(*) AS n_windows,
       count(*) FILTER (WHERE label = 'up_trend') AS n_up,
       count(*) FILTER (WHERE label = 'up_trend') / count(*) AS up_share
FROM labelled GROUP BY 1, 2"""

WINDOW_DENSITY_SQL = "WITH " + TRADES_CTE + r""",
w AS (
  SELECT symbol, count(*) AS n_ticks, min(price) AS lo_p, max(price) AS hi_p,
         min(quantity) AS lo_q, max(quantity) AS hi_q
  FROM trades GROUP BY source, symbol, time_bucket(INTERVAL 50 SECOND, ts, date_trunc('day', ts)))
SELECT symbol, count(*) AS n_windows, min(n_ticks) AS min_ticks, max(n_ticks) AS max_ticks,
       avg(n_ticks) AS avg_ticks,
       count(*) FILTER (WHERE n_ticks > 1 AND lo_p < hi_p AND lo_q < hi_q) AS n_encodable
FROM w GROUP BY symbol"""

SAMPLE_ID_COLLISIONS_SQL = "WITH " + LABELLED_CTE + r"""
SELECT sample_id, count(DISTINCT source) AS n_sources, count(DISTINCT label) AS n_labels,
       min(source) AS first_source
FROM labelled GROUP BY sample_id HAVING count(DISTINCT source) > 1"""
