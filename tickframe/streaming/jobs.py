"""The streaming jobs: tick ingest, window labels, round trips, profit and
run metrics. Each ``start_*`` function starts a query and returns it; each
``read_*`` function reads the job's current result table.

Inputs are folders of Parquet files holding rows of the project's tables.
Raw exchange files arrive whole: the file source never splits a file across
micro-batches, so a day file is cleaned, judged and windowed in one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import metrics as Mx
from tickframe.operators import profit as P
from tickframe.operators import ticks as T
from tickframe.operators import trades as Tr
from tickframe.operators import windows as W
from tickframe.streaming.batches import latest_per_key, read_batches, write_batch

EXCHANGE_SCHEMA = ("seq bigint, source string, trade_date string, symbol string, price string, "
                   "quantity string, match_id string, trade_time string")
TRADES_SCHEMA = ("seq bigint, source string, symbol string, ts timestamp_ntz, "
                 "price decimal(18,4), quantity bigint")
QUARANTINE_SCHEMA = ("source string, total_rows bigint, bad_rows bigint, bad_price bigint, "
                     "bad_quantity bigint, bad_match bigint, bad_time bigint")
WINDOWS_SCHEMA = ("source string, symbol string, window_start timestamp_ntz, sample_id string, "
                  "n_ticks bigint, first_price decimal(18,4), last_price decimal(18,4), label string")
TRADE_LOG_SCHEMA = ("row_id bigint, log_name string, trade_no bigint, type string, "
                    "date_time string, price_twd decimal(18,2)")
SIGNALS_SCHEMA = "signal_id bigint, run_name string, sample_name string, prediction string"
SCORES_SCHEMA = ("score_id bigint, run_name string, model_family string, epoch int, split string, "
                 "sample_id string, label string, logits array<double>")


def _stream(spark: SparkSession, schema: str, input_dir: str, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def _start(stream: DataFrame, fn, checkpoint: str, name: str):
    return (stream.writeStream.queryName(name).foreachBatch(fn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Tick ingest -------------------------------------------------------------

def start_tick_ingest(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Clean each batch of arriving day files; quarantine bad files as they come."""
    def batch(df: DataFrame, batch_id: int) -> None:
        trades, quarantine = T.clean_with_quarantine(df)
        write_batch(quarantine, f"{output_dir}/quarantine", batch_id)
        write_batch(trades, f"{output_dir}/trades", batch_id)
    return _start(_stream(spark, EXCHANGE_SCHEMA, input_dir, files_per_batch), batch, checkpoint,
                  "tick_ingest")


def read_ingested_trades(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/trades", TRADES_SCHEMA).drop("batch_id")


def read_ingest_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# Window labels -----------------------------------------------------------

def start_window_labels(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, width: int = 50,
                        threshold: float = 5):
    """Label the windows of each batch of arriving day files.

    A window's successor lies in the same file, and a file is processed
    whole in one batch, so each window is final when its batch completes
    (late rows inside a file land in their true window) and is emitted once.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        trades, _ = T.clean_with_quarantine(df)
        labelled = W.label_time_windows(trades, width, threshold, with_ticks=False)
        write_batch(labelled.select("source", "symbol", "window_start", "sample_id", "n_ticks",
                                    "first_price", "last_price", "label"),
                    f"{output_dir}/windows", batch_id)
    return _start(_stream(spark, EXCHANGE_SCHEMA, input_dir, files_per_batch), batch, checkpoint,
                  "window_labels")


def read_window_labels(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/windows", WINDOWS_SCHEMA).drop("batch_id")


# Round trips -------------------------------------------------------------

ROUND_TRIPS_SCHEMA = "log_name string, trade_no bigint, price_diff decimal(19,2), duration_minutes double"


def start_round_trips(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Keep each trade's first entry and exit row in streaming state.

    A streaming aggregation per ``(log_name, trade_no)`` keeps the smallest
    ``row_id`` of each side; every batch emits the trades it touched, and
    the stored table keeps the latest row per trade. A later duplicate of a
    side does not change the minimum, so it changes nothing.
    """
    rows = _stream(spark, TRADE_LOG_SCHEMA, input_dir, files_per_batch)
    typed = rows.select("log_name", "trade_no", "row_id", "price_twd",
                        Tr.trade_side("type").alias("side"),
                        Tr.parse_log_time("date_time").alias("ts"))
    firsts = typed.groupBy("log_name", "trade_no").agg(
        F.min(F.when(F.col("side") == "Entry", F.struct("row_id", "price_twd", "ts"))).alias("entry"),
        F.min(F.when(F.col("side") == "Exit", F.struct("row_id", "price_twd", "ts"))).alias("exit"))

    def batch(df: DataFrame, batch_id: int) -> None:
        trips = df.select("log_name", "trade_no",
                          (F.col("exit.price_twd") - F.col("entry.price_twd")).alias("price_diff"),
                          Tr.minutes_between("entry.ts", "exit.ts").alias("duration_minutes"))
        write_batch(trips, f"{output_dir}/round_trips", batch_id)

    return (firsts.writeStream.queryName("round_trips").outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_round_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{output_dir}/round_trips", ROUND_TRIPS_SCHEMA)
    return latest_per_key(rows, ["log_name", "trade_no"])


def _same_runs(batch: DataFrame) -> Column:
    """Whether a stored row's run occurs in ``batch``. Runs are folders, so others aren't read."""
    runs = [r["run_name"] for r in batch.select("run_name").distinct().collect()]
    return F.col("run_name").isin([r for r in runs if r is not None]) | (F.col("run_name").isNull() & F.lit(None in runs))


# Profit ------------------------------------------------------------------

PROFIT_SCHEMA = ("run_name string, n_trades bigint, profit decimal(38,4), win_rate double, "
                 "max_drawdown decimal(38,4), n_missing bigint")


def start_profit(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                 outcomes: DataFrame, files_per_batch: int | None = None):
    """Keep each run's profit report current as signal rows arrive.

    Signal rows are appended to a store with a folder per run; after each batch the report of the
    runs that batch touched is recomputed from all their stored rows (drawdown
    depends on the whole name-ordered sequence) and appended as their latest
    version.
    """
    spark_ = spark

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("run_name", "sample_name", "prediction"), f"{output_dir}/signals",
                    batch_id, ["run_name"])
        stored = read_batches(spark_, f"{output_dir}/signals",
                              "run_name string, sample_name string, prediction string")
        signals = stored.where(_same_runs(df)).drop("batch_id")
        write_batch(P.profit_report(signals, outcomes), f"{output_dir}/report", batch_id)

    return _start(_stream(spark, SIGNALS_SCHEMA, input_dir, files_per_batch), batch, checkpoint,
                  "profit")


def read_profit(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{output_dir}/report", PROFIT_SCHEMA), ["run_name"])


# Run metrics -------------------------------------------------------------

METRICS_SCHEMA = ("run_name string, epoch int, split string, n bigint, accuracy_pct double, "
                  "auc double, loss double")
GROUP = ["run_name", "epoch", "split"]


def start_run_metrics(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Update per-(run, epoch, split) metrics while scores are being written.

    Score rows are appended to a store with a folder per run; after each batch the groups it
    touched are re-evaluated over all their stored rows (exact AUC needs the
    whole group) and appended as their latest version.
    """
    spark_ = spark

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{output_dir}/scores", batch_id, ["run_name"])
        stored = read_batches(spark_, f"{output_dir}/scores", SCORES_SCHEMA).drop("batch_id").where(_same_runs(df))
        touched = df.select(*GROUP).distinct()
        cond = [stored[k].eqNullSafe(touched[k]) for k in GROUP]
        rows = stored.join(touched, cond, "left_semi")
        metrics = Mx.evaluate(Mx.usable_scores(rows))
        write_batch(metrics.select("run_name", "epoch", "split", "n", "accuracy_pct", "auc", "loss"),
                    f"{output_dir}/metrics", batch_id)

    return _start(_stream(spark, SCORES_SCHEMA, input_dir, files_per_batch), batch, checkpoint,
                  "run_metrics")


def read_run_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{output_dir}/metrics", METRICS_SCHEMA), GROUP)
