"""Jobs over arriving day files whose results stay right when lines of a file come in several batches.

Every batch takes up the files it has lines of, together with their earlier lines, and replaces what
was stored of them. What a file has given counts only as of the last batch that took it up, so a file that turns out
to be broken disappears again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import DO_ACTION, NO_ACTION, has_index_prefix, sample_id
from tickframe.operators import blocks as B
from tickframe.operators import models as M
from tickframe.operators import ticks as T
from tickframe.operators.features import describe_windows
from tickframe.operators.scan import row_number_in_order
from tickframe.sources.interim import stored
from tickframe.streaming.batches import read_batches, write_batch
from tickframe.streaming.jobs import EXCHANGE_SCHEMA, _start, _stream

FILES_SCHEMA = "source string"
SIGNALS_SCHEMA = ("source string, symbol string, window_start timestamp_ntz, sample_id string, n_ticks bigint, p_up double, action string")
INDEX_TRADES_SCHEMA = "source string, symbol string, ts timestamp_ntz, seq bigint, price decimal(18,4), quantity bigint, hour timestamp_ntz, day date"
COUNTS_SCHEMA = "source string, symbol string, hour timestamp_ntz, n bigint"
BLOCKS_SCHEMA = ("symbol string, block_no bigint, sample_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_ticks bigint, "
                 "first_price decimal(18,4), last_price decimal(18,4), label string")
RENUMBERED_SCHEMA = "symbol string, from_block bigint"


def take_up(lines: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """Store a batch's lines and return all lines so far of the files they belong to.

    The names of one batch's files pass through the Spark driver; they let the scan skip the folders of all other files.
    """
    spark = lines.sparkSession
    write_batch(lines, f"{output_dir}/lines", batch_id, ["source"])
    known = read_batches(spark, f"{output_dir}/lines", EXCHANGE_SCHEMA).where(F.col("batch_id") <= batch_id)
    names = [r[0] for r in known.where(F.col("batch_id") == batch_id).select("source").distinct().collect()]
    write_batch(spark.createDataFrame([(n,) for n in names], FILES_SCHEMA), f"{output_dir}/files", batch_id)
    return known.where(F.col("source").isin(names)).drop("batch_id")


def as_of(rows: DataFrame, output_dir: str, batch_id: int | None = None) -> DataFrame:
    """Of ``rows`` with ``source`` and ``batch_id``, those of each file's last batch (up to ``batch_id``)."""
    files = read_batches(rows.sparkSession, f"{output_dir}/files", FILES_SCHEMA)
    if batch_id is not None:
        files = files.where(F.col("batch_id") <= batch_id)
    last = files.groupBy("source").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["source", "batch_id"])


# Live signals ------------------------------------------------------------

def signals_of(trades: DataFrame, model_path: str, threshold: float = 0.5, width: int = 50) -> DataFrame:
    """Probability and action of every index-futures window by a saved model, each from all trades of the window."""
    end = F.col("window_start") + F.expr(f"INTERVAL {width} SECONDS")
    described = describe_windows(trades, width).withColumn("sample_id", sample_id("symbol", end))
    scored = M.score(LogisticRegressionModel.load(model_path), described, threshold, keep=["source", "symbol", "window_start", "sample_id", "n_ticks"])
    return scored.withColumn("action", F.when(F.col("p_up") > threshold, DO_ACTION).otherwise(NO_ACTION)).drop("prediction")


def start_live_signals(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str, model_path: str,
                       files_per_batch: int | None = None):
    """Score the windows of arriving day files with a saved model and issue their signals."""
    def batch(df: DataFrame, batch_id: int) -> None:
        trades, _ = T.clean_with_quarantine(take_up(df, output_dir, batch_id))
        write_batch(signals_of(trades, model_path), f"{output_dir}/signals", batch_id)
    return _start(_stream(spark, EXCHANGE_SCHEMA, input_dir, files_per_batch), batch, checkpoint, "live_signals")


def read_live_signals(spark: SparkSession, output_dir: str) -> DataFrame:
    """One signal per window."""
    return as_of(read_batches(spark, f"{output_dir}/signals", SIGNALS_SCHEMA), output_dir).drop("batch_id")


# Tick blocks -------------------------------------------------------------

def _renumber_from(spark: SparkSession, output_dir: str, batch_id: int, n: int) -> DataFrame:
    """Where each contract must be numbered anew after a batch, by the number of trades per hour.

    Returns ``symbol``, ``from_block`` (the block before the first changed one, as its label looks ahead), and ``first_hour``, from
    which trades must be read, with ``before``, the number of trades before it. ``first_hour`` is null when no trades are left.
    """
    counts = read_batches(spark, f"{output_dir}/counts", COUNTS_SCHEMA).where(F.col("batch_id") <= batch_id)
    now = as_of(counts, output_dir, batch_id).groupBy("symbol", "hour").agg(F.sum("n").alias("n"))
    taken_up = read_batches(spark, f"{output_dir}/files", FILES_SCHEMA).where(F.col("batch_id") == batch_id).select("source")
    replaced = as_of(counts.where(F.col("batch_id") < batch_id), output_dir, batch_id - 1).join(taken_up, "source", "left_semi")
    changed = (counts.where(F.col("batch_id") == batch_id).select("symbol", "hour").union(replaced.select("symbol", "hour"))
               .groupBy("symbol").agg(F.min("hour").alias("changed_hour")))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = now.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    unchanged = changed.join(now, "symbol", "left").groupBy("symbol").agg(F.sum(F.when(F.col("hour") < F.col("changed_hour"), F.col("n")).otherwise(0)).alias("unchanged"))
    blocks = unchanged.select("symbol", F.greatest(F.floor(F.col("unchanged") / n) - 1, F.lit(0)).cast("bigint").alias("from_block"))
    first = F.max(F.when(F.col("before") <= F.col("from_block") * n, F.struct("hour", "before")))
    return (blocks.join(hours, "symbol", "left").groupBy("symbol", "from_block").agg(first.alias("first"))
            .select("symbol", "from_block", F.col("first.hour").alias("first_hour"), F.col("first.before").alias("before")))


def start_sequence_blocks(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, n: int = 7500, threshold: float = 5):
    """Number each index contract's trades in blocks of ``n`` as day files arrive, and label a block once its successor is full.

    The number of trades per hour is the index to their order: a batch reads and numbers only the trades from the block before its
    earliest change on. Files that arrive in the order of their days cost no more than their own trades and two blocks.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        trades, _ = T.clean_with_quarantine(take_up(df, output_dir, batch_id))
        hour = F.date_trunc("HOUR", "ts").cast("timestamp_ntz")
        index = stored(trades.where(has_index_prefix("symbol")).select("source", "symbol", "ts", "seq", "price", "quantity", hour.alias("hour"), F.to_date("ts").alias("day")))
        write_batch(index, f"{output_dir}/trades", batch_id, ["day"])
        write_batch(index.groupBy("source", "symbol", "hour").agg(F.count(F.lit(1)).alias("n")), f"{output_dir}/counts", batch_id)
        starts = stored(_renumber_from(spark, output_dir, batch_id, n))
        first_day = starts.agg(F.to_date(F.min("first_hour"))).first()[0]
        known = read_batches(spark, f"{output_dir}/trades", INDEX_TRADES_SCHEMA).where((F.col("day") >= F.lit(first_day)) & (F.col("batch_id") <= batch_id))
        behind = as_of(known, output_dir, batch_id).join(starts, "symbol").where(F.col("hour") >= F.col("first_hour"))
        place = F.col("before") + F.col("_rn") - 1
        numbered = (row_number_in_order(behind, ["symbol"], ["ts", "seq"], out="_rn")
                    .withColumn("block_no", F.floor(place / n).cast("bigint")).withColumn("tick_no", (place % n + 1).cast("int"))
                    .where(F.col("block_no") >= F.col("from_block")))
        write_batch(B.label_tick_blocks(None, n, threshold, numbered=numbered), f"{output_dir}/blocks", batch_id)
        write_batch(starts.select("symbol", "from_block"), f"{output_dir}/renumbered", batch_id)
    return _start(_stream(spark, EXCHANGE_SCHEMA, input_dir, files_per_batch), batch, checkpoint, "sequence_blocks")


def read_sequence_blocks(spark: SparkSession, output_dir: str) -> DataFrame:
    """The labelled blocks that no later batch has numbered anew."""
    blocks = read_batches(spark, f"{output_dir}/blocks", BLOCKS_SCHEMA)
    later = read_batches(spark, f"{output_dir}/renumbered", RENUMBERED_SCHEMA).withColumnsRenamed({"batch_id": "later", "symbol": "of"})
    outdated = (F.col("symbol") == F.col("of")) & (F.col("later") > F.col("batch_id")) & (F.col("from_block") <= F.col("block_no"))
    return blocks.join(later, outdated, "left_anti").drop("batch_id")
