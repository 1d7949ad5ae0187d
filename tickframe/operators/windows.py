"""Time windows over trades and their trend labels.

Windows are ``[start, start + width)`` aligned to midnight, per file and
contract. Spark's ``window`` is aligned to the epoch, which is the same thing
for every width that divides a day; other widths are refused.

A window is labelled by the window that follows it: ``up_trend`` when the
next window's last price minus this window's first price is strictly above
the threshold, else ``no_up_trend``. By default only an adjacent next window
counts (the window starting exactly at this one's end); the last window of
a file and contract, and any window followed by a gap, get no label.

Plan shape: without tick arrays, the per-window summary is a hash
aggregate on ``(source, symbol, window_start)``, combined map-side. With
tick arrays, trades are shuffled once on the window key and both the
summary and the arrays are aggregated from that one shuffle (Spark reuses
the exchange), so cleaning runs once. The next-window lookup runs on
summary rows only (at most ``86400 / width`` per file, contract and day),
and the labels are joined to the arrays on the window key, so no shuffle
keyed by file and contract alone carries tick data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import NO_UP, UP, keep_for_windows, sample_id

DAY_SECONDS = 86_400
WINDOW_KEYS = ["source", "symbol", "window_start"]
TICK_STRUCT = "struct<ts:timestamp_ntz,seq:bigint,price:decimal(18,4),quantity:bigint>"


def _check_width(width: int) -> None:
    if width <= 0 or DAY_SECONDS % width:
        raise ValueError(f"window width {width}s must divide a day")


def window_start(ts: str | Column, width: int) -> Column:
    _check_width(width)
    return F.window(ts, f"{width} seconds").start


def _first_by_time(value: str) -> Column:
    return F.min(F.struct("ts", "seq", value)).getField(value)


def _last_by_time(value: str) -> Column:
    return F.max(F.struct("ts", "seq", value)).getField(value)


def window_summary(trades: DataFrame, width: int = 50, with_quantity_range: bool = False) -> DataFrame:
    """Tick count, first/last/low/high price and volume per window.

    ``with_quantity_range`` adds ``min_quantity`` and ``max_quantity``, which
    tell whether a window's quantity channel is constant.
    """
    aggs = [F.count(F.lit(1)).alias("n_ticks"),
            _first_by_time("price").alias("first_price"),
            _last_by_time("price").alias("last_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("quantity").alias("total_quantity")]
    if with_quantity_range:
        aggs += [F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity")]
    return _with_window(trades, width).groupBy(*WINDOW_KEYS).agg(*aggs)


def _with_window(trades: DataFrame, width: int) -> DataFrame:
    if "window_start" in trades.columns:
        return trades
    return trades.withColumn("window_start", window_start("ts", width))


def window_ticks(trades: DataFrame, width: int = 50, with_bounds: bool = False) -> DataFrame:
    """Tick arrays per window in ``(ts, seq)`` order.

    With ``with_bounds``, also each channel's lowest and highest value
    (``p_lo, p_hi, q_lo, q_hi`` as doubles), combined map-side so encoders
    need not scan the arrays for them.
    """
    tick = F.struct("ts", "seq", "price", "quantity")
    aggs = [F.sort_array(F.collect_list(tick)).alias("ticks")]
    if with_bounds:
        aggs += [F.min("price").cast("double").alias("p_lo"), F.max("price").cast("double").alias("p_hi"),
                 F.min("quantity").cast("double").alias("q_lo"),
                 F.max("quantity").cast("double").alias("q_hi")]
    return _with_window(trades, width).groupBy(*WINDOW_KEYS).agg(*aggs)


def index_window_trades(trades: DataFrame, max_length: int | None = 5) -> DataFrame:
    return trades.where(keep_for_windows("symbol", max_length))


def label_windows(summary: DataFrame, width: int = 50, threshold: float = 5,
                  gap: str = "adjacent") -> DataFrame:
    """Label window summaries by their successor in the same file and contract.

    ``gap='adjacent'`` keeps only windows whose successor starts at their end;
    ``gap='next_observed'`` uses the next window with trades, however far.
    Adds ``window_end``, ``next_start``, ``next_last_price``, ``sample_id``,
    ``label`` and ``gap_seconds``.
    """
    _check_width(width)
    w = Window.partitionBy("source", "symbol").orderBy("window_start")
    nxt = (summary
           .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {width} SECONDS"))
           .withColumn("next_start", F.lead("window_start").over(w))
           .withColumn("next_last_price", F.lead("last_price").over(w))
           .where(F.col("next_start").isNotNull()))
    if gap == "adjacent":
        nxt = nxt.where(F.col("next_start") == F.col("window_end"))
    elif gap != "next_observed":
        raise ValueError("gap must be 'adjacent' or 'next_observed'")
    move = F.col("next_last_price") - F.col("first_price")
    return (nxt
            .withColumn("sample_id", sample_id("symbol", "next_start"))
            .withColumn("label", F.when(move > F.lit(threshold), F.lit(UP)).otherwise(F.lit(NO_UP)))
            .withColumn("gap_seconds",
                        F.timestamp_diff("SECOND", F.col("window_end"), F.col("next_start"))))


LABELLED_COLUMNS = ["source", "symbol", "window_start", "window_end", "sample_id", "n_ticks",
                    "first_price", "last_price", "label"]


def label_time_windows(trades: DataFrame, width: int = 50, threshold: float = 5,
                       max_length: int | None = 5, with_ticks: bool = True,
                       gap: str = "adjacent", with_bounds: bool = False) -> DataFrame:
    """Labelled windows of index-futures trades, with their tick arrays.

    ``with_bounds`` adds the channel bounds of :func:`window_ticks`. Without
    ticks, the rows carry ``next_last_price`` and the channel ranges
    (``min_price``, ``max_price``, ``min_quantity``, ``max_quantity``)
    instead, which is enough to decide splits before wide arrays are built.
    """
    kept = index_window_trades(trades, max_length)
    if with_ticks:
        # One shuffle of trades on the window key feeds both aggregates; the
        # explicit NULL filter keeps the two branches identical below it.
        kept = (kept.withColumn("window_start", window_start("ts", width))
                    .where(F.col("window_start").isNotNull())
                    .repartition(*WINDOW_KEYS))
    summary = window_summary(kept, width, with_quantity_range=True)
    if with_ticks:
        # Always true (a window's smallest quantity is at most its largest),
        # but it makes this branch read the same columns as the tick arrays,
        # so both aggregates sit on one identical, reused shuffle.
        summary = summary.where(F.col("min_quantity") <= F.col("max_quantity"))
    labelled = label_windows(summary, width, threshold, gap)
    if not with_ticks:
        return labelled.select(*LABELLED_COLUMNS, "next_last_price", "min_price", "max_price",
                               "min_quantity", "max_quantity")
    ticks = window_ticks(kept, width, with_bounds)
    extra = ["p_lo", "p_hi", "q_lo", "q_hi"] if with_bounds else []
    return labelled.join(ticks, WINDOW_KEYS, "inner").select(*LABELLED_COLUMNS, "ticks", *extra)


def up_trend_windows(trades: DataFrame, width: int = 50, threshold: float = 5) -> DataFrame:
    """Windows labelled up-trend with the two prices that decide the label."""
    labelled = label_time_windows(trades, width, threshold, with_ticks=False)
    return (labelled.where(F.col("label") == UP)
            .select("source", "symbol", "window_start", "sample_id", "first_price",
                    "next_last_price",
                    (F.col("next_last_price") - F.col("first_price")).alias("move")))


def label_next_observed(trades: DataFrame, width: int = 50, threshold: float = 5) -> DataFrame:
    """Label each window by the next window with trades, adjacent or not."""
    kept = index_window_trades(trades)
    labelled = label_windows(window_summary(kept, width), width, threshold, gap="next_observed")
    return labelled.select("source", "symbol", "window_start", "sample_id", "label",
                           F.col("gap_seconds").cast("bigint").alias("gap_seconds"))


def forward_outcomes(trades: DataFrame, width: int = 50, threshold: float = 5) -> DataFrame:
    """Points gained by acting at a labelled window's end: next last minus own last."""
    labelled = label_time_windows(trades, width, threshold, with_ticks=False)
    return labelled.select("source", "sample_id",
                           (F.col("next_last_price") - F.col("last_price")).alias("if_trade"))


def label_balance(windows: DataFrame) -> DataFrame:
    """Labelled windows and up-trend share per contract and trading day."""
    return (windows.groupBy("symbol", F.to_date("window_start").alias("trade_day"))
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.count_if(F.col("label") == UP).alias("n_up"))
            .withColumn("up_share", F.col("n_up") / F.col("n_windows")))


def sample_id_collisions(windows: DataFrame) -> DataFrame:
    """Sample names produced by more than one file."""
    return (windows.groupBy("sample_id")
            .agg(F.count_distinct("source").alias("n_sources"),
                 F.count_distinct("label").alias("n_labels"),
                 F.min("source").alias("first_source"))
            .where(F.col("n_sources") > 1))


def _ticks_encodable(summary_ticks: Column) -> Column:
    prices = F.transform(summary_ticks, lambda t: t.getField("price"))
    qty = F.transform(summary_ticks, lambda t: t.getField("quantity"))
    return ((F.size(summary_ticks) > 1) & (F.array_min(prices) < F.array_max(prices))
            & (F.array_min(qty) < F.array_max(qty)))


def window_density(trades: DataFrame, width: int = 50) -> DataFrame:
    """Ticks per window per contract, and how many windows are encodable."""
    per_window = (trades.withColumn("window_start", window_start("ts", width))
                  .groupBy(*WINDOW_KEYS)
                  .agg(F.count(F.lit(1)).alias("n_ticks"),
                       F.min("price").alias("lo_p"), F.max("price").alias("hi_p"),
                       F.min("quantity").alias("lo_q"), F.max("quantity").alias("hi_q")))
    encodable = ((F.col("n_ticks") > 1) & (F.col("lo_p") < F.col("hi_p"))
                 & (F.col("lo_q") < F.col("hi_q")))
    return (per_window.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.min("n_ticks").alias("min_ticks"),
                 F.max("n_ticks").alias("max_ticks"),
                 F.avg("n_ticks").alias("avg_ticks"),
                 F.count_if(encodable).alias("n_encodable")))


def window_tick_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ticks per window per contract."""
    q = F.percentile_approx("n_ticks", [0.5, 0.9, 0.99], accuracy)
    return (summary.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_windows"), q.alias("_q"))
            .select("symbol", "n_windows",
                    F.col("_q")[0].cast("bigint").alias("q50"),
                    F.col("_q")[1].cast("bigint").alias("q90"),
                    F.col("_q")[2].cast("bigint").alias("q99")))
