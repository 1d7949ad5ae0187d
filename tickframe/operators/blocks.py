"""Fixed-count tick blocks and the standardised sequence dataset.

Per contract, across all files and days, trades are numbered 1, 2, ... in
``(ts, seq)`` order with the chunked running count (a contract may hold a
large share of all trades), and cut into consecutive blocks of ``n``. A
short last block is dropped. Block ``b`` is labelled by the move from its
first price to block ``b + 1``'s last price; the last full block has no
successor and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import NO_UP, UP, format_stamp, has_index_prefix
from tickframe.operators.scan import row_number_in_order
from tickframe.operators.splits import exact_split

BLOCK_KEYS = ["symbol", "block_no"]
BLOCK_COLUMNS = ["symbol", "block_no", "sample_id", "first_ts", "last_ts", "n_ticks",
                 "first_price", "last_price", "label"]


def numbered_ticks(trades: DataFrame, n: int = 7500) -> DataFrame:
    """Index-futures trades (any symbol length) with their block number and
    their 1-based position ``tick_no`` inside the block."""
    kept = trades.where(has_index_prefix("symbol")).select("symbol", "ts", "seq", "price", "quantity")
    numbered = row_number_in_order(kept, ["symbol"], ["ts", "seq"], out="_rn")
    block = F.floor((F.col("_rn") - 1) / F.lit(n)).cast("bigint")
    return (numbered.withColumn("block_no", block)
                    .withColumn("tick_no", (F.col("_rn") - F.col("block_no") * F.lit(n)).cast("int"))
                    .drop("_rn"))


def label_tick_blocks(trades: DataFrame, n: int = 7500, threshold: float = 5,
                      numbered: DataFrame | None = None) -> DataFrame:
    """One row per labelled full block of ``n`` ticks.

    Only each block's edge ticks are read (``tick_no`` 1 and ``n``): two rows
    per block, so no aggregate runs over the ticks themselves. A block is
    full when its tick ``n`` exists; its successor is block ``block_no + 1``,
    matched by an equi-join on ``(symbol, block_no)`` rather than a window
    over all blocks of a contract (a contract may hold most trades).
    """
    ticks = numbered if numbered is not None else numbered_ticks(trades, n)
    edges = (ticks.where(F.col("tick_no").isin(1, n))
             .groupBy(*BLOCK_KEYS)
             .agg(F.max("tick_no").alias("_top"),
                  F.min_by("ts", "tick_no").alias("first_ts"), F.max_by("ts", "tick_no").alias("last_ts"),
                  F.min_by("price", "tick_no").alias("first_price"),
                  F.max_by("price", "tick_no").alias("last_price"))
             .where(F.col("_top") == n))
    successor = edges.select("symbol", (F.col("block_no") - 1).alias("block_no"),
                             F.col("first_ts").alias("_next_first"),
                             F.col("last_price").alias("_next_last"))
    nxt = edges.join(successor, BLOCK_KEYS, "inner")
    move = F.col("_next_last") - F.col("first_price")
    return nxt.select(
        "symbol", "block_no",
        F.concat(F.col("symbol"), F.lit("_"), format_stamp("_next_first"), F.lit("_"),
                 F.col("block_no").cast("string")).alias("sample_id"),
        "first_ts", "last_ts", F.lit(n).cast("bigint").alias("n_ticks"), "first_price", "last_price",
        F.when(move > F.lit(threshold), F.lit(UP)).otherwise(F.lit(NO_UP)).alias("label"))


def block_ticks(numbered: DataFrame) -> DataFrame:
    """Tick arrays per block in ``(ts, seq)`` order."""
    tick = F.struct("ts", "seq", "price", "quantity")
    return numbered.groupBy(*BLOCK_KEYS).agg(F.sort_array(F.collect_list(tick)).alias("ticks"))


def split_by_contract(blocks: DataFrame, seed: int = 42, val_ratio: float = 0.2) -> DataFrame:
    """Per (year of first tick, contract): exactly floor(val_ratio * k) blocks are val."""
    keys = blocks.select(*BLOCK_KEYS, F.year("first_ts").alias("year"), "label")
    return exact_split(keys, ["year", "symbol"], BLOCK_KEYS, seed,
                       parts=(("val", val_ratio),), rest="train")


def fit_scaler(numbered: DataFrame, assigned: DataFrame, split: str = "train") -> DataFrame:
    """Mean and population deviation of price and quantity over the chosen split's ticks.

    A zero deviation becomes 1. ``n`` counts ticks.
    """
    chosen = assigned.where(F.col("split") == split).select(*BLOCK_KEYS)
    ticks = numbered.join(chosen, BLOCK_KEYS, "left_semi")
    stats = ticks.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("price").cast("double")).alias("pm"),
        F.stddev_pop(F.col("price").cast("double")).alias("ps"),
        F.avg(F.col("quantity").cast("double")).alias("qm"),
        F.stddev_pop(F.col("quantity").cast("double")).alias("qs"))

    def scale(c):
        return F.when(F.col(c) == 0, F.lit(1.0)).otherwise(F.col(c))

    rows = F.array(
        F.struct(F.lit("price").alias("channel"), F.col("pm").alias("mean"), scale("ps").alias("scale")),
        F.struct(F.lit("quantity").alias("channel"), F.col("qm").alias("mean"), scale("qs").alias("scale")))
    return stats.select(F.inline(rows), "n")


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted statistics as ``{channel: (mean, scale)}`` (two rows)."""
    return {r["channel"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def standardize_global(blocks_with_ticks: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``(price - mean) / scale`` per tick, then the same for quantity, as floats."""
    (pm, ps), (qm, qs) = stats["price"], stats["quantity"]
    def z(field, m, s):
        if m is None:
            return F.transform(F.col("ticks"), lambda t: F.lit(None).cast("double"))
        return F.transform(F.col("ticks"),
                           lambda t: (t.getField(field).cast("double") - F.lit(m)) / F.lit(s))
    feats = F.concat(z("price", pm, ps), z("quantity", qm, qs)).cast("array<float>")
    return blocks_with_ticks.withColumn("features", feats)
