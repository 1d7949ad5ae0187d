"""Jobs that cut tick blocks and build the standardised sequence dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import blocks as B
from tickframe.plans.market import TRADES_CTE, stored_trades, trades
from tickframe.sources.files import name_files, read_class_folders, write_csv_per_key
from tickframe.sources.interim import scratch_path


def label_tick_blocks(spark: SparkSession, data_dir: str, n: int = 7500) -> DataFrame:
    """Labelled blocks of ``n`` consecutive trades per index contract."""
    return B.label_tick_blocks(trades(spark, data_dir), n)


def split_by_contract(spark: SparkSession, data_dir: str, n: int = 7500, seed: int = 42) -> DataFrame:
    """Validation share of each year and contract's blocks, the rest train."""
    return B.split_by_contract(B.label_tick_blocks(trades(spark, data_dir), n), seed)


def _fitted(spark: SparkSession, data_dir: str, n: int, seed: int):
    numbered = B.numbered_ticks(stored_trades(spark, data_dir), n)
    blocks = B.label_tick_blocks(None, n, numbered=numbered)
    assigned = B.split_by_contract(blocks, seed)
    return numbered, blocks, assigned


def fit_scaler(spark: SparkSession, data_dir: str, n: int = 7500, seed: int = 42,
               split: str = "train") -> DataFrame:
    """Per-channel mean and population deviation over the training blocks' ticks."""
    numbered, _, assigned = _fitted(spark, data_dir, n, seed)
    return B.fit_scaler(numbered, assigned, split)


def standardize_global(spark: SparkSession, data_dir: str, n: int = 7500, seed: int = 42) -> DataFrame:
    """Every block's ticks standardised with the training statistics."""
    numbered, blocks, assigned = _fitted(spark, data_dir, n, seed)
    stats = B.scaler_values(B.fit_scaler(numbered, assigned))
    ticks = B.block_ticks(numbered).join(blocks.select(*B.BLOCK_KEYS), B.BLOCK_KEYS, "left_semi")
    return B.standardize_global(ticks, stats).select("symbol", "block_no", "features")


def sequence_dataset(spark: SparkSession, data_dir: str, n: int = 7500, seed: int = 42) -> DataFrame:
    """Labelled blocks as standardised two-channel sequences, split by year and contract."""
    numbered, blocks, assigned = _fitted(spark, data_dir, n, seed)
    stats = B.scaler_values(B.fit_scaler(numbered, assigned))
    ticks = B.block_ticks(numbered)
    rows = assigned.join(blocks.select(*B.BLOCK_KEYS, "sample_id"), B.BLOCK_KEYS, "inner") \
                   .join(ticks, B.BLOCK_KEYS, "inner")
    return B.standardize_global(rows, stats).select("symbol", "block_no", "sample_id", "label",
                                                    "split", "features")


def write_sequence_dataset(dataset: DataFrame, scaler: DataFrame, path: str) -> None:
    """Store the scaler table and the sequences partitioned by split and label."""
    scaler.write.parquet(f"{path}/scaler")
    dataset.write.partitionBy("split", "label").parquet(f"{path}/sequences")


def write_blocks(spark: SparkSession, data_dir: str, path: str, n: int = 7500) -> None:
    """Store labelled blocks with their ticks, partitioned by year and contract."""
    numbered = B.numbered_ticks(trades(spark, data_dir), n)
    blocks = B.label_tick_blocks(None, n, numbered=numbered)
    rows = blocks.join(B.block_ticks(numbered), B.BLOCK_KEYS, "inner")
    rows.withColumn("year", F.year("first_ts")).write \
        .partitionBy("year", "symbol").parquet(path)


def write_split_folders(spark: SparkSession, data_dir: str, path: str | None = None, n: int = 7500, seed: int = 42) -> DataFrame:
    """Write each labelled block as ``<year>/<split>/<label>/<sample_id>.csv`` and read the folders back, one row per line.

    This is the layout that sequence training reads. A file holds ``n`` ticks, so numbering its lines is a small task.
    """
    root = path or scratch_path(spark, "split-folders")
    numbered, blocks, assigned = _fitted(spark, data_dir, n, seed)
    named = assigned.join(blocks.select(*B.BLOCK_KEYS, "sample_id"), B.BLOCK_KEYS)
    ticks = numbered.join(named, B.BLOCK_KEYS).withColumnsRenamed({"price": "Price", "quantity": "Quantity"})
    folders, parts = ["year", "split", "label", "sample_id"], scratch_path(spark, "split-parts")
    write_csv_per_key(ticks, parts, folders, ["tick_no"], ["Price", "Quantity"])
    name_files(spark, parts, root, folders)
    lines = Window.partitionBy("sample_id").orderBy("_block", "row_in_file")
    return read_class_folders(spark, root, above="year").select(
        F.col("year").cast("int").alias("year"), "split", "label", "sample_id", F.row_number().over(lines).alias("position"),
        F.col("Price").alias("price"), F.col("Quantity").alias("quantity"))


# Reference SQL (DuckDB) for the jobs above, at the default block size.
def blocks_cte(n: int = 7500) -> str:
    return TRADES_CTE + rf""",
numbered AS (
  SELECT symbol, ts, seq, price, quantity,
         (row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) - 1) // {n} AS block_no
  FROM trades WHERE symbol LIKE 'TXF%' OR symbol LIKE 'MXF%'),
blk AS (
  SELECT symbol, block_no, count(*) AS n_ticks,
         min(ts) AS first_ts0, arg_min(ts, (ts, seq)) AS first_ts, arg_max(ts, (ts, seq)) AS last_ts,
         arg_min(price, (ts, seq)) AS first_price, arg_max(price, (ts, seq)) AS last_price
  FROM numbered GROUP BY 1, 2 HAVING count(*) = {n}),
nx AS (
  SELECT *, lead(first_ts) OVER w AS nf, lead(last_price) OVER w AS nl, lead(block_no) OVER w AS nn
  FROM blk WINDOW w AS (PARTITION BY symbol ORDER BY block_no)),
blocks AS (
  SELECT symbol, block_no, symbol || '_' || strftime(nf, '%Y%m%d_%H%M%S') || '_' || block_no AS sample_id,
         first_ts, last_ts, n_ticks, first_price, last_price,
         CASE WHEN nl - first_price > 5 THEN 'up_trend' ELSE 'no_up_trend' END AS label
  FROM nx WHERE nn = block_no + 1),
split_ranked AS (
  SELECT *, year(first_ts) AS year,
         row_number() OVER (PARTITION BY year(first_ts), symbol
                            ORDER BY md5('42:' || symbol || ':' || block_no), symbol, block_no) AS r,
         count(*) OVER (PARTITION BY year(first_ts), symbol) AS k
  FROM blocks),
assigned AS (
  SELECT *, CASE WHEN r <= floor(k * 0.2) THEN 'val' ELSE 'train' END AS split FROM split_ranked)"""


LABEL_TICK_BLOCKS_SQL = "WITH " + blocks_cte() + r"""
SELECT symbol, block_no, sample_id, first_ts, last_ts, n_ticks, first_price, last_price, label FROM blocks"""

SPLIT_BY_CONTRACT_SQL = "WITH " + blocks_cte() + r"""
SELECT symbol, block_no, year, label, split FROM assigned"""

def split_folders_sql(n: int = 7500) -> str:
    return "WITH " + blocks_cte(n) + r"""
SELECT a.year, a.split, a.label, a.sample_id, row_number() OVER (PARTITION BY symbol, block_no ORDER BY n.ts, n.seq) AS position,
       n.price, n.quantity
FROM assigned a JOIN numbered n USING (symbol, block_no)"""


WRITE_SPLIT_FOLDERS_SQL = split_folders_sql()

FIT_SCALER_SQL = "WITH " + blocks_cte() + r""",
t AS (SELECT n.* FROM numbered n JOIN assigned a USING (symbol, block_no) WHERE a.split = 'train'),
s AS (SELECT count(*) AS n, avg(CAST(price AS DOUBLE)) AS pm, stddev_pop(CAST(price AS DOUBLE)) AS ps,
             avg(CAST(quantity AS DOUBLE)) AS qm, stddev_pop(CAST(quantity AS DOUBLE)) AS qs FROM t)
SELECT 'price' AS channel, pm AS mean, CASE WHEN ps = 0 THEN 1.0 ELSE ps END AS scale, n FROM s
UNION ALL
SELECT 'quantity', qm, CASE WHEN qs = 0 THEN 1.0 ELSE qs END, n FROM s"""
