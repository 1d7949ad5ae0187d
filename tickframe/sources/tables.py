"""Reading the project's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs so that the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXCHANGE_TICKS = "exchange_ticks"
SAMPLE_OUTCOMES = "sample_outcomes"
TRADE_SIGNALS = "trade_signals"
MODEL_SCORES = "model_scores"
TRADE_LOG = "trade_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def exchange_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXCHANGE_TICKS)


def sample_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAMPLE_OUTCOMES)


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_SIGNALS)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_LOG)
