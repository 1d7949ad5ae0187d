"""Raw exchange rows to typed, deduplicated trades.

Rules:

* A day file (``source``) is rejected whole when any of its rows has a price
  that is not a decimal, a quantity that is not a whole number, a NULL match
  mark, or a time that is not ``H:mm:ss.f`` with 1 to 6 fraction digits.
* Within one file, rows sharing a match mark are fills of one match: one row
  survives, the largest quantity and, on ties, the earliest line (``seq``).
  The mark alone is the key; the contract plays no part.

A file or mark holding a large share of all rows never ends up in one task:
rejection is decided by a map-side-combined per-file count, and the top-1
per mark is computed on rows hash-partitioned by ``(source, match_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.sources.interim import stored
from tickframe.functions.columns import (normalize_symbol, parse_price, parse_quantity,
                                         parse_tick_time)

TRADE_COLUMNS = ["seq", "source", "symbol", "ts", "price", "quantity"]
QUARANTINE_COLUMNS = ["source", "total_rows", "bad_rows", "bad_price", "bad_quantity",
                      "bad_match", "bad_time"]


def parse_raw_ticks(raw: DataFrame) -> DataFrame:
    """Type the six used raw fields, keeping every row.

    Output: ``seq, source, symbol (as given), ts, price, quantity, match_id, ok``
    where ``ok`` is true exactly when all four parsed fields are non-null.
    """
    parsed = raw.select(
        "seq", "source", "symbol",
        parse_tick_time("trade_date", "trade_time").alias("ts"),
        parse_price("price").alias("price"),
        parse_quantity("quantity").alias("quantity"),
        "match_id",
    )
    ok = (F.col("price").isNotNull() & F.col("quantity").isNotNull()
          & F.col("match_id").isNotNull() & F.col("ts").isNotNull())
    return parsed.withColumn("ok", ok)


def _rule_flags(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "*",
        F.col("price").isNull().cast("long").alias("_bad_price"),
        F.col("quantity").isNull().cast("long").alias("_bad_quantity"),
        F.col("match_id").isNull().cast("long").alias("_bad_match"),
        F.col("ts").isNull().cast("long").alias("_bad_time"),
        (~F.col("ok")).cast("long").alias("_bad_rows"),
    )


def judge_files(raw: DataFrame) -> DataFrame:
    """One row per file: total rows and how many break each rule."""
    flags = _rule_flags(parse_raw_ticks(raw))
    return flags.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("_bad_rows").alias("bad_rows"),
        F.sum("_bad_price").alias("bad_price"),
        F.sum("_bad_quantity").alias("bad_quantity"),
        F.sum("_bad_match").alias("bad_match"),
        F.sum("_bad_time").alias("bad_time"),
    )


def quarantine_bad_files(raw: DataFrame) -> DataFrame:
    """The files with a broken row."""
    return judge_files(raw).where(F.col("bad_rows") > 0).select(*QUARANTINE_COLUMNS)


def dedup_matches(raw: DataFrame) -> DataFrame:
    """One row per ``(source, match_id)`` over all files, fields as given.

    Rows with a NULL mark or a quantity that is not a whole number are
    dropped first. Among the rest, the largest quantity wins and the smallest
    ``seq`` breaks ties. Idempotent: applying it to its output is a no-op.
    """
    typed = (raw.withColumn("quantity", parse_quantity("quantity"))
                .where(F.col("match_id").isNotNull() & F.col("quantity").isNotNull()))
    w = Window.partitionBy("source", "match_id").orderBy(F.desc("quantity"), F.asc("seq"))
    kept = typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select("seq", "source", "match_id", "symbol", "price", "quantity", "trade_time")


def clean_with_quarantine(raw: DataFrame, quarantine: DataFrame | None = None,
                          many_parts: bool = False) -> tuple[DataFrame, DataFrame]:
    """Return ``(trades, quarantine)``.

    ``quarantine`` may be given when it is already stored (it then need not
    be computed from the raw rows a second time); only its ``source`` is read.

    ``trades``: ``seq, source, symbol, ts, price, quantity`` with the symbol
    normalised. ``quarantine``: the rejected files with their row counts.

    Plan: the list of rejected files is stored first, so the planner knows
    how small it is and drops their rows straight after the scan. The rest
    are hash-partitioned once, by ``(source, match_id)`` and *before* they
    are parsed, so parsing and the top-1 per mark run in parallel even when
    a day file arrives as one unsplittable block; the mark spreads a large
    file over many tasks. With ``many_parts``, the rows are known to come in
    many parts: each is parsed and thinned out to one row per mark where it
    is, so that fewer and shorter rows are shuffled.
    """
    if quarantine is None:
        quarantine = stored(quarantine_bad_files(raw))
    kept_files = raw.join(quarantine.select("source"), "source", "left_anti")
    good = parse_raw_ticks(kept_files if many_parts else kept_files.repartition("source", "match_id"))
    w = Window.partitionBy("source", "match_id").orderBy(F.desc("quantity"), F.asc("seq"))
    kept = good.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    trades = kept.select("seq", "source", normalize_symbol("symbol").alias("symbol"),
                         "ts", "price", "quantity")
    return trades, quarantine


def clean_exchange_ticks(raw: DataFrame) -> DataFrame:
    """Typed trades, one per match, from the files that have no broken row."""
    return clean_with_quarantine(raw)[0]


def normalize_symbols(raw: DataFrame, max_length: int = 5) -> DataFrame:
    """Each distinct raw symbol spelling with its contract id and filter flags."""
    from tickframe.functions.columns import has_index_prefix
    counts = raw.groupBy(F.col("symbol").alias("raw_symbol")).agg(F.count(F.lit(1)).alias("n_rows"))
    sym = normalize_symbol("raw_symbol")
    return counts.select(
        "raw_symbol",
        sym.alias("symbol"),
        (has_index_prefix(sym) & (F.length(sym) <= max_length)).alias("keep_window"),
        has_index_prefix(sym).alias("keep_block"),
        "n_rows",
    )
