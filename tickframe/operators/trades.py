"""Strategy trade logs: lenient times, entry/exit pairing, round-trip
statistics and histograms.

A log lists an entry row and an exit row per trade number, in any order.
The entry is the first row (by ``row_id``, the file order) whose type
contains ``'Entry'``; the exit the first containing ``'Exit'``
(case-sensitive). Pairing is one aggregate per ``(log_name, trade_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import minutes_between, parse_log_time, trade_side
from tickframe.operators.scan import row_number_in_order

VALID_TYPES = ("Entry Long", "Entry Short", "Exit Long", "Exit Short")

# Histogram layouts: (measure, lower edge, bin width, number of bins).
PRICE_BINS = ("price_diff", -100.0, 1.0, 200)
DURATION_BINS = ("duration", 0.0, 1.0, 400)


def parse_log_times(log: DataFrame) -> DataFrame:
    """Each row with its side ('Entry'/'Exit'/NULL) and leniently read time."""
    return log.select("row_id", "log_name", "trade_no", trade_side("type").alias("side"),
                      parse_log_time("date_time").alias("ts"))


def _first_side(side: str, value: str) -> Column:
    """``value`` of the first row (by ``row_id``) of one side; a hash aggregate."""
    return F.min_by(value, F.when(F.col("side") == side, F.col("row_id")))


def _paired(log: DataFrame, *more: Column) -> DataFrame:
    """The first entry and the first exit of each trade, side by side; ``more`` aggregates see ``type`` and ``side`` too."""
    typed = log.select("log_name", "trade_no", "row_id", "price_twd", "type",
                       trade_side("type").alias("side"), parse_log_time("date_time").alias("ts"))
    return typed.groupBy("log_name", "trade_no").agg(
        _first_side("Entry", "price_twd").alias("entry_price"), _first_side("Entry", "ts").alias("entry_ts"),
        _first_side("Exit", "price_twd").alias("exit_price"), _first_side("Exit", "ts").alias("exit_ts"), *more)


def round_trips(log: DataFrame) -> DataFrame:
    """Per trade: price difference (exit - entry) and holding time in minutes.

    A trade missing a side, a price or a time keeps its row with NULLs.
    """
    return _paired(log).select(
        "log_name", "trade_no",
        (F.col("exit_price") - F.col("entry_price")).alias("price_diff"),
        minutes_between("entry_ts", "exit_ts").alias("duration_minutes"))


def long_trips(log: DataFrame) -> DataFrame:
    """Round trips that bought first, with their entry time: only those with both prices and a readable entry time."""
    pairs = _paired(log, _first_side("Entry", "type").alias("entry_type"))
    trips = pairs.select("log_name", "trade_no", "entry_ts", "entry_type",
                         (F.col("exit_price") - F.col("entry_price")).alias("price_diff"))
    return (trips.where(F.col("price_diff").isNotNull() & F.col("entry_ts").isNotNull() & F.col("entry_type").contains("Long"))
            .drop("entry_type"))


def earned_trips(log: DataFrame) -> DataFrame:
    """Every trade with its times and the ``points`` it earned, which a short trade earns when the price falls.

    ``points`` is null where a price or a time is missing.
    """
    pairs = _paired(log, _first_side("Entry", "type").alias("entry_type"))
    rise = F.when(F.col("entry_ts").isNotNull() & F.col("exit_ts").isNotNull(), F.col("exit_price") - F.col("entry_price"))
    return pairs.select("log_name", "trade_no", "entry_ts", "exit_ts",
                        F.when(F.col("entry_type").contains("Short"), -rise).otherwise(rise).alias("points"))


def unmatched_trades(log: DataFrame) -> DataFrame:
    """Trades without an entry row, without an exit row, or without both."""
    side = trade_side("type")
    agg = log.groupBy("log_name", "trade_no").agg(
        F.count_if(side == "Entry").alias("n_entry"), F.count_if(side == "Exit").alias("n_exit"))
    missing = (F.when((F.col("n_entry") == 0) & (F.col("n_exit") == 0), F.lit("both"))
                .when(F.col("n_entry") == 0, F.lit("entry"))
                .when(F.col("n_exit") == 0, F.lit("exit")))
    return agg.where(missing.isNotNull()).select("log_name", "trade_no", missing.alias("missing"))


def trade_numbers_in_order(log: DataFrame) -> DataFrame:
    """Trade numbers of each log in order of first appearance."""
    firsts = log.groupBy("log_name", "trade_no").agg(F.min("row_id").alias("first_row_id"))
    ranked = row_number_in_order(firsts, ["log_name"], ["first_row_id"], out="position")
    return ranked.select("log_name", "trade_no", "first_row_id",
                         F.col("position").cast("bigint").alias("position"))


def holding_time_by_log(trips: DataFrame) -> DataFrame:
    """Per log: trades, pairing success, price-difference and holding-time statistics."""
    return trips.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count("price_diff").alias("n_priced"),
        F.count("duration_minutes").alias("n_timed"),
        F.sum("price_diff").cast("decimal(38,2)").alias("sum_price_diff"),
        F.avg(F.col("price_diff").cast("double")).alias("avg_price_diff"),
        F.avg("duration_minutes").alias("avg_minutes"),
        F.min("duration_minutes").alias("min_minutes"),
        F.max("duration_minutes").alias("max_minutes"))


def validate_trade_log(log: DataFrame, quarantine: bool = False) -> DataFrame:
    """Per log: repeated rows, odd types, unreadable times and missing prices.

    With ``quarantine=True`` return the rows with an odd type or unreadable time.
    """
    bad_type = ~F.col("type").isin(*VALID_TYPES)
    bad_time = parse_log_time("date_time").isNull()
    if quarantine:
        return log.where(bad_type | bad_time)
    others = [c for c in log.columns if c != "row_id"]
    counts = log.groupBy(*others).agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(bad_type).alias("bt"), F.count_if(bad_time).alias("btm"),
        F.count_if(F.col("price_twd").isNull()).alias("np"))
    return counts.groupBy("log_name").agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.col("k") - 1).alias("n_repeated"),
        F.sum("bt").alias("n_bad_type"),
        F.sum("btm").alias("n_bad_time"),
        F.sum("np").alias("n_null_price")).select(
            "log_name", *[F.col(c).cast("bigint").alias(c) for c in
                          ("n_rows", "n_repeated", "n_bad_type", "n_bad_time", "n_null_price")])


def _bin(value: Column, lo: float, width: float, nbins: int) -> Column:
    """Left-closed bins on [lo, lo + nbins*width], the last closed on both sides."""
    hi = lo + width * nbins
    raw = F.floor((value - F.lit(lo)) / F.lit(width)).cast("int")
    return F.when((value >= F.lit(lo)) & (value <= F.lit(hi)), F.least(raw, F.lit(nbins - 1)))


def _measures(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    m = F.array(
        F.struct(F.lit(PRICE_BINS[0]).alias("measure"),
                 _bin(F.col("price_diff").cast("double"), *PRICE_BINS[1:]).alias("bin")),
        F.struct(F.lit(DURATION_BINS[0]).alias("measure"),
                 _bin(F.col("duration_minutes"), *DURATION_BINS[1:]).alias("bin")))
    return trips.select(*keys, F.inline(m))


def histograms(trips: DataFrame, keys: Sequence[str] = ("log_name",)) -> DataFrame:
    """Counts in every bin of both layouts per group, empty bins with 0.

    Counts are aggregated per ``(keys, measure, bin)`` and gathered into one
    map per group (at most 600 entries); the full grid is generated from
    that map, so there is no join against a bin table.
    """
    keys = list(keys)
    counts = (_measures(trips, keys).where(F.col("bin").isNotNull())
              .groupBy(*keys, "measure", "bin").count())
    entry = F.struct(F.concat_ws(":", "measure", F.col("bin").cast("string")), F.col("count"))
    per_group = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("m"))
    if keys:
        # Groups whose values all fall outside the bins still get a zero grid.
        groups = trips.select(*keys).distinct()
        per_group = groups.join(per_group, keys, "left")
    layouts = F.array(*[F.struct(F.lit(name).alias("measure"), F.lit(lo).alias("lo0"),
                                 F.lit(width).alias("width"), F.lit(n).alias("nbins"))
                        for name, lo, width, n in (PRICE_BINS, DURATION_BINS)])
    grid = (per_group.select(*keys, "m", F.inline(layouts))
            .select(*keys, "m", "measure", "lo0", "width",
                    F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin")))
    key = F.concat_ws(":", "measure", F.col("bin").cast("string"))
    return grid.select(*keys, "measure", "bin",
                       (F.col("lo0") + F.col("bin") * F.col("width")).alias("lo"),
                       F.coalesce(F.try_element_at("m", key), F.lit(0)).cast("bigint").alias("count"))


def quantiles(trips: DataFrame, probs: Sequence[float] = (0.05, 0.5, 0.95),
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of price difference and holding time per log."""
    long = trips.select("log_name", F.inline(F.array(
        F.struct(F.lit("price_diff").alias("measure"), F.col("price_diff").cast("double").alias("x")),
        F.struct(F.lit("duration").alias("measure"), F.col("duration_minutes").alias("x")))))
    q = F.percentile_approx("x", list(probs), accuracy)
    return (long.where(F.col("x").isNotNull()).groupBy("log_name", "measure")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("log_name", "measure", "n",
                    *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probs)]))
