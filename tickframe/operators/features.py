"""A short description of each time window from all of its trades, as input for a trend classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators import windows as W


def describe_windows(trades: DataFrame, width: int = 50, max_length: int | None = 5) -> DataFrame:
    """``source``, ``symbol``, ``window_start``, ``n_ticks`` and ``features`` of every index-futures window that has a trade.

    The features are the number and volume of trades (as logarithms), the move from first to last price, the range, where
    the mean and the volume-weighted price lie, and the deviation of prices. Sums are exact decimals, so the features of a
    window don't depend on how its trades are spread over tasks. No tick arrays are built.
    """
    kept = W.index_window_trades(trades, max_length).withColumn("window_start", W.window_start("ts", width))
    price, quantity = F.col("price"), F.col("quantity")
    sums = kept.groupBy(*W.WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.sum("quantity").alias("volume"), F.sum("price").alias("total"),
        F.sum(price * price).alias("squares"), F.sum(price * quantity).alias("paid"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.min(F.struct("ts", "seq", "price"))["price"].alias("first"), F.max(F.struct("ts", "seq", "price"))["price"].alias("last"))
    n, mean = F.col("n_ticks"), F.col("total").cast("double") / F.col("n_ticks")
    first = F.col("first").cast("double")
    spread = F.sqrt(F.greatest(F.lit(0.0), (F.col("squares") * n - F.col("total") * F.col("total")).cast("double")) / (n * n))
    paid = F.when(F.col("volume") > 0, F.col("paid").cast("double") / F.col("volume")).otherwise(mean)
    features = F.array(F.log1p(n.cast("double")), F.log1p(F.greatest(F.col("volume"), F.lit(0)).cast("double")), (F.col("last") - F.col("first")).cast("double"),
                       (F.col("high") - F.col("low")).cast("double"), mean - first, paid - first, F.col("last").cast("double") - mean, spread)
    return sums.select(*W.WINDOW_KEYS, "n_ticks", features.alias("features"))
