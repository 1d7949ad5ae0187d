"""Mix the sources of a corpus to target weights, repeating small sources a bounded number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.operators.scan import row_number_in_order
from tickframe.sources.interim import stored

MAX_EPOCHS = 3
#: Documents of a source are drawn in so many seeded slices, so that choosing among them stays small.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    names = row_number_in_order(sources.select("source").distinct(), [], [F.asc_nulls_last("source")], out="place")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return names.select("source", turn.cast("double").alias("weight"))


def water_level(sources: DataFrame, max_epochs: float) -> float:
    """Words per unit of weight, so that clamped targets still sum to all words.

    Every round clamps the sources whose share exceeds ``max_epochs`` times their size and
    spreads what they leave over the others by weight. The level only rises, so it ends when
    a round clamps no further source. Only the sums of a round reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap <= F.lit(level) * F.col("weight")
        total, fixed, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))).first()
        if count == clamped or not weight:
            return level
        level, clamped = max(level, (total - (fixed or 0.0)) / weight), count


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: str = "size",
                max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and the column named by ``size``; ``weights`` has ``source``
    (null is a source too) and a positive ``weight``, by default 1, 2, 3 in turn. The sources share
    as many words as the corpus has. Returns ``document`` (a struct of all columns of ``docs``),
    ``size``, ``source_size``, ``target`` and ``copies``.

    A source whose target is 2.3 times its size gives every document twice, and a seeded draw of
    documents that hold 0.3 of its words once more. The draw goes by a hash of the id: reruns agree
    and equal rows share their fate. Documents are summed per source and slice before anything is
    shuffled, so one source may hold most of the rows.
    """
    cut = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).cast("int")
    slices = stored(docs.groupBy("source", cut.alias("slice")).agg(F.sum(size).cast("long").alias("words")))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = (cycled_weights(slices) if weights is None else weights).select(F.col("source").alias("weighted"), "weight")
    sources = stored(sizes.join(weights, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted"))
    level = water_level(sources, max_epochs)

    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.lit(level) * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rates = sources.select(F.col("source").alias("mixed"), "source_size", target.alias("target")).withColumn("whole", whole)
    drawn = draw_slices(slices.join(rates, F.col("source").eqNullSafe(F.col("mixed")))
                        .withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = stored(rates.join(drawn, F.col("mixed").eqNullSafe(F.col("source")), "left").drop("source"))

    rows = docs.select(F.struct("*").alias("document"), F.col(size).alias("size"), F.col("source").alias("from"), cut.alias("slice"))
    once_more = F.expr("coalesce(shiftright(drawn[slice div 64], slice % 64) & 1, 0)")
    return (rows.join(plan, F.col("from").eqNullSafe(F.col("mixed")))
            .select("document", "size", "source_size", "target", (F.col("whole") + once_more).cast("int").alias("copies")))


def draw_slices(slices: DataFrame, passes: int = 4) -> DataFrame:
    """Choose slices of each source whose words come as near to its ``gap`` as they can.

    Every pass takes, in order, the slices that still fit; the last step adds the smallest one
    left if that brings the sum nearer. Returns ``source`` and ``drawn``, a map from a slice
    number's upper part to the bits of its lower six. A source has ``SLICES`` rows at most.
    """
    source = Window.partitionBy("source")
    running = source.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = slices.select("source", "slice", "words", "gap", F.lit(False).alias("taken"))
    for _ in range(passes):
        fits = ~F.col("taken") & F.col("words").between(1, F.col("gap"))
        state = state.withColumn("fits", fits).withColumn("sum", F.sum(F.when(F.col("fits"), F.col("words"))).over(running))
        state = state.withColumn("new", F.col("fits") & (F.col("sum") <= F.col("gap")))
        state = state.select("source", "slice", "words", (F.col("taken") | F.col("new")).alias("taken"),
                             (F.col("gap") - F.coalesce(F.sum(F.when(F.col("new"), F.col("words"))).over(source), F.lit(0))).alias("gap"))
    least = F.min(F.when(~F.col("taken") & (F.col("words") > 0), F.struct("words", "slice"))).over(source)
    nearer = (F.col("least.slice") == F.col("slice")) & (F.col("words") < 2 * F.col("gap"))
    taken = state.withColumn("least", least).where(F.col("taken") | F.coalesce(nearer, F.lit(False)))
    bits = taken.groupBy("source", F.expr("slice div 64").alias("part")).agg(F.expr("bit_or(shiftleft(1L, slice % 64))").alias("bits"))
    return bits.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("drawn"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sized).select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
