"""Evaluation of two-class scores: accuracy, confusion counts, precision,
exact ROC AUC, cross-entropy and derived reports.

Scores are rows with ``label`` (class name) and ``logits`` (two raw scores,
index 1 = up-trend). Usable rows have both non-null; ``y`` is 1 for
``up_trend``. The predicted class is the arg-max (0 on ties) and
``p_up = 1 / (1 + exp(z0 - z1))``.

Everything is an aggregate over group keys. The exact AUC first collapses
rows to one cell per distinct ``(group, p_up, prediction)`` with positive and
negative counts, then takes a running count of negatives in score order with
the chunked scan of :mod:`tickframe.operators.scan`, so a group holding most
rows is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import argmax2, cross_entropy2, is_up, p_up
from tickframe.operators.scan import running_sum
from tickframe.sources.interim import stored

GROUP = ["run_name", "epoch", "split"]


def usable_scores(scores: DataFrame) -> DataFrame:
    """Rows with label and logits, with ``y``, ``pred``, ``p_up`` and ``loss``."""
    ok = scores.where(F.col("label").isNotNull() & F.col("logits").isNotNull())
    return (ok.withColumn("y", is_up("label"))
              .withColumn("pred", argmax2("logits"))
              .withColumn("p_up", p_up("logits"))
              .withColumn("loss", cross_entropy2("logits", "y")))


def score_cells(usable: DataFrame, keys: Sequence[str], score: str | Column = "p_up") -> DataFrame:
    """One row per ``(keys, score, pred)`` with positive/negative counts and summed loss."""
    s = F.col(score) if isinstance(score, str) else score
    return (usable.groupBy(*keys, s.alias("score"), "pred")
            .agg(F.count_if(F.col("y") == 1).alias("pos"),
                 F.count_if(F.col("y") == 0).alias("neg"),
                 F.sum("loss").alias("loss_sum")))


def _auc_parts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct score: positives times negatives ranked below (ties half)."""
    by_score = cells.groupBy(*keys, "score").agg(F.sum("pos").alias("pos"),
                                                   F.sum("neg").alias("neg"))
    ranked = running_sum(by_score, keys, ["score"], F.col("neg"), out="cum_neg")
    below = F.col("cum_neg") - F.col("neg")
    return ranked.withColumn("_wins", F.col("pos") * (below + F.col("neg") / F.lit(2.0)))


def auc_table(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, n_pos, n_neg, auc``; ``auc`` is NULL when a class is absent."""
    parts = _auc_parts(cells, keys)
    agg = parts.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                   F.sum("_wins").alias("_wins"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when(pairs > 0, F.col("_wins") / pairs)
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def _counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    pred1 = F.col("pred") == 1
    return cells.groupBy(*keys).agg(
        F.sum(F.when(~pred1, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(pred1, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred1, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(pred1, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum("loss_sum").alias("loss_sum"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_k{i}"]) for i, k in enumerate(keys)]
    return left.join(r, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])


def evaluate(usable: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """n, confusion counts, accuracy, binary precision, exact AUC and mean loss per group."""
    cells = stored(score_cells(usable, keys))
    counts = _counts(cells, keys)
    aucs = auc_table(cells, keys)
    joined = _null_safe_join(counts, aucs.select(*keys, "auc"), keys)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return joined.select(
        *keys, n.alias("n"), "tn", "fp", "fn", "tp",
        (F.lit(100.0) * (F.col("tn") + F.col("tp")) / n).alias("accuracy_pct"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
                   F.lit(0.0)).alias("precision"),
        "auc",
        (F.col("loss_sum") / n).alias("loss"))


def accuracy(usable: DataFrame, threshold: float = 0.5, keys: Sequence[str] = GROUP) -> DataFrame:
    """Percent correct by arg-max and by ``p_up > threshold`` per group."""
    by_thr = (F.col("p_up") > F.lit(threshold)).cast("int")
    return usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((F.col("pred") == F.col("y")).cast("double"))).alias("acc_argmax_pct"),
        (F.lit(100.0) * F.avg((by_thr == F.col("y")).cast("double"))).alias("acc_threshold_pct"))


def confusion_matrix(usable: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """All four (actual, predicted) cells per group, zero-filled."""
    agg = usable.groupBy(*keys).agg(
        *[F.count_if((F.col("y") == a) & (F.col("pred") == p)).alias(f"c{a}{p}")
          for a in (0, 1) for p in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(f"c{a}{p}").alias("count"))
                      for a in (0, 1) for p in (0, 1)])
    return agg.select(*keys, F.inline(cells))


def precision_by_class(usable: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Precision of class 0 and 1 per group (0 when never predicted) and their mean."""
    agg = usable.groupBy(*keys).agg(
        *[F.count_if(F.col("pred") == c).alias(f"p{c}") for c in (0, 1)],
        *[F.count_if((F.col("pred") == c) & (F.col("y") == c)).alias(f"t{c}") for c in (0, 1)])
    prec = {c: F.coalesce(F.try_divide(F.col(f"t{c}").cast("double"), F.col(f"p{c}")), F.lit(0.0))
            for c in (0, 1)}
    with_p = agg.select(*keys, prec[0].alias("prec0"), prec[1].alias("prec1"))
    rows = F.array(*[F.struct(F.lit(c).alias("class_index"), F.col(f"prec{c}").alias("precision"))
                     for c in (0, 1)])
    return with_p.select(*keys, F.inline(rows),
                         ((F.col("prec0") + F.col("prec1")) / F.lit(2.0)).alias("macro"))


def roc_auc(usable: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC AUC of ``p_up`` per group, ties counting one half."""
    return auc_table(score_cells(usable, keys), keys)


def approx_auc(usable: DataFrame, bins: int = 200_000, keys: Sequence[str] = GROUP) -> DataFrame:
    """ROC AUC that ranks only the rows whose order matters.

    Rows are counted per distinct score, and scores are binned. A bin that holds one class
    counts as a single score; inside a bin with both classes the scores keep their order. So
    the global ranking sees few rows, and no pair of classes is tied by binning, at any size.
    """
    keys = list(keys)
    cells = score_cells(usable, keys).withColumn("_bin", F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)))
    same_bin = Window.partitionBy(*keys, "_bin")
    mixed = (F.sum("pos").over(same_bin) > 0) & (F.sum("neg").over(same_bin) > 0)
    score = F.when(F.col("_mixed"), F.col("score")).otherwise((F.col("_bin") + 0.5) / F.lit(float(bins)))
    return auc_table(cells.withColumn("_mixed", mixed).withColumn("score", score), keys)


def weighted_cross_entropy(usable: DataFrame, weight: float = 4.0,
                           keys: Sequence[str] = GROUP) -> DataFrame:
    """Mean row loss, plain and with up-trend rows weighted ``weight`` against 1."""
    w = F.when(F.col("y") == 1, F.lit(float(weight))).otherwise(F.lit(1.0))
    return usable.groupBy(*keys).agg(
        F.avg("loss").alias("loss"),
        (F.sum(w * F.col("loss")) / F.sum(w)).alias("weighted_loss"))


def learning_curve(usable: DataFrame) -> DataFrame:
    """Train and validation arg-max accuracy per run and epoch."""
    correct = (F.col("pred") == F.col("y")).cast("double")
    def pct(split: str) -> Column:
        return F.lit(100.0) * F.avg(F.when(F.col("split") == split, correct))
    return (usable.where(F.col("epoch").isNotNull())
            .groupBy("run_name", "epoch")
            .agg(pct("train").alias("train_acc_pct"), pct("val").alias("val_acc_pct")))


def best_epoch(usable: DataFrame) -> DataFrame:
    """Each run's epoch with the highest validation AUC (earliest on ties)."""
    val = usable.where((F.col("split") == "val") & F.col("epoch").isNotNull())
    keys = ["run_name", "model_family", "epoch"]
    aucs = auc_table(score_cells(val, keys), keys)
    accs = accuracy(val, keys=keys).select(*keys, "acc_argmax_pct")
    per_epoch = aucs.join(accs, keys, "inner").where(F.col("auc").isNotNull())
    best = F.max_by(F.struct("epoch", "auc", "acc_argmax_pct"),
                    F.struct(F.col("auc"), (-F.col("epoch")).alias("neg_epoch")))
    return (per_epoch.groupBy("run_name", "model_family").agg(best.alias("_b"))
            .select("run_name", "model_family", F.col("_b.epoch").alias("best_epoch"),
                    F.col("_b.auc").alias("val_auc"), F.col("_b.acc_argmax_pct").alias("val_acc_pct")))


DEFAULT_THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def threshold_sweep(usable: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    keys: Sequence[str] = ("run_name",)) -> DataFrame:
    """Precision, recall and accuracy of ``p_up > t`` for each threshold, one pass."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("pos")]
    for i, t in enumerate(thresholds):
        hit = F.col("p_up") > F.lit(float(t))
        aggs += [F.count_if(hit & (F.col("y") == 1)).alias(f"tp{i}"),
                 F.count_if(hit & (F.col("y") == 0)).alias(f"fp{i}")]
    agg = usable.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                              F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
                     for i, t in enumerate(thresholds)])
    long = agg.select(*keys, "n", "pos", F.inline(rows))
    fn = F.col("pos") - F.col("tp")
    tn = F.col("n") - F.col("pos") - F.col("fp")
    return long.select(
        *keys, "threshold", "tp", "fp", fn.alias("fn"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
                   F.lit(0.0)).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("pos")).alias("recall"),
        (F.lit(100.0) * (F.col("tp") + tn) / F.col("n")).alias("accuracy_pct"))


def family_comparison(usable: DataFrame) -> DataFrame:
    """Pooled test accuracy and AUC per model family."""
    test = usable.where(F.col("split") == "test")
    keys = ["model_family"]
    stats = test.groupBy(*keys).agg(
        F.count_distinct("run_name").alias("n_runs"),
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((F.col("pred") == F.col("y")).cast("double"))).alias("acc_argmax_pct"))
    aucs = roc_auc(test, keys).select(*keys, "auc")
    return stats.join(aucs, keys, "inner")


def encode_labels(scores: DataFrame) -> DataFrame:
    """Each raw label (NULL included) with its class name, index and row count."""
    from tickframe.functions.columns import class_name
    counts = scores.groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw_label", class_name("raw_label").alias("class_name"),
                         is_up("raw_label").alias("class_index"), "n")


def score_coverage(scores: DataFrame) -> DataFrame:
    """Per run: samples, epochs, split conflicts, repeats, missing epochs, NULL counts."""
    per_key = scores.groupBy("run_name", "split", "sample_id", "epoch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("logits").isNull()).alias("null_logits"),
        F.count_if(F.col("label").isNull()).alias("null_labels"))
    per_pair = per_key.groupBy("run_name", "split", "sample_id").agg(
        F.sum(F.col("rows") - 1).alias("repeats"),
        F.sum("null_logits").alias("null_logits"),
        F.sum("null_labels").alias("null_labels"),
        F.collect_set("epoch").alias("epochs"))
    # One row per run: the largest epoch is needed to judge missing epochs.
    n_epochs = per_key.groupBy("run_name").agg(F.max("epoch").alias("n_epochs"))
    pairs = per_pair.join(n_epochs, "run_name", "inner")
    in_range = F.size(F.filter("epochs", lambda e: (e >= 1) & (e <= F.col("n_epochs"))))
    missing = (F.col("split").isin("train", "val")
               & (in_range < F.coalesce(F.col("n_epochs"), F.lit(0))))
    per_sample = pairs.groupBy("run_name", "sample_id").agg(
        F.count_distinct("split").alias("n_splits"),
        F.sum("repeats").alias("repeats"),
        F.count_if(missing).alias("missing"),
        F.sum("null_logits").alias("null_logits"),
        F.sum("null_labels").alias("null_labels"),
        F.max("n_epochs").alias("n_epochs"))
    return per_sample.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("n_epochs").cast("int").alias("n_epochs"),
        F.count_if(F.col("n_splits") > 1).alias("n_split_conflicts"),
        F.sum("repeats").cast("bigint").alias("n_repeats"),
        F.sum("missing").cast("bigint").alias("n_missing"),
        F.sum("null_logits").cast("bigint").alias("n_null_logits"),
        F.sum("null_labels").cast("bigint").alias("n_null_labels"))
