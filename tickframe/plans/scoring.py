"""Jobs over classifier scores: decoding, thresholds and evaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import (DO_ACTION, NO_ACTION, above, argmax2, is_up, p_no,
                                         p_up)
from tickframe.operators import metrics as M
from tickframe.sources.files import SIGNAL_COLUMNS, read_signal_files, write_csv_per_key
from tickframe.sources.interim import scratch_path
from tickframe.sources.tables import model_scores


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["run_name", "model_family", "epoch", "split", "sample_id", "label", "logits"]
    return M.usable_scores(model_scores(spark, data_dir).select(*cols))


def decode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arg-max class and up-trend probability of every scored row."""
    s = model_scores(spark, data_dir).where(F.col("logits").isNotNull())
    return s.select("score_id", argmax2("logits").alias("pred"), p_up("logits").alias("p_up"))


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Up-trend prediction when ``p_up`` is strictly above ``threshold``."""
    s = model_scores(spark, data_dir).where(F.col("logits").isNotNull())
    return (s.select("score_id", p_up("logits").alias("p_up"))
             .withColumn("pred", above("p_up", threshold)))


def class_weights(spark: SparkSession, data_dir: str, weight: float = 4.0) -> DataFrame:
    """The up-trend class weight for each labelled score row."""
    s = model_scores(spark, data_dir).where(F.col("label").isNotNull())
    y = is_up("label")
    return s.select("score_id", y.alias("y"),
                    F.when(y == 1, F.lit(float(weight))).otherwise(F.lit(1.0)).alias("weight"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label names folded to two classes, with row counts."""
    return M.encode_labels(model_scores(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Percent correct per run, epoch and split."""
    return M.accuracy(_usable(spark, data_dir), threshold)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled true-by-predicted counts per run, epoch and split."""
    return M.confusion_matrix(_usable(spark, data_dir))


def precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and macro precision per run, epoch and split."""
    return M.precision_by_class(_usable(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per run, epoch and split."""
    return M.roc_auc(_usable(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str, bins: int = 200_000) -> DataFrame:
    """Binned ROC AUC per run, epoch and split, for very large score tables."""
    return M.approx_auc(_usable(spark, data_dir), bins)


def weighted_cross_entropy(spark: SparkSession, data_dir: str, weight: float = 4.0) -> DataFrame:
    """Mean cross-entropy, plain and class-weighted."""
    return M.weighted_cross_entropy(_usable(spark, data_dir), weight)


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, confusion counts, precision, AUC and loss per run, epoch and split."""
    return M.evaluate(_usable(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation accuracy side by side per run and epoch."""
    return M.learning_curve(_usable(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's epoch with the best validation AUC."""
    return M.best_epoch(_usable(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set precision, recall and accuracy over a grid of thresholds."""
    test = _usable(spark, data_dir).where(F.col("split") == "test")
    return M.threshold_sweep(test)


def family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled held-out accuracy and AUC per model family."""
    return M.family_comparison(_usable(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run scored every sample once per epoch and split."""
    return M.score_coverage(model_scores(spark, data_dir))


def approx_distinct_samples(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct samples scored per model family and split."""
    s = model_scores(spark, data_dir)
    return (s.groupBy("model_family", "split")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.approx_count_distinct("sample_id", rsd).cast("double").alias("distinct_samples")))


def signals_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set actions by arg-max: 'Do action' for class 1, else 'No Action'."""
    s = model_scores(spark, data_dir).where((F.col("split") == "test") & F.col("logits").isNotNull())
    action = F.when(argmax2("logits") == 1, F.lit(DO_ACTION)).otherwise(F.lit(NO_ACTION))
    return s.select("run_name", "sample_id", p_up("logits").alias("p_up"), action.alias("action"))


def skipped_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows left out of the signal files because their logits are NULL."""
    s = model_scores(spark, data_dir)
    return (s.where((F.col("split") == "test") & F.col("logits").isNull())
             .groupBy("run_name").agg(F.count(F.lit(1)).alias("n_skipped")))


def write_signal_files(signals: DataFrame, path: str, ties: str = "action") -> None:
    """One header CSV per run, lines ascending by the sample's file name, then by the column ``ties``.

    ``signals`` has ``run_name``, ``sample_id`` and ``action``.
    """
    name, action = SIGNAL_COLUMNS
    rows = signals.withColumn(name, F.concat("sample_id", F.lit(".csv"))).withColumn(action, F.col("action"))
    write_csv_per_key(rows, path, ["run_name"], [name, ties], [name, action])


def signal_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each run's test-set signals as the CSV that the profit report reads, and read them back."""
    root = path or scratch_path(spark, "signal-files")
    s = model_scores(spark, data_dir).where((F.col("split") == "test") & F.col("logits").isNotNull())
    action = F.when(argmax2("logits") == 1, F.lit(DO_ACTION)).otherwise(F.lit(NO_ACTION))
    write_signal_files(s.select("run_name", "sample_id", action.alias("action"), "score_id"), root, ties="score_id")
    return read_signal_files(spark, root)


def signals_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.54) -> DataFrame:
    """Test-set actions from a no-up probability threshold."""
    s = model_scores(spark, data_dir).where((F.col("split") == "test") & F.col("logits").isNotNull())
    pn = p_no("logits")
    return s.select("run_name", "sample_id", pn.alias("p_no"),
                    F.when(pn > F.lit(threshold), F.lit(NO_ACTION)).otherwise(F.lit(DO_ACTION))
                    .alias("action"))


# Reference SQL (DuckDB) for the jobs above.
SIGNAL_FILES_SQL = r"""
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY sample_id || '.csv', score_id) AS line_no,
       sample_id || '.csv' AS sample_name,
       CASE WHEN logits[2] > logits[1] THEN 'Do action' ELSE 'No Action' END AS prediction
FROM model_scores WHERE split = 'test' AND logits IS NOT NULL"""
USABLE_CTE = r"""
u AS (
  SELECT run_name, model_family, epoch, split, sample_id,
         CASE WHEN label = 'up_trend' THEN 1 ELSE 0 END AS y,
         CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred,
         1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up,
         greatest(logits[1], logits[2])
           + ln(exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
           - CASE WHEN label = 'up_trend' THEN logits[2] ELSE logits[1] END AS loss
  FROM model_scores WHERE label IS NOT NULL AND logits IS NOT NULL)"""

AUC_CTE = USABLE_CTE + r""",
pairs AS (
  SELECT a.run_name, a.epoch, a.split,
         sum(CASE WHEN a.p_up > b.p_up THEN 1.0 WHEN a.p_up = b.p_up THEN 0.5 ELSE 0 END) AS wins
  FROM u a JOIN u b ON a.run_name = b.run_name AND a.split = b.split
       AND a.epoch IS NOT DISTINCT FROM b.epoch AND a.y = 1 AND b.y = 0
  GROUP BY 1, 2, 3),
cnt AS (
  SELECT run_name, epoch, split, count(*) FILTER (WHERE y = 1) AS n_pos,
         count(*) FILTER (WHERE y = 0) AS n_neg FROM u GROUP BY 1, 2, 3),
auc AS (
  SELECT c.run_name, c.epoch, c.split, c.n_pos, c.n_neg,
         CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.wins / (c.n_pos * c.n_neg) END AS auc
  FROM cnt c LEFT JOIN pairs p ON c.run_name = p.run_name AND c.split = p.split
       AND c.epoch IS NOT DISTINCT FROM p.epoch)"""

DECODE_LOGITS_SQL = r"""
SELECT score_id, CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred,
       1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up
FROM model_scores WHERE logits IS NOT NULL"""

APPLY_THRESHOLD_SQL = r"""
SELECT score_id, 1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up,
       CASE WHEN 1.0 / (1.0 + exp(logits[1] - logits[2])) > 0.5 THEN 1 ELSE 0 END AS pred
FROM model_scores WHERE logits IS NOT NULL"""

CLASS_WEIGHTS_SQL = r"""
SELECT score_id, CASE WHEN label = 'up_trend' THEN 1 ELSE 0 END AS y,
       CASE WHEN label = 'up_trend' THEN 4.0 ELSE 1.0 END AS weight
FROM model_scores WHERE label IS NOT NULL"""

ENCODE_LABELS_SQL = r"""
SELECT label AS raw_label,
       CASE WHEN label = 'up_trend' THEN 'up_trend' WHEN label IS NOT NULL THEN 'no_up_trend' END AS class_name,
       CASE WHEN label = 'up_trend' THEN 1 WHEN label IS NOT NULL THEN 0 END AS class_index,
       count(*) AS n
FROM model_scores GROUP BY label"""

ACCURACY_SQL = "WITH " + USABLE_CTE + r"""
SELECT run_name, epoch, split, count(*) AS n,
       100.0 * avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS acc_argmax_pct,
       100.0 * avg(CASE WHEN (CASE WHEN p_up > 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS acc_threshold_pct
FROM u GROUP BY 1, 2, 3"""

CONFUSION_MATRIX_SQL = "WITH " + USABLE_CTE + r""",
g AS (SELECT DISTINCT run_name, epoch, split FROM u),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.run_name, g.epoch, g.split, c.actual, c.predicted,
       (SELECT count(*) FROM u WHERE u.run_name = g.run_name AND u.split = g.split
          AND u.epoch IS NOT DISTINCT FROM g.epoch AND u.y = c.actual AND u.pred = c.predicted) AS count
FROM g, cells c"""

PRECISION_BY_CLASS_SQL = "WITH " + USABLE_CTE + r""",
p AS (
  SELECT run_name, epoch, split,
         coalesce(count(*) FILTER (WHERE pred = 0 AND y = 0) / nullif(count(*) FILTER (WHERE pred = 0), 0), 0.0) AS p0,
         coalesce(count(*) FILTER (WHERE pred = 1 AND y = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0.0) AS p1
  FROM u GROUP BY 1, 2, 3)
SELECT run_name, epoch, split, 0 AS class_index, p0 AS precision, (p0 + p1) / 2 AS macro FROM p
UNION ALL
SELECT run_name, epoch, split, 1, p1, (p0 + p1) / 2 FROM p"""

ROC_AUC_SQL = "WITH " + AUC_CTE + "\nSELECT * FROM auc"

WEIGHTED_CROSS_ENTROPY_SQL = "WITH " + USABLE_CTE + r"""
SELECT run_name, epoch, split, avg(loss) AS loss,
       sum(CASE WHEN y = 1 THEN 4.0 ELSE 1.0 END * loss) / sum(CASE WHEN y = 1 THEN 4.0 ELSE 1.0 END) AS weighted_loss
FROM u GROUP BY 1, 2, 3"""

EVALUATE_RUNS_SQL = "WITH " + AUC_CTE + r""",
m AS (
  SELECT run_name, epoch, split, count(*) AS n,
         count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp,
         avg(loss) AS loss
  FROM u GROUP BY 1, 2, 3)
SELECT m.run_name, m.epoch, m.split, n, tn, fp, fn, tp, 100.0 * (tn + tp) / n AS accuracy_pct,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, a.auc, loss
FROM m JOIN auc a ON m.run_name = a.run_name AND m.split = a.split AND m.epoch IS NOT DISTINCT FROM a.epoch"""

LEARNING_CURVE_SQL = "WITH " + USABLE_CTE + r"""
SELECT run_name, epoch,
       100.0 * avg(CASE WHEN split = 'train' THEN (CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) END) AS train_acc_pct,
       100.0 * avg(CASE WHEN split = 'val' THEN (CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) END) AS val_acc_pct
FROM u WHERE epoch IS NOT NULL GROUP BY 1, 2"""

BEST_EPOCH_SQL = "WITH " + AUC_CTE + r""",
acc AS (
  SELECT run_name, any_value(model_family) AS model_family, epoch,
         100.0 * avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS acc
  FROM u WHERE split = 'val' AND epoch IS NOT NULL GROUP BY run_name, epoch),
ranked AS (
  SELECT a.run_name, c.model_family, a.epoch, a.auc, c.acc,
         row_number() OVER (PARTITION BY a.run_name ORDER BY a.auc DESC, a.epoch) AS rn
  FROM auc a JOIN acc c ON a.run_name = c.run_name AND a.epoch = c.epoch
  WHERE a.split = 'val' AND a.auc IS NOT NULL)
SELECT run_name, model_family, epoch AS best_epoch, auc AS val_auc, acc AS val_acc_pct
FROM ranked WHERE rn = 1"""

THRESHOLD_SWEEP_SQL = "WITH " + USABLE_CTE + r""",
t AS (SELECT round(0.05 * k, 2) AS threshold FROM range(1, 20) r(k)),
c AS (
  SELECT u.run_name, t.threshold,
         count(*) FILTER (WHERE p_up > t.threshold AND y = 1) AS tp,
         count(*) FILTER (WHERE p_up > t.threshold AND y = 0) AS fp,
         count(*) FILTER (WHERE p_up <= t.threshold AND y = 1) AS fn,
         count(*) FILTER (WHERE p_up <= t.threshold AND y = 0) AS tn,
         count(*) FILTER (WHERE y = 1) AS pos, count(*) AS n
  FROM u, t WHERE u.split = 'test' GROUP BY 1, 2)
SELECT run_name, threshold, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       tp / nullif(pos, 0) AS recall, 100.0 * (tp + tn) / n AS accuracy_pct
FROM c"""

SCORE_COVERAGE_SQL = r"""
WITH k AS (
  SELECT run_name, split, sample_id, epoch, count(*) AS rows FROM model_scores GROUP BY ALL),
ne AS (SELECT run_name, max(epoch) AS n_epochs FROM model_scores GROUP BY 1),
pairs AS (
  SELECT k.run_name, k.split, k.sample_id, ne.n_epochs,
         count(DISTINCT k.epoch) FILTER (WHERE k.epoch BETWEEN 1 AND ne.n_epochs) AS have
  FROM k JOIN ne USING (run_name) GROUP BY 1, 2, 3, 4),
miss AS (
  SELECT run_name, count(*) FILTER (WHERE split IN ('train', 'val') AND have < coalesce(n_epochs, 0)) AS n_missing
  FROM pairs GROUP BY 1),
conf AS (
  SELECT run_name, count(*) AS n_samples, count(*) FILTER (WHERE ns > 1) AS n_split_conflicts
  FROM (SELECT run_name, sample_id, count(DISTINCT split) AS ns FROM model_scores GROUP BY 1, 2) GROUP BY 1),
rep AS (SELECT run_name, sum(rows - 1) AS n_repeats FROM k GROUP BY 1),
nul AS (
  SELECT run_name, count(*) FILTER (WHERE logits IS NULL) AS n_null_logits,
         count(*) FILTER (WHERE label IS NULL) AS n_null_labels FROM model_scores GROUP BY 1)
SELECT c.run_name, c.n_samples, CAST(ne.n_epochs AS INTEGER) AS n_epochs, c.n_split_conflicts,
       CAST(r.n_repeats AS BIGINT) AS n_repeats, m.n_missing, n.n_null_logits, n.n_null_labels
FROM conf c JOIN ne USING (run_name) JOIN rep r USING (run_name) JOIN miss m USING (run_name)
     JOIN nul n USING (run_name)"""

FAMILY_COMPARISON_SQL = r"""
WITH u AS (
  SELECT run_name, model_family, CASE WHEN label = 'up_trend' THEN 1 ELSE 0 END AS y,
         CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred,
         1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up
  FROM model_scores WHERE label IS NOT NULL AND logits IS NOT NULL AND split = 'test'),
pairs AS (
  SELECT a.model_family,
         sum(CASE WHEN a.p_up > b.p_up THEN 1.0 WHEN a.p_up = b.p_up THEN 0.5 ELSE 0 END) AS wins
  FROM u a JOIN u b ON a.model_family = b.model_family AND a.y = 1 AND b.y = 0 GROUP BY 1),
s AS (
  SELECT model_family, count(DISTINCT run_name) AS n_runs, count(*) AS n,
         100.0 * avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS acc_argmax_pct,
         count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
  FROM u GROUP BY 1)
SELECT s.model_family, n_runs, n, acc_argmax_pct,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN p.wins / (n_pos * n_neg) END AS auc
FROM s LEFT JOIN pairs p USING (model_family)"""

SIGNALS_FROM_SCORES_SQL = r"""
SELECT run_name, sample_id, 1.0 / (1.0 + exp(logits[1] - logits[2])) AS p_up,
       CASE WHEN logits[2] > logits[1] THEN 'Do action' ELSE 'No Action' END AS action
FROM model_scores WHERE split = 'test' AND logits IS NOT NULL"""

SIGNALS_AT_THRESHOLD_SQL = r"""
SELECT run_name, sample_id, 1.0 / (1.0 + exp(logits[2] - logits[1])) AS p_no,
       CASE WHEN 1.0 / (1.0 + exp(logits[2] - logits[1])) > 0.54 THEN 'No Action' ELSE 'Do action' END AS action
FROM model_scores WHERE split = 'test' AND logits IS NOT NULL"""
