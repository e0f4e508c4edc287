"""Scoring out-of-fold predictions and summarising the feature-set search.

Predictions are (combination, model, replicate, fold, sample_id, label,
prediction) with class 1 (the case cohort) positive. Everything here is
grouped counting, so it runs the same on any table of predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import feature_family, safe_ratio

#: Scores equal to this many decimals are ties; sums taken in another order differ beyond them.
TIE_DECIMALS = 12

MODEL_NAMES = {"lr": "Logistic Regression", "rf": "Random Forest"}
CLASSIFICATION_COLUMNS = ["Classifier", "Feature_Combination", "N_Features", "Accuracy_Mean", "Accuracy_SD",
                          "Precision_Mean", "Precision_SD", "Sensitivity_Mean", "Sensitivity_SD",
                          "F1_Mean", "F1_SD", "N_Replicates"]


def _tied(column: str) -> F.Column:
    return F.round(column, TIE_DECIMALS)


def _confusion(group_cols):
    y, p = F.col("label"), F.col("prediction")
    return [F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn")]


def _f1(tp="tp", fp="fp", fn="fn"):
    return safe_ratio(2 * F.col(tp), 2 * F.col(tp) + F.col(fp) + F.col(fn))


def fold_f1_scores(predictions: DataFrame) -> DataFrame:
    """Mean over folds of the per-fold case-class F1, per (combination, model, replicate)."""
    keys = ["combination", "model", "replicate"]
    per_fold = predictions.groupBy(*keys, "fold").agg(*_confusion(keys))
    return per_fold.groupBy(*keys).agg(F.avg(_f1()).alias("f1"))


def pooled_metrics(predictions: DataFrame, keys: tuple[str, ...] = ("combination", "model", "replicate")) -> DataFrame:
    """Accuracy, precision, sensitivity and F1 over all predictions with the same keys."""
    c = predictions.groupBy(*keys).agg(*_confusion(keys))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return c.select(*keys,
                    safe_ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
                    safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
                    _f1().alias("f1"))


def selection_summary(scores: DataFrame, sets: DataFrame) -> DataFrame:
    """Per feature set: mean and population SD of each model's score and of the
    better model per replicate; 'RF' wins only with a strictly higher mean.

    ``sets`` is (ordinal, combination, n_features).
    """
    per_rep = (scores.groupBy("combination", "replicate")
               .agg(F.max(F.when(F.col("model") == "rf", F.col("f1"))).alias("rf"),
                    F.max(F.when(F.col("model") == "lr", F.col("f1"))).alias("lr")))
    per_rep = per_rep.withColumn("best", F.greatest("rf", "lr"))
    summary = per_rep.groupBy("combination").agg(
        F.avg("rf").alias("rf_f1_mean"), F.stddev_pop("rf").alias("rf_f1_sd"),
        F.avg("lr").alias("lr_f1_mean"), F.stddev_pop("lr").alias("lr_f1_sd"),
        F.avg("best").alias("best_f1_mean"), F.stddev_pop("best").alias("best_f1_sd"))
    summary = summary.withColumn(
        "best_model", F.when(_tied("rf_f1_mean") > _tied("lr_f1_mean"), F.lit("RF")).otherwise(F.lit("LR")))
    return (sets.join(summary, "combination")
            .select("ordinal", "combination", F.col("n_features").cast("int"), "rf_f1_mean", "rf_f1_sd",
                    "lr_f1_mean", "lr_f1_sd", "best_f1_mean", "best_f1_sd", "best_model"))


def top_combinations(summary: DataFrame, n: int = 3) -> DataFrame:
    """The n sets with the largest best_f1_mean; ties keep the earlier set."""
    # one row per feature set (11), so a single ordering task is fine
    w = Window.orderBy(_tied("best_f1_mean").desc(), F.col("ordinal").asc())
    return (summary.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("rank").cast("int"), "combination", "n_features", "best_f1_mean", "best_f1_sd",
                    "best_model"))


def best_combination(summary: DataFrame, members: DataFrame, n_replicates: int) -> DataFrame:
    """The winning set (lowest ordinal on ties; the first set when all are 0) with its ordered features."""
    w = Window.orderBy(F.when(F.col("best_f1_mean") > 0, _tied("best_f1_mean")).desc_nulls_last(),
                       F.col("ordinal").asc())
    win = summary.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1)
    feats = (members.groupBy("ordinal")
             .agg(F.sort_array(F.collect_list(F.struct("position", "feature"))).alias("m"))
             .select("ordinal", F.transform("m", lambda s: s["feature"]).alias("features")))
    return win.join(feats, "ordinal").select(
        "combination", "features", F.col("best_f1_mean").alias("f1_score_mean"),
        F.lit(n_replicates).cast("int").alias("n_replicates"))


def replicate_summary(metrics: DataFrame, combination: str, n_features: int) -> DataFrame:
    """Final classification table: mean and population SD over replicates per classifier."""
    picked = metrics.filter(F.col("combination") == combination)
    agg = picked.groupBy("model").agg(
        *[f(F.col(m)).alias(f"{m}_{s}") for m in ("accuracy", "precision", "sensitivity", "f1")
          for s, f in (("mean", F.avg), ("sd", F.stddev_pop))],
        F.count_distinct("replicate").cast("int").alias("N_Replicates"))
    name = F.when(F.col("model") == "lr", F.lit(MODEL_NAMES["lr"])).otherwise(F.lit(MODEL_NAMES["rf"]))
    return agg.select(
        name.alias("Classifier"), F.lit(combination).alias("Feature_Combination"),
        F.lit(n_features).cast("int").alias("N_Features"),
        F.col("accuracy_mean").alias("Accuracy_Mean"), F.col("accuracy_sd").alias("Accuracy_SD"),
        F.col("precision_mean").alias("Precision_Mean"), F.col("precision_sd").alias("Precision_SD"),
        F.col("sensitivity_mean").alias("Sensitivity_Mean"), F.col("sensitivity_sd").alias("Sensitivity_SD"),
        F.col("f1_mean").alias("F1_Mean"), F.col("f1_sd").alias("F1_SD"), "N_Replicates",
    ).orderBy(F.when(F.col("Classifier") == MODEL_NAMES["lr"], 0).otherwise(1))


def run_summary(top: DataFrame, classification: DataFrame) -> DataFrame:
    """Top sets beside the headline classifier (logistic regression) metrics."""
    cols = ["Classifier", "Accuracy_Mean", "Accuracy_SD", "Precision_Mean", "Precision_SD",
            "Sensitivity_Mean", "Sensitivity_SD", "F1_Mean", "F1_SD"]
    # the classification table has one row per classifier (two); only the headline row is read
    head = classification.filter(F.col("Classifier") == MODEL_NAMES["lr"]).select(*cols).first()
    types = dict(classification.dtypes)
    values = [F.lit(head[c] if head is not None else None).cast(types[c]).alias(c) for c in cols]
    return top.select("rank", "combination", "n_features", "best_f1_mean", *values)


def confusion_table(predictions: DataFrame) -> DataFrame:
    """Dense 2x2 confusion counts and overall accuracy."""
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = counts.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    filled = grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    # the dense grid has four rows
    total = F.sum("n").over(Window.partitionBy())
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(Window.partitionBy())
    return filled.withColumn("accuracy", correct / total)


def top_features(importances: DataFrame, n: int = 20) -> DataFrame:
    """The n most important features (ties by name) with their family."""
    # one row per matrix feature (about 60), so one ordering task is fine
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (importances.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("rank").cast("int"), "feature", "importance",
                    feature_family(F.col("feature")).alias("family")))
