"""Model jobs: folds, single fits, the feature-set search and the final evaluation.

Scaling is fitted on all samples before splitting, and the winning set is
re-scored on the same samples and seeds, as in the study; scores are
therefore optimistic, which the reports should say.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import evaluation, matrix, models
from fraglens.operators.folds import stratified_folds as assign_folds
from fraglens.plans.features import feature_matrix
from fraglens.session import fresh_subdir, persist_table, shared_dir
from fraglens.sources import sinks

DEFAULT_SET = "All Features (With Positions)"
BEST_RECORD_SCHEMA = "combination string, features array<string>, f1_score_mean double, n_replicates int"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else fresh_subdir(spark, name)


class ModelInputs:
    """Standardised design rows, labels and feature-set memberships of one matrix."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, fm: matrix.FeatureMatrix | None = None):
        shared_dir(spark)
        self.spark = spark
        self.fm = fm if fm is not None else feature_matrix(spark, data_dir)
        self.features = self.fm.features
        z = matrix.standardize(self.fm.long)
        # the design has one row per sample; checkpointing cuts the lineage back to the reads
        self.design = persist_table(models.design_rows(z, self.fm.long, self.features), "design")
        self.sets = matrix.feature_set_lists(self.features)

    def samples(self) -> DataFrame:
        return self.design.select("sample_id", "label")

    def set_members(self, combination: str) -> list[str]:
        for _, name, members in self.sets:
            if name == combination:
                return members
        raise ValueError(f"unknown feature set: {combination}")

    def subset(self, members: list[str]) -> DataFrame:
        ix = [self.features.index(f) for f in members]
        return self.design.select("sample_id", "label", F.array(*[F.col("x")[i] for i in ix]).alias("x"))

    def distinct_sets(self, names: list[str] | None = None) -> tuple[list, DataFrame]:
        """Deduplicated sets as (key, indices) and a (set_key, ordinal, combination) map."""
        keys, mapping, rows = {}, [], []
        for ordinal, name, members in self.sets:
            if names is not None and name not in names:
                continue
            sig = tuple(members)
            if sig not in keys:
                keys[sig] = ordinal
                rows.append((ordinal, [self.features.index(f) for f in members]))
            mapping.append((keys[sig], ordinal, name))
        return rows, self.spark.createDataFrame(mapping, "set_key int, ordinal int, combination string")


def stratified_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     k: int = 5, replicates: int = 20, seed: int = 42) -> DataFrame:
    """Folds per replicate for the matrix samples, persisted for reuse."""
    inputs = ModelInputs(spark, data_dir)
    return _persist_folds(spark, inputs, out_dir, k, replicates, seed)


def _persist_folds(spark, inputs: ModelInputs, out_dir, k, replicates, seed) -> DataFrame:
    folds = assign_folds(inputs.samples(), k, replicates, seed)
    path = _out(spark, out_dir, "folds")
    sinks.write_parquet(folds, path)
    return spark.read.schema(folds.schema).parquet(path)


def logistic_regression_fit(spark: SparkSession, data_dir: str, combination: str = DEFAULT_SET) -> DataFrame:
    """Coefficients of the L2 logistic regression on one feature set, all samples."""
    inputs = ModelInputs(spark, data_dir)
    members = inputs.set_members(combination)
    return models.logistic_coefficients(inputs.subset(members), members)


def random_forest_fit(spark: SparkSession, data_dir: str, combination: str = DEFAULT_SET,
                      seed: int = 42) -> DataFrame:
    """Class-1 probability and prediction of a forest fitted on all samples."""
    inputs = ModelInputs(spark, data_dir)
    return models.forest_scores(inputs.subset(inputs.set_members(combination)), seed)


def feature_importances(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Gini importances of one forest on all matrix features; written sorted."""
    return write_importances(ModelInputs(spark, data_dir), _out(spark, out_dir, "feature_importances"), seed)


def write_importances(inputs: ModelInputs, path: str, seed: int = 42) -> DataFrame:
    imp = models.forest_importances(inputs.design, inputs.features, seed)
    sinks.write_table(imp.orderBy(F.col("importance").desc(), "feature"), path, single_file=True)
    return imp


def set_predictions(inputs: ModelInputs, folds: DataFrame, names: list[str] | None = None,
                    model_names: tuple[str, ...] = ("rf", "lr")) -> DataFrame:
    """Out-of-fold predictions per named set (identical sets are fitted once)."""
    sets, mapping = inputs.distinct_sets(names)
    raw = models.cross_val_predict(inputs.design, folds, sets, model_names)
    return (raw.join(F.broadcast(mapping), "set_key")
            .select("combination", "model", "replicate", "fold", "sample_id", "label", "prediction"))


def cross_val_predictions(spark: SparkSession, data_dir: str, replicates: int = 20) -> DataFrame:
    """Out-of-fold predictions of both models for every set, replicate and sample."""
    inputs = ModelInputs(spark, data_dir)
    folds = persist_table(assign_folds(inputs.samples(), 5, replicates, 42), "folds")
    return set_predictions(inputs, folds)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on all matrix features, predicted out of fold (5 folds, seed 42)."""
    inputs = ModelInputs(spark, data_dir)
    folds = assign_folds(inputs.samples(), 5, 1, 42)
    return evaluation.confusion_table(models.out_of_fold_forest(inputs.design, persist_table(folds, "folds")))


def set_table(inputs: ModelInputs) -> DataFrame:
    """(ordinal, combination, n_features) of the eleven feature sets."""
    rows = [(o, n, len(m)) for o, n, m in inputs.sets]
    return inputs.spark.createDataFrame(rows, "ordinal int, combination string, n_features int")


def feature_set_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          replicates: int = 20) -> DataFrame:
    """Rank the eleven sets by repeated 5-fold CV F1; write the table and the best-set record."""
    return select_feature_set(ModelInputs(spark, data_dir), out_dir or fresh_subdir(spark, "selection"), replicates)


def select_feature_set(inputs: ModelInputs, out_dir: str, replicates: int = 20) -> DataFrame:
    """``feature_set_selection`` for a matrix at hand."""
    spark = inputs.spark
    folds = _persist_folds(spark, inputs, out_dir, 5, replicates, 42)
    preds = set_predictions(inputs, folds)
    summary = persist_table(evaluation.selection_summary(evaluation.fold_f1_scores(preds), set_table(inputs)),
                            "selection_summary")
    ordered = summary.orderBy("ordinal").drop("ordinal")
    sinks.write_table(ordered, f"{out_dir}/feature_selection_results", single_file=True)
    members = matrix.feature_set_members(spark, inputs.features)
    best = evaluation.best_combination(summary, members, replicates)
    sinks.write_json_record(spark, best, f"{out_dir}/best_features")
    return ordered


def best_set_classification(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            best_record: str | None = None, replicates: int = 20) -> DataFrame:
    """Both classifiers on the winning set, pooled out-of-fold metrics over replicates.

    ``best_record`` is the folder of the best-set JSON record written by
    ``feature_set_selection``; without one, the selection runs first.
    """
    out_dir = out_dir or fresh_subdir(spark, "classification")
    inputs = ModelInputs(spark, data_dir)
    if best_record is None:
        select_feature_set(inputs, out_dir, replicates)
        best_record = f"{out_dir}/best_features"
    return classify_best_set(inputs, out_dir, best_record, replicates)


def classify_best_set(inputs: ModelInputs, out_dir: str, best_record: str, replicates: int = 20) -> DataFrame:
    """``best_set_classification`` for a matrix at hand."""
    spark = inputs.spark
    record = sinks.read_json_record(spark, best_record, BEST_RECORD_SCHEMA).first()
    stored_folds = best_record.rstrip("/").rsplit("/", 1)[0] + "/folds"
    stored = sinks.is_complete(spark, stored_folds) and spark.read.parquet(stored_folds).agg(F.max("replicate")).first()[0]
    if stored is not False and stored is not None and stored >= replicates - 1:
        # the split written by the selection run, so both stages score the same folds
        folds = spark.read.parquet(stored_folds).filter(F.col("replicate") < replicates)
    else:
        folds = assign_folds(inputs.samples(), 5, replicates, 42)
    preds = set_predictions(inputs, folds, [record["combination"]])
    metrics = evaluation.pooled_metrics(preds)
    table = persist_table(evaluation.replicate_summary(metrics, record["combination"], len(record["features"])),
                          "classification")
    sinks.write_table(table, f"{out_dir}/classification_results", single_file=True)
    profile = matrix.dataset_profile(inputs.fm.long).first()
    report = {"samples": profile["n_samples"], "cases": profile["n_case"], "controls": profile["n_control"],
              "feature_set": record["combination"], "features": list(record["features"]),
              "metrics": [r.asDict() for r in table.collect()]}
    report_path = f"{out_dir}/classification_report"
    spark.createDataFrame([(json.dumps(report, indent=2),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(report_path)
    return table
