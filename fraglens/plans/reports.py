"""The two cohort comparison jobs, each writing a set of tables from one input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import cohort, evaluation, matrix, models, positions
from fraglens.operators.folds import stratified_folds
from fraglens.plans import tables
from fraglens.plans.selection import ModelInputs
from fraglens.session import fresh_subdir
from fraglens.sources import sinks


def _write_all(spark: SparkSession, out_dir: str, outputs: dict[str, DataFrame]) -> DataFrame:
    counts = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        # every report table is bounded by features, cohorts and bins
        sinks.write_table(df, path, single_file=True)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def position_cohort_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bin density profiles, regional shares and their tests; returns (table_name, n_rows)."""
    out_dir = out_dir or fresh_subdir(spark, "position_report")
    sheet = tables.sheet_lines(spark, data_dir)
    summary, bins = positions.summary_and_bins(tables.reads(spark, data_dir))
    return _write_all(spark, out_dir, {
        "cohort_bin_density": cohort.zero_filled_density(cohort.cohort_bin_counts(bins, sheet)),
        "region_proportions": cohort.region_proportions(summary, sheet),
        "region_ttest": cohort.region_ttest(summary, sheet),
    })


def cohort_feature_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          top_n: int = 6) -> DataFrame:
    """Importances, top-feature histograms, confusion matrix, box statistics,
    tests and discriminative motifs from one labelled matrix."""
    out_dir = out_dir or fresh_subdir(spark, "feature_report")
    inputs = ModelInputs(spark, data_dir)
    fm = inputs.fm
    importances = models.forest_importances(inputs.design, inputs.features, 42)
    top = evaluation.top_features(importances, top_n)
    top_names = [r["feature"] for r in top.collect()]
    folds = stratified_folds(inputs.samples(), 5, 1, 42)
    preds = models.out_of_fold_forest(inputs.design, folds)
    return _write_all(spark, out_dir, {
        "feature_importances": importances.orderBy(F.col("importance").desc(), "feature"),
        "top_feature_histograms": cohort.cohort_histograms(fm.long, top_names),
        "confusion_matrix": evaluation.confusion_table(preds),
        "cohort_box_stats": cohort.cohort_box_stats(fm.long),
        "cohort_ttest": cohort.cohort_ttest(fm.long),
        "discriminative_motifs": cohort.discriminative_motifs(fm.long, matrix.feature_order(spark, fm.motif_features)),
    })
