"""The study's analyses from a stored feature table, without the alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import cohort, matrix
from fraglens.plans.selection import BEST_RECORD_SCHEMA, ModelInputs, classify_best_set, select_feature_set, write_importances
from fraglens.session import exact_names, fresh_subdir, persist_table
from fraglens.sources import sinks
from fraglens.sources.text_tables import read_feature_table


@exact_names
def analyse_matrix(spark: SparkSession, path: str, out_dir: str | None = None, replicates: int = 20) -> DataFrame:
    """Select features, classify and compare cohorts from the table at ``path``; returns a summary per feature.

    The table is comma-separated text with a header: ``sample_id``, one column per feature and
    ``disease_status``, in any order. Written under ``out_dir``: the selection and classification
    results, the best-set record, importances, cohort tests, box statistics and discriminative motifs.
    """
    out_dir = out_dir or fresh_subdir(spark, "matrix_analysis")
    fm = matrix.matrix_from_wide(read_feature_table(spark, path))
    fm.long = persist_table(fm.long, "stored_matrix")
    inputs = ModelInputs(spark, fm=fm)
    select_feature_set(inputs, out_dir, replicates)
    classify_best_set(inputs, out_dir, f"{out_dir}/best_features", replicates)
    importances = write_importances(inputs, f"{out_dir}/feature_importances")
    order = matrix.feature_order(spark, fm.motif_features)
    for name, table in {"cohort_ttest": cohort.cohort_ttest(fm.long), "cohort_box_stats": cohort.cohort_box_stats(fm.long),
                        "discriminative_motifs": cohort.discriminative_motifs(fm.long, order)}.items():
        sinks.write_table(table, f"{out_dir}/{name}", single_file=True)

    best = sinks.read_json_record(spark, f"{out_dir}/best_features", BEST_RECORD_SCHEMA).first()["features"]
    mean = lambda status: F.avg(F.when(F.col("disease_status") == status, F.col("value"))).alias(f"mean_{status}")
    means = fm.long.groupBy("feature").agg(mean("als"), mean("ctrl"))
    return persist_table(means.join(importances, "feature").select("*", F.col("feature").isin(best).alias("in_best_set")), "feature_summary")
