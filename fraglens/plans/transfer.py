"""Classifying samples that a model was not trained on: new samples, and those of another collection site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.columns import strict_cohort
from fraglens.operators import evaluation, matrix, models
from fraglens.plans import tables
from fraglens.plans.features import feature_matrix
from fraglens.plans.selection import DEFAULT_SET
from fraglens.session import persist_table
from fraglens.sources.sheet import latest_sheet

METRICS = ["accuracy", "precision", "sensitivity", "f1"]


def trained_scores(long: DataFrame, features: list[str], training: Column, scored: Column) -> DataFrame:
    """Scores of some samples of a long matrix by a model that knows only those marked by ``training``.

    Means and deviations for scaling come from the training samples too.
    """
    z = matrix.standardize(long, training)
    role = long.groupBy("sample_id").agg(F.max(training).alias("training"), F.max(scored).alias("scored"))
    design = persist_table(models.design_rows(z, long, features).join(role, "sample_id"), "design")
    return models.scores_by_others(design.where("training"), design.where("scored"))


def set_features(fm: matrix.FeatureMatrix, combination: str) -> list[str]:
    return next(members for _, name, members in matrix.feature_set_lists(fm.features) if name == combination)


def score_new_samples(spark: SparkSession, data_dir: str, combination: str = DEFAULT_SET) -> DataFrame:
    """Case probability of every sample of unknown status, by the classifier trained on all others."""
    fm = feature_matrix(spark, data_dir)
    known = strict_cohort(F.col("disease_status")).isNotNull()
    return trained_scores(fm.long, set_features(fm, combination), known, ~known).drop("label")


def site_holdout_validation(spark: SparkSession, data_dir: str, combination: str = DEFAULT_SET) -> DataFrame:
    """How well each collection site's samples are classified by a model trained on all other sites.

    One distributed fit per site, of which a study has a handful.
    """
    fm = feature_matrix(spark, data_dir)
    sites = latest_sheet(tables.sheet_lines(spark, data_dir)).select(F.col("Run").alias("sample_id"), "collection_site")
    long = persist_table(fm.long.where(strict_cohort(F.col("disease_status")).isNotNull()).join(sites, "sample_id"), "site_matrix")
    scores = []
    for (site,) in long.select("collection_site").distinct().collect():
        own = F.col("collection_site").eqNullSafe(F.lit(site))
        scores.append(trained_scores(long, set_features(fm, combination), ~own, own)
                      .withColumn("collection_site", F.lit(site).cast("string")))
    if not scores:
        return spark.createDataFrame([], "collection_site string, n_samples bigint, n_case bigint, " + ", ".join(f"{m} double" for m in METRICS))
    scored = persist_table(reduce(DataFrame.unionByName, scores), "site_scores")
    sizes = scored.groupBy("collection_site").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("label").alias("n_case"), F.count("prediction").alias("predicted"))
    metrics = evaluation.pooled_metrics(scored, ("collection_site",)).withColumnRenamed("collection_site", "site")
    return sizes.join(metrics, F.col("collection_site").eqNullSafe(F.col("site"))).select(
        "collection_site", "n_samples", "n_case", *[F.when(F.col("predicted") > 0, F.col(m)).alias(m) for m in METRICS])
