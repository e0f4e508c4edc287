"""Cohort comparisons: position profiles, regional shares, feature statistics.

Inputs are per-sample tables (position summaries, bin counts, the long
feature matrix), so every statistic is a grouped aggregation over samples.
Three cohort rules exist, as in the study:

* pooled profiles (bin counts, density) drop samples without a sheet row and
  pool every status other than exactly 'als' as 'ctrl';
* comparisons of features and regional shares keep only samples whose
  status is exactly 'als' or 'ctrl';
* models use label 1 for exactly 'als', 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import pooled_cohort, strict_cohort
from fraglens.functions.stats import t_pvalue
from fraglens.operators.quantiles import interpolated_quantiles
from fraglens.session import persist_table, ship_package
from fraglens.sources.sheet import latest_sheet

# Features the study plots as box plots and tests between cohorts.
BOX_FEATURES = ["cpg_meth_rate", "chg_meth_rate", "chh_meth_rate", "overall_meth_rate",
                "mean", "median", "stddev"]
REGION_PROPORTIONS = ["region1_prop", "region2_prop", "region3_prop"]


def _status(sheet_lines: DataFrame) -> DataFrame:
    return latest_sheet(sheet_lines).select(F.col("Run").alias("sample_id"), "disease_status")


def cohort_bin_counts(bins: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """(cohort, bin, n): bins of samples listed in the sheet, pooled by cohort."""
    listed = bins.join(_status(sheet_lines), "sample_id", "inner")
    return (listed.groupBy(pooled_cohort(F.col("disease_status")).alias("cohort"), "bin")
            .agg(F.sum("n").alias("n")))


def zero_filled_density(cohort_bins: DataFrame) -> DataFrame:
    """(cohort, bin, n, pct) for bins 0..B, B the largest bin of any cohort."""
    # one row per cohort and contig bin (2 x about 47 for chromosome 21), so a global window is cheap
    top = cohort_bins.withColumn("B", F.max("bin").over(Window.partitionBy()))
    grid = (top.groupBy("cohort").agg(F.max("B").alias("B"))
            .select("cohort", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("B"))).alias("bin")))
    filled = grid.join(cohort_bins, ["cohort", "bin"], "left").select(
        "cohort", "bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("cohort"))
    return filled.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def region_shares(summary: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Per sample with an exact 'als'/'ctrl' status and fragments: share of each third."""
    joined = summary.join(_status(sheet_lines), "sample_id", "inner") \
        .withColumn("cohort", strict_cohort(F.col("disease_status"))) \
        .filter(F.col("cohort").isNotNull() & (F.col("total_fragments") > 0))
    return joined.select("sample_id", "cohort", *[
        (F.col(f"region{k}_count") / F.col("total_fragments")).alias(f"region{k}_prop") for k in (1, 2, 3)])


def region_proportions(summary: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """(cohort, region, mean_proportion, n_samples): unweighted mean of per-sample shares."""
    shares = region_shares(summary, sheet_lines)
    long = shares.select("cohort", F.posexplode(F.array(*REGION_PROPORTIONS)).alias("i", "p"))
    return (long.groupBy("cohort", (F.col("i") + 1).cast("int").alias("region"))
            .agg(F.avg("p").alias("mean_proportion"), F.count(F.lit(1)).alias("n_samples")))


def two_sample_ttest(values: DataFrame) -> DataFrame:
    """Student t-test with pooled variance per feature, control first.

    ``values`` has feature, cohort ('als' or 'ctrl') and value; nulls are
    ignored. t and p are null when a group has fewer than 2 values or the
    pooled variance is 0.
    """
    ship_package(values.sparkSession)
    v = F.col("value")
    ctrl, case = F.col("cohort") == "ctrl", F.col("cohort") == "als"
    stats = values.filter(v.isNotNull()).groupBy("feature").agg(
        F.count_if(ctrl).alias("n_ctrl"), F.count_if(case).alias("n_als"),
        F.avg(F.when(ctrl, v)).alias("mean_ctrl"), F.avg(F.when(case, v)).alias("mean_als"),
        F.var_samp(F.when(ctrl, v)).alias("var_ctrl"), F.var_samp(F.when(case, v)).alias("var_als"),
    )
    dof = F.col("n_ctrl") + F.col("n_als") - 2
    s2 = ((F.col("n_ctrl") - 1) * F.col("var_ctrl") + (F.col("n_als") - 1) * F.col("var_als")) / dof
    valid = (F.col("n_ctrl") >= 2) & (F.col("n_als") >= 2) & (F.col("s2") > 0)
    t = (F.col("mean_ctrl") - F.col("mean_als")) / F.sqrt(F.col("s2") * (1.0 / F.col("n_ctrl") + 1.0 / F.col("n_als")))
    out = (stats.withColumn("s2", F.when((F.col("n_ctrl") >= 2) & (F.col("n_als") >= 2), s2))
           .withColumn("t", F.when(valid, t))
           .withColumn("df", dof.cast("int")))
    return out.select("feature", "n_ctrl", "n_als", "mean_ctrl", "mean_als", "t", "df",
                      t_pvalue(F.col("t"), F.col("df")).alias("p"))


def region_ttest(summary: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """t-test of the per-sample regional shares, controls versus cases."""
    shares = region_shares(summary, sheet_lines)
    values = shares.select("cohort", F.posexplode(F.array(*REGION_PROPORTIONS)).alias("i", "value")) \
        .select(F.element_at(F.array(*[F.lit(c) for c in REGION_PROPORTIONS]), F.col("i") + 1).alias("feature"),
                "cohort", "value")
    return two_sample_ttest(values)


def _cohort_values(long: DataFrame, features: list[str] | None = None) -> DataFrame:
    out = long.withColumn("cohort", strict_cohort(F.col("disease_status"))).filter(F.col("cohort").isNotNull())
    if features is not None:
        out = out.filter(F.col("feature").isin(features))
    return out.select("sample_id", "feature", "cohort", "value")


def cohort_means(long: DataFrame) -> DataFrame:
    """(feature, cohort, mean, n) over non-null values of exact 'als'/'ctrl' samples."""
    return (_cohort_values(long).groupBy("feature", "cohort")
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n")))


def cohort_histograms(long: DataFrame, features: list[str] | None = None, bins: int = 15) -> DataFrame:
    """Equal-width histograms per (feature, cohort) over the cohort's own range.

    A constant group is widened by 0.5 on both sides; the maximum falls in
    the last bucket; empty buckets are listed with n 0.
    """
    vals = _cohort_values(long, features).filter(F.col("value").isNotNull())
    rng = vals.groupBy("feature", "cohort").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    rng = rng.select("feature", "cohort",
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
    rng = rng.withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins))
    bucket = F.least(F.floor((F.col("value") - F.col("lo0")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    # one row per (feature, cohort): bounded by the matrix width
    counts = (vals.join(F.broadcast(rng), ["feature", "cohort"])
              .groupBy("feature", "cohort", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))
    grid = rng.select("feature", "cohort", "lo0", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bucket"))
    return (grid.join(counts, ["feature", "cohort", "bucket"], "left")
            .select("feature", "cohort", "bucket",
                    (F.col("lo0") + (F.col("bucket") - 1) * F.col("w")).alias("lo"),
                    (F.col("lo0") + F.col("bucket") * F.col("w")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def cohort_box_stats(long: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts."""
    vals = _cohort_values(long, features or BOX_FEATURES).filter(F.col("value").isNotNull())
    q = interpolated_quantiles(vals, ["feature", "cohort"], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("feature", "cohort", "n", "q1", "q2", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"))
    v = F.col("value")
    whiskers = vals.join(fences, ["feature", "cohort"]).groupBy("feature", "cohort").agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_high"),
    )
    counted = vals.join(whiskers, ["feature", "cohort"]).groupBy("feature", "cohort").agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("n_outliers"))
    return (fences.join(whiskers, ["feature", "cohort"]).join(counted, ["feature", "cohort"])
            .select("feature", "cohort", F.col("n").cast("bigint").alias("n"), "q1", "q2", "q3",
                    "whisker_low", "whisker_high", "n_outliers"))


def cohort_ttest(long: DataFrame, features: list[str] | None = None) -> DataFrame:
    """t-test of matrix features (default: box-plot features), controls versus cases."""
    return two_sample_ttest(_cohort_values(long, features or BOX_FEATURES))


def discriminative_motifs(long: DataFrame, motif_order: DataFrame, n: int = 10) -> DataFrame:
    """The n motif features with the largest |als mean - ctrl mean|; ties keep matrix order.

    ``motif_order`` is (feature, ordinal) for the motif columns.
    """
    vals = _cohort_values(long).join(F.broadcast(motif_order), "feature")
    v = F.col("value")
    means = vals.groupBy("feature", "ordinal").agg(
        F.avg(F.when(F.col("cohort") == "als", v)).alias("als_mean"),
        F.avg(F.when(F.col("cohort") == "ctrl", v)).alias("ctrl_mean"))
    means = means.withColumn("abs_diff", F.abs(F.col("als_mean") - F.col("ctrl_mean")))
    # differences equal to 12 decimals are ties
    w = Window.orderBy(F.round("abs_diff", 12).desc_nulls_last(), "ordinal")
    label = F.when(F.col("feature").startswith("start_"), F.concat(F.lit("S:"), F.expr("substring(feature, 7)"))) \
        .when(F.col("feature").startswith("end_"), F.concat(F.lit("E:"), F.expr("substring(feature, 5)"))) \
        .otherwise(F.col("feature"))
    # motif features are bounded by the vocabulary size, so one ordering task is fine
    return (means.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("rank").cast("int"), "feature", label.alias("label"), "als_mean", "ctrl_mean", "abs_diff"))


def differential_methylation(calls: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """t-test of the samples' CpG methylation rates in every bin, with p-values adjusted for the number of tests.

    ``calls`` is (sample_id, rname, bin, meth, unmeth). The adjustment is that of Benjamini and Hochberg
    over all bins with a p-value; q is null for the others.
    """
    rates = (calls.where("meth + unmeth > 0").join(_status(sheet_lines), "sample_id")
             .select(F.struct("rname", "bin").alias("feature"), strict_cohort(F.col("disease_status")).alias("cohort"),
                     (F.col("meth") / (F.col("meth") + F.col("unmeth"))).alias("value")).where("cohort is not null"))
    tested = persist_table(two_sample_ttest(rates), "bin_tests")
    # one row per bin of the genome, a few thousand, so one ordering task is fine
    by_p = Window.orderBy("p", "feature")
    from_last = Window.orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = F.col("p") * F.count(F.lit(1)).over(Window.partitionBy()) / F.col("rank")
    adjusted = (tested.where("p is not null").select("feature", "p", F.row_number().over(by_p).alias("rank"))
                .withColumn("scaled", scaled).select("feature", F.min("scaled").over(from_last).alias("q")))
    return tested.join(adjusted, "feature", "left").select("feature.*", "n_ctrl", "n_als", "mean_ctrl", "mean_als", "t", "p", "q")
