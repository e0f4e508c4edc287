"""Cohort comparison jobs: position profiles and feature statistics by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.columns import strict_cohort
from fraglens.operators import cohort, matrix, methylation, permutation, positions, protection, segments
from fraglens.operators.matrix import FeatureMatrix
from fraglens.plans import tables
from fraglens.plans.features import feature_matrix
from fraglens.sources.legacy import legacy_position_bins


def _bins_and_sheet(spark: SparkSession, data_dir: str):
    return positions.position_bins(tables.reads(spark, data_dir)), tables.sheet_lines(spark, data_dir)


def cohort_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragment-start bin counts pooled by cohort, for samples listed in the sheet."""
    bins, sheet = _bins_and_sheet(spark, data_dir)
    return cohort.cohort_bin_counts(bins, sheet)


def cohort_bin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 1 Mb bin profile per cohort, as percent of the cohort's fragments."""
    bins, sheet = _bins_and_sheet(spark, data_dir)
    return cohort.zero_filled_density(cohort.cohort_bin_counts(bins, sheet))


def legacy_cohort_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort coverage profiles from the position-bin files of an earlier run."""
    bins = legacy_position_bins(tables.result_lines(spark, data_dir))
    return cohort.zero_filled_density(cohort.cohort_bin_counts(bins, tables.sheet_lines(spark, data_dir)))


def region_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of fragment starts per contig third, per cohort."""
    summary = positions.position_summary(tables.reads(spark, data_dir))
    return cohort.region_proportions(summary, tables.sheet_lines(spark, data_dir))


def region_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controls versus cases t-test of the per-sample regional shares."""
    summary = positions.position_summary(tables.reads(spark, data_dir))
    return cohort.region_ttest(summary, tables.sheet_lines(spark, data_dir))


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of every matrix feature in each cohort."""
    return cohort.cohort_means(feature_matrix(spark, data_dir).long)


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-bucket histograms of every matrix feature over each cohort's own range."""
    return cohort.cohort_histograms(feature_matrix(spark, data_dir).long)


def cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per cohort for the methylation rates and length mean, median, SD."""
    return cohort.cohort_box_stats(feature_matrix(spark, data_dir).long)


def cohort_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controls versus cases t-test of the methylation rates and length mean, median, SD."""
    return cohort.cohort_ttest(feature_matrix(spark, data_dir).long)


def motif_order(spark: SparkSession, fm: FeatureMatrix) -> DataFrame:
    """(ordinal, feature) of the matrix's motif columns."""
    return matrix.feature_order(spark, fm.motif_features)


def discriminative_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten motif features with the largest difference of cohort means."""
    fm = feature_matrix(spark, data_dir)
    return cohort.discriminative_motifs(fm.long, motif_order(spark, fm))


def differential_methylation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of the genome whose CpG methylation differs between cases and controls."""
    return cohort.differential_methylation(methylation.placed_calls(tables.reads(spark, data_dir)), tables.sheet_lines(spark, data_dir))


def nucleosome_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window protection score along the contigs, for cases and for controls."""
    return protection.protection_track(tables.reads(spark, data_dir), tables.sheet_lines(spark, data_dir))


def copy_number_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of each contig where a sample has more or fewer fragments than the controls."""
    reads = tables.reads(spark, data_dir)
    return segments.copy_number_segments(reads, matrix.sample_labels(reads, tables.sheet_lines(spark, data_dir)))


def permutation_test(spark: SparkSession, data_dir: str, shuffles: int = permutation.SHUFFLES, seed: int = 42) -> DataFrame:
    """Every matrix feature tested between the cohorts by shuffled labels, corrected for testing all at once."""
    values = feature_matrix(spark, data_dir).long.withColumn("cohort", strict_cohort(F.col("disease_status")))
    return permutation.permutation_test(values.where("cohort is not null"), shuffles, seed)
