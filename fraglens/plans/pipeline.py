"""The whole study as one resumable Spark application.

``full_run`` goes from landed alignment records and the sample sheet to
every published table. Each stage stores its result as Parquet under
``<out>/stages/<name>`` and publishes a text table under ``<out>/<name>``;
a stage whose published table has committed (``_SUCCESS``) is not run
again, so a stopped run restarts where it stopped. All randomness is
seeded, so a resumed run gives the same tables as an uninterrupted one.
"""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import cohort, evaluation, insert_sizes, matrix, methylation, models, motifs
from fraglens.operators.folds import stratified_folds
from fraglens.plans.publish import publish_from_aggregates
from fraglens.plans.selection import BEST_RECORD_SCHEMA, ModelInputs, set_predictions, set_table
from fraglens.session import exact_names
from fraglens.sources import sinks
from fraglens.sources.bam import read_bam
from fraglens.sources.reads import load_reads, with_sample_id
from fraglens.sources.sheet import load_sheet_csv, load_sheet_lines


# Published tables whose row count does not grow with the number of samples.
BOUNDED_TABLES = {"feature_selection_results", "classification_results", "feature_importances", "confusion_matrix",
                  "cohort_bin_density", "region_proportions", "region_ttest", "cohort_box_stats", "cohort_ttest",
                  "discriminative_motifs"}


class Stages:
    """Runs named stages once; completed stages are read back instead."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.counts: dict[str, int] = {}

    def table(self, name: str, build: Callable[[], DataFrame], sep: str = ",",
              publish: bool = True) -> DataFrame:
        stage = f"{self.out}/stages/{name}"
        marker = f"{self.out}/{name}" if publish else stage
        if not sinks.is_complete(self.spark, marker):
            df = build()
            sinks.write_parquet(df, stage)
            if publish:
                stored = self.spark.read.parquet(stage)
                sinks.write_table(stored, marker, sep=sep, single_file=name in BOUNDED_TABLES)
        stored = self.spark.read.parquet(stage)
        if publish:
            self.counts[name] = stored.count()
        return stored

    def manifest(self) -> DataFrame:
        rows = sorted(self.counts.items())
        return self.spark.createDataFrame(rows, "table_name string, n_rows bigint")


@exact_names
def full_run(spark: SparkSession, alignments: str, sheet: str, out_dir: str,
             replicates: int = 20, top_n: int = 20, alignment_format: str = "parquet",
             sheet_format: str = "parquet") -> DataFrame:
    """Every published table of the study; returns (table_name, n_rows).

    ``alignments`` is a landed record table (Parquet) or, with
    ``alignment_format="bam"``, a folder of BAM files, which is first landed
    as a Parquet stage so later stages never decode BAM again; ``damaged_files``
    lists those that gave no records, with the reason.
    """
    stages = Stages(spark, out_dir)
    if alignment_format == "bam":
        decoded = functools.cache(lambda: read_bam(spark, alignments))
        landed = stages.table("landed_reads", lambda: decoded()[0], publish=False)
        stages.table("damaged_files", lambda: decoded()[1])
        reads = with_sample_id(landed)
    else:
        reads = load_reads(spark, alignments)
    sheet_lines = load_sheet_csv(spark, sheet) if sheet_format == "csv" else load_sheet_lines(spark, sheet)

    scanned = {}

    def aggregates():
        if "agg" not in scanned:
            scanned["agg"] = matrix.scan_aggregates(reads, f"{stages.out}/stages/_scan")
        return scanned["agg"]

    lengths = stages.table("sample_lengths", lambda: aggregates().lengths, publish=False)
    calls = stages.table("sample_calls", lambda: aggregates().calls, publish=False)
    motif_counts = stages.table("sample_motifs", lambda: aggregates().motifs, publish=False)
    regions = stages.table("sample_regions", lambda: aggregates().regions, publish=False)
    bin_counts = stages.table("sample_bins", lambda: aggregates().bins, publish=False)
    stored = matrix.SampleAggregates(lengths, calls, motif_counts, regions, bin_counts)
    if not sinks.is_complete(spark, f"{stages.out}/per_sample/position_bins"):
        publish_from_aggregates(spark, stored, f"{stages.out}/per_sample")

    stages.table("insert_size_summary", lambda: insert_sizes.summarize_histogram(lengths), sep=" ")
    stages.table("methylation_summary", lambda: methylation.summarize_calls(calls), sep=" ")
    stages.table("position_summary", lambda: regions, sep=" ")
    fm_live = matrix.matrix_from_aggregates(stored, sheet_lines, top_n)
    stages.table("motif_features", lambda: motifs.wide_motif_matrix(fm_live.blocks["motif_long"], fm_live.motif_features))
    wide = stages.table("all_features_combined", fm_live.wide)
    fm = matrix.matrix_from_wide(wide)

    inputs = ModelInputs(spark, fm=fm)
    folds = stages.table("folds", lambda: stratified_folds(inputs.samples(), 5, replicates, 42), publish=False)
    members = matrix.feature_set_members(spark, fm.features)

    def selection():
        preds = set_predictions(inputs, folds)
        return evaluation.selection_summary(evaluation.fold_f1_scores(preds), set_table(inputs))

    summary = stages.table("selection_summary", selection, publish=False)
    stages.table("feature_selection_results", lambda: summary.orderBy("ordinal").drop("ordinal"))
    best = stages.table("best_features", lambda: evaluation.best_combination(summary, members, replicates),
                        publish=False)
    if not sinks.is_complete(spark, f"{stages.out}/best_features"):
        sinks.write_json_record(spark, best, f"{stages.out}/best_features")
    record = sinks.read_json_record(spark, f"{stages.out}/best_features", BEST_RECORD_SCHEMA).first()
    stages.counts["best_features"] = 1

    def classification():
        preds = set_predictions(inputs, folds.filter(F.col("replicate") < replicates), [record["combination"]])
        return evaluation.replicate_summary(evaluation.pooled_metrics(preds), record["combination"],
                                            len(record["features"]))

    stages.table("classification_results", classification)
    stages.table("feature_importances",
                 lambda: models.forest_importances(inputs.design, inputs.features, 42)
                 .orderBy(F.col("importance").desc(), "feature"))

    def confusion():
        first = folds.filter(F.col("replicate") == 0)
        return evaluation.confusion_table(models.out_of_fold_forest(inputs.design, first))

    stages.table("confusion_matrix", confusion)

    stages.table("cohort_bin_density",
                 lambda: cohort.zero_filled_density(cohort.cohort_bin_counts(bin_counts, sheet_lines)))
    stages.table("region_proportions", lambda: cohort.region_proportions(regions, sheet_lines))
    stages.table("region_ttest", lambda: cohort.region_ttest(regions, sheet_lines))
    stages.table("cohort_box_stats", lambda: cohort.cohort_box_stats(fm.long))
    stages.table("cohort_ttest", lambda: cohort.cohort_ttest(fm.long))
    order = matrix.feature_order(spark, fm.motif_features)
    stages.table("discriminative_motifs", lambda: cohort.discriminative_motifs(fm.long, order))
    return stages.manifest()


