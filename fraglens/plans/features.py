"""Feature extraction jobs: alignment records to per-sample summaries.

Each job takes a SparkSession and a data folder (see ``plans.tables``) and
returns its result as a DataFrame. Jobs that publish files take an output
folder; when none is given they publish under a fresh folder inside the
shared work folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.columns import PROPER_PAIR_BIT, has_bits
from fraglens.operators import extract, insert_sizes, matrix, methylation, motifs, positions
from fraglens.plans import tables
from fraglens.session import exact_names, fresh_subdir, persist_table
from fraglens.sources import sinks
from fraglens.sources.bam import bam_folder, decode_files
from fraglens.sources.reads import bam_ingest as ingest_records
from fraglens.sources.reads import file_sample_ids, with_sample_id
from fraglens.sources.sheet import latest_sheet, sheet_conflicts


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else fresh_subdir(spark, name)


def sample_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alignment file, the sample id derived from its name, its record count."""
    return file_sample_ids(tables.landed_reads(spark, data_dir))


def bam_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every record as the typed read table, partitioned by sample_id."""
    typed = ingest_records(tables.landed_reads(spark, data_dir))
    path = _out(spark, out_dir, "reads")
    sinks.write_per_sample(typed, path)
    cols = [c for c in typed.columns]
    return spark.read.schema(typed.schema).parquet(path).select(*cols)


def delivered_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The BAM files of a delivery: those under ``folder``, or the table ``bam_files`` of the data folder."""
    return bam_folder(spark, folder) if folder else tables.bam_files(spark, data_dir).withColumn("landed_at", F.current_timestamp())


def bam_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Decode a delivery of BAM files into the typed read table, partitioned by sample_id; damaged files are listed apart."""
    landed, damaged = decode_files(delivered_files(spark, data_dir, folder))
    sinks.write_table(damaged, _out(spark, out_dir, "damaged_files"))
    typed, path = ingest_records(landed).drop("landed_at"), _out(spark, out_dir, "decoded_reads")
    sinks.write_per_sample(typed, path)
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def bam_selection(spark: SparkSession, data_dir: str, samples: list[str] | None = None, flags: int = PROPER_PAIR_BIT,
                  fields: tuple[str, ...] = ("sample_id", "flag", "pos", "tlen", "seq", "tags"),
                  out_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Chosen fields of the records that have every bit of ``flags``, from the files of the chosen samples (all: None).

    Files of other samples are not opened. Damaged ones among the files read are listed apart.
    """
    files = with_sample_id(delivered_files(spark, data_dir, folder))
    if samples is not None:
        files = files.where(F.col("sample_id").isin(samples))
    landed, damaged = decode_files(files.drop("sample_id"), ["flag", *(f for f in fields if f not in ("sample_id", "flag"))])
    sinks.write_table(damaged, _out(spark, out_dir, "damaged_files"))
    return with_sample_id(landed).where(has_bits(F.col("flag"), flags)).select(*fields)


def proper_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Properly paired records (flag bit 0x2), written as the filtered read table."""
    kept = extract.proper_pairs(tables.reads(spark, data_dir))
    path = _out(spark, out_dir, "proper_pairs")
    sinks.write_parquet(kept, path)
    return spark.read.schema(kept.schema).parquet(path)


def insert_size_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One length per fragment, published per sample."""
    sizes = extract.insert_sizes(tables.reads(spark, data_dir))
    path = _out(spark, out_dir, "insert_sizes")
    sinks.write_per_sample(sizes, path)
    return spark.read.schema(sizes.schema).parquet(path).select("sample_id", "insert_size")


def insert_size_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sample length summary, written as one space-delimited table."""
    stats = persist_table(insert_sizes.insert_size_stats(tables.reads(spark, data_dir)), "insert_size_stats")
    sinks.write_table(stats, _out(spark, out_dir, "insert_size_summary"), sep=" ")
    return stats


def fragment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and fragment length: count and share of the sample."""
    return insert_sizes.fragment_length_histogram(tables.reads(spark, data_dir))


def approx_insert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-sample length quartiles in one pass."""
    return insert_sizes.approx_insert_quantiles(tables.reads(spark, data_dir))


def fragment_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, bins and contig third of every fragment."""
    return extract.fragment_coordinates(tables.reads(spark, data_dir))


def methylation_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """XM call string of every properly paired record (null when absent)."""
    return extract.methylation_tags(tables.reads(spark, data_dir))


def read_methylation_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Methylated and unmethylated call counts per XM call string."""
    return extract.methylation_calls(tables.reads(spark, data_dir))


def methylation_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sample methylation rates: one row per sample published, and the combined table."""
    summary = persist_table(methylation.methylation_summary(tables.reads(spark, data_dir)), "methylation_summary")
    sinks.write_per_sample(summary, _out(spark, out_dir, "methylation"), one_file_per_sample=True)
    sinks.write_table(summary, _out(spark, out_dir, "methylation_summary"), sep=" ")
    return summary


def end_motif_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Motif counts per sample and side, published per sample in section order."""
    counts = persist_table(motifs.motif_counts(tables.reads(spark, data_dir)), "motif_counts")
    sinks.write_per_sample(counts, _out(spark, out_dir, "end_motifs"), one_file_per_sample=True,
                           order_by=[F.col("side").desc(), F.col("n").desc(), F.col("motif").desc()])
    return counts


def ranked_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End motifs per sample and side with their frequency rank."""
    return motifs.ranked_motifs(motifs.motif_counts(tables.reads(spark, data_dir)))


def motif_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-motif counts pooled over all samples, per side."""
    return motifs.motif_totals(motifs.motif_counts(tables.reads(spark, data_dir)))


def distinct_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size per side and the samples contributing to it."""
    return motifs.distinct_motifs(motifs.motif_counts(tables.reads(spark, data_dir)))


def top_motifs(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The cohort's top_n end motifs per side."""
    return motifs.top_motifs(motifs.motif_totals(motifs.motif_counts(tables.reads(spark, data_dir))), top_n)


def approx_top_motifs(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Approximate cohort-wide top motifs per side from bounded summaries."""
    return motifs.approx_top_motifs(tables.reads(spark, data_dir), top_n)


@exact_names
def motif_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         top_n: int = 20) -> DataFrame:
    """Motif frequencies of the cohort vocabulary, long; the wide block is written too."""
    reads = tables.reads(spark, data_dir)
    # counted once; everything else starts from the stored counts
    counts = persist_table(motifs.motif_counts(reads), "motif_counts")
    vocab = motifs.top_motifs(motifs.motif_totals(counts), top_n)
    samples = reads.select("sample_id").distinct()
    long = persist_table(motifs.motif_frequencies(counts, vocab, samples), "motif_frequencies")
    names = [r["feature"] for r in motifs.vocabulary_features(vocab).orderBy("ordinal").collect()]
    wide = long.groupBy("sample_id").pivot("feature", names).agg(F.first("value")) \
        .select("sample_id", *[F.col(f"`{n}`") for n in names])
    sinks.write_table(wide, _out(spark, out_dir, "motif_features"))
    return long


def motif_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised entropy of each sample's end motifs, per side."""
    reads = tables.reads(spark, data_dir)
    return motifs.motif_diversity(motifs.motif_counts(reads), reads)


def fragment_size_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short (100 to 150 bases) against long (151 to 220) fragments of each sample."""
    return insert_sizes.size_ratio(tables.reads(spark, data_dir))


def fragment_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of each rhythm in the short fragment lengths of each sample."""
    return insert_sizes.periodicity(tables.reads(spark, data_dir))


def methylation_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far methylation states persist along single fragments, per sample."""
    return methylation.methylation_runs(tables.reads(spark, data_dir))


def cpg_site_methylation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Methylation of every single CpG cytosine per sample; published as one track per sample, by rname and place."""
    sites, path = methylation.cpg_sites(tables.reads(spark, data_dir)), _out(spark, out_dir, "cpg_sites")
    sinks.write_per_sample(sites, path, one_file_per_sample=True, order_by=["rname", "place"])
    return spark.read.schema(sites.schema).parquet(path).select(*sites.columns)


def position_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse fragment-start counts per sample and 1 Mb bin."""
    return positions.position_bins(tables.reads(spark, data_dir))


def position_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Region counts per sample; sparse bins published per sample."""
    summary, bins = positions.summary_and_bins(tables.reads(spark, data_dir))
    sinks.write_per_sample(bins, _out(spark, out_dir, "position_bins"),
                           one_file_per_sample=True)
    sinks.write_table(summary, _out(spark, out_dir, "position_summary"), sep=" ")
    return summary


def sample_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Run from its latest sheet line, values as typed."""
    return latest_sheet(tables.sheet_lines(spark, data_dir))


def sample_sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs entered more than once and whether their status changed."""
    return sheet_conflicts(tables.sheet_lines(spark, data_dir))


def sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, sheet presence, model label and cohort of every sequenced sample."""
    return matrix.sample_labels(tables.reads(spark, data_dir), tables.sheet_lines(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str, top_n: int = 20) -> matrix.FeatureMatrix:
    """The labelled feature matrix of a data folder (long form plus layout)."""
    return matrix.build_feature_matrix(tables.reads(spark, data_dir), tables.sheet_lines(spark, data_dir), top_n)


@exact_names
def fragment_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled matrix in long form; publishes the three summaries, the motif block and the wide matrix."""
    fm = feature_matrix(spark, data_dir)
    sinks.write_table(fm.blocks["insert"], _out(spark, out_dir, "insert_size_summary"), sep=" ")
    sinks.write_table(fm.blocks["methylation"], _out(spark, out_dir, "methylation_summary"), sep=" ")
    sinks.write_table(fm.blocks["position"], _out(spark, out_dir, "position_summary"), sep=" ")
    sinks.write_table(motifs.wide_motif_matrix(fm.blocks["motif_long"], fm.motif_features), _out(spark, out_dir, "motif_features"))
    sinks.write_table(fm.wide(), _out(spark, out_dir, "all_features_combined"))
    return fm.long


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, cases, controls and feature count of the matrix."""
    return matrix.dataset_profile(feature_matrix(spark, data_dir).long)


def feature_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting family of every matrix feature."""
    fm = feature_matrix(spark, data_dir)
    return matrix.feature_families(matrix.feature_order(spark, fm.features))


def feature_set_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered members of the eleven feature sets."""
    fm = feature_matrix(spark, data_dir)
    return matrix.feature_set_members(spark, fm.features)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every matrix feature over all samples."""
    return matrix.standardize(feature_matrix(spark, data_dir).long)
