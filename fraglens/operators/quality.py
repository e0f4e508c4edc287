"""Delivery checks on alignment records before features are trusted.

All checks are record-level predicates or grouped aggregations with map-side
combining: a template group (sample, qname) normally holds two records, and
per-sample audits reduce to counters, so a hot sample or a heavily repeated
record never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import has_bits, is_fragment, is_proper, xm_values
from fraglens.operators.joins import join_per_sample
from fraglens.sources.reads import READ_COLUMNS

DUPLICATE_BIT = 0x400
UNMAPPED_BIT = 0x4

RECORD_COLUMNS = ["file_path", "sample_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext",
                  "tlen", "seq", "qual", "tags", "landed_at"]


def failed_checks(reads: DataFrame) -> DataFrame:
    """Reads with ``reasons``: the array of checks each record fails (possibly empty)."""
    seq, stored = F.col("seq"), F.col("seq") != "*"
    checks = [
        F.when(stored & F.col("qual").isNotNull() & (F.length("qual") != F.length(seq)), F.lit("qual_length")),
        F.when(stored & F.exists(xm_values(), lambda x: F.length(x) != F.length(seq)), F.lit("xm_length")),
        F.when(stored & ~seq.rlike(r"^[A-Za-z=.]*$"), F.lit("bad_bases")),
        F.when(has_bits(F.col("flag"), UNMAPPED_BIT) & is_proper(), F.lit("unmapped_proper")),
        F.when((F.col("pos") < 0) | (F.col("pnext") < 0), F.lit("negative_position")),
    ]
    return reads.withColumn("reasons", F.array_compact(F.array(*checks)))


def failures(checked: DataFrame) -> DataFrame:
    """One row per record and failed check."""
    return checked.select("sample_id", "qname", "flag", "pos", F.explode("reasons").alias("reason"))


def mate_pair_check(reads: DataFrame) -> DataFrame:
    """Proper-pair templates whose mates disagree, one row per template.

    Exact repeats count once. A consistent template has two records whose
    tlen values sum to 0 and whose pnext points at the other's pos.
    """
    cols = [c for c in RECORD_COLUMNS if c in reads.columns]
    distinct = reads.filter(is_proper()).select(*cols).distinct()
    key = F.struct("pos", "pnext", "tlen", "flag")
    groups = distinct.groupBy("sample_id", "qname").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("tlen").cast("bigint")).alias("tlen_sum"),
        F.min(key).alias("a"), F.max(key).alias("b"))
    crossed = (F.col("a.pnext") == F.col("b.pos")) & (F.col("b.pnext") == F.col("a.pos"))
    problem = (F.when(F.col("n_records") != 2, F.lit("count"))
               .when(F.col("tlen_sum") != 0, F.lit("tlen"))
               .when(~crossed, F.lit("position")))
    return (groups.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("sample_id", "qname", "n_records", "problem"))


def duplicate_read_audit(reads: DataFrame) -> DataFrame:
    """Per sample: records, exact repeats, marked duplicates, templates, repeat share."""
    cols = [c for c in RECORD_COLUMNS if c in reads.columns]
    copies = reads.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    out = copies.groupBy("sample_id").agg(
        F.sum("copies").alias("n_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_exact_repeats"),
        F.sum(F.when(has_bits(F.col("flag"), DUPLICATE_BIT), F.col("copies")).otherwise(0)).alias("n_marked_duplicates"),
        F.count_distinct("qname").alias("n_templates"))
    return out.withColumn("repeat_fraction", F.col("n_exact_repeats") / F.col("n_records"))


def late_reads(reads: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Samples with records landing more than ``grace_hours`` after their first record."""
    firsts = reads.groupBy("sample_id").agg(F.min("landed_at").alias("first_landed"))
    grace_us = int(grace_hours * 3600 * 1_000_000)
    late = F.unix_micros("landed_at") > F.unix_micros("first_landed") + F.lit(grace_us)
    out = join_per_sample(reads, firsts).groupBy("sample_id").agg(
        F.first("first_landed").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_if(late).alias("n_late"),
        F.count_if(late & is_fragment()).alias("n_late_fragments"),
        F.count(F.lit(1)).alias("n_all"))
    return (out.filter(F.col("n_late") > 0)
            .select("sample_id", "first_landed", "last_landed", "n_late", "n_late_fragments",
                    (F.col("n_late") / F.col("n_all")).alias("late_share")))


def unmatched_samples(reads: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Sequenced samples without a sheet row, and sheet Runs without alignments."""
    samples = reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_records"))
    runs = sheet_lines.select(F.col("Run").alias("sample_id")).distinct()
    no_row = samples.join(runs, "sample_id", "left_anti").select(
        "sample_id", F.lit("no_sheet_row").alias("problem"), "n_records")
    no_reads = runs.join(samples, "sample_id", "left_anti").select(
        "sample_id", F.lit("no_alignments").alias("problem"), F.lit(0).cast("bigint").alias("n_records"))
    return no_row.unionByName(no_reads)


def approx_template_counts(reads: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Per sample: exact record count and a distinct-template estimate.

    HyperLogLog++ sketches (mergeable, fixed size per sample) give the
    estimate; samples whose estimate is small get an exact distinct count
    instead, which only reads their (few) records.
    """
    est = reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.approx_count_distinct("qname", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("sample_id")
    exact = (join_per_sample(reads, small, "left_semi")
             .groupBy("sample_id").agg(F.count_distinct("qname").alias("exact")))
    return (est.join(exact, "sample_id", "left")
            .select("sample_id", "n_records", F.coalesce("exact", "est").cast("bigint").alias("approx_templates")))


def downsample_templates(reads: DataFrame, max_templates: int = 5_000_000, seed: int = 42,
                         bucket_bits: int = 16) -> DataFrame:
    """Keep at most ``max_templates`` whole templates per sample, chosen uniformly.

    Each template (sample_id, qname) gets a seeded 64-bit hash; a sample
    keeps the templates with the smallest hashes, which is a uniform choice
    of exactly ``max_templates`` of them. So one template per deep sample,
    the last one kept, is all that records are compared with. It is found
    without sorting a sample: templates are counted per hash bucket
    (2^bucket_bits buckets per sample) and only the bucket that holds it is
    ranked. Samples without more records than that take no part in the search.
    """
    hashed = F.xxhash64(F.lit(seed), "sample_id", "qname")
    deep = reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_templates).select("sample_id")
    templates = (join_per_sample(reads.select("sample_id", "qname"), deep, "left_semi")
                 .withColumn("u", hashed).withColumn("bucket", F.shiftright("u", 64 - bucket_bits)))
    upto = Window.partitionBy("sample_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = templates.distinct().groupBy("sample_id", "bucket").agg(F.count(F.lit(1)).alias("c"))
    edge = (counts.withColumn("need", max_templates - F.sum("c").over(upto) + F.col("c"))
            .filter(F.col("need").between(1, F.col("c"))).drop("c"))
    in_bucket = Window.partitionBy("sample_id", "bucket").orderBy("u", "qname")
    last = (join_per_sample(templates, edge, on=["sample_id", "bucket"]).distinct()
            .withColumn("r", F.row_number().over(in_bucket)).filter(F.col("r") == F.col("need"))
            .select("sample_id", F.struct("u", "qname").alias("last")))
    kept = F.col("last").isNull() | (F.struct(hashed.alias("u"), "qname") <= F.col("last"))
    return (join_per_sample(reads, last, "left").filter(kept)
            .select("sample_id", "qname", "flag", "pos", "tlen", "seq", "tags"))


def fragment_copies(reads: DataFrame) -> DataFrame:
    """One row per original fragment: how many templates and records are copies of it, and the template kept.

    Copies agree in sample, contig, start, length and strand, whatever their names, bases or duplicate
    mark. The template with the smallest name is kept.
    """
    strand = F.when(has_bits(F.col("flag"), 0x40), "+").otherwise("-")
    copies = reads.where(is_fragment()).select(
        "sample_id", "rname", F.col("pos").alias("start"), F.col("tlen").alias("length"), strand.alias("strand"), "qname")
    keys = ["sample_id", "rname", "start", "length", "strand"]
    return (copies.groupBy(*keys, "qname").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys)
            .agg(F.count("qname").alias("n_templates"), F.sum("n").alias("n_records"), F.min("qname").alias("kept_qname")))


def kept_records(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Both mates of every template that ``fragments`` keeps, each record once however often it was delivered."""
    kept = fragments.select("sample_id", F.col("kept_qname").alias("qname"))
    return reads.select(*READ_COLUMNS).join(kept, ["sample_id", "qname"], "left_semi").select(*READ_COLUMNS).distinct()
