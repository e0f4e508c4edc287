"""Fragment-start positions: sparse 1 Mb bins and contig thirds per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import BIN_SIZE, CHR21_LENGTH, bin_of, is_fragment, region_of
from fraglens.session import persist_table

SUMMARY_COLUMNS = ["sample_id", "region1_count", "region2_count", "region3_count", "total_fragments"]


def position_bins(reads: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """(sample_id, bin, n): fragment starts per 1 Mb bin; empty bins are absent."""
    return (reads.filter(is_fragment())
            .groupBy("sample_id", bin_of(F.col("pos"), bin_size).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def position_summary(reads: DataFrame, contig_length: int = CHR21_LENGTH) -> DataFrame:
    """Starts per contig third and in total; every sample of the reads, zeros allowed."""
    frag = is_fragment()
    region = region_of(F.col("pos"), contig_length)
    return reads.groupBy("sample_id").agg(
        *[F.count_if(frag & (region == k)).alias(f"region{k}_count") for k in (1, 2, 3)],
        F.count_if(frag).alias("total_fragments"),
    ).select(*SUMMARY_COLUMNS)


def summary_and_bins(reads: DataFrame, bin_size: int = BIN_SIZE, contig_length: int = CHR21_LENGTH) -> tuple[DataFrame, DataFrame]:
    """The tables of ``position_summary`` and ``position_bins`` from one scan: regions are counted by bin, and then added up."""
    frag = is_fragment()
    region = F.when(frag, region_of(F.col("pos"), contig_length))
    counted = persist_table(
        reads.groupBy("sample_id", F.when(frag, bin_of(F.col("pos"), bin_size)).alias("bin"))
        .agg(*[F.count_if(region == k).alias(f"region{k}_count") for k in (1, 2, 3)], F.count_if(frag).alias("total_fragments")), "positions")
    summary = counted.groupBy("sample_id").agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS[1:]])
    return summary, counted.where("total_fragments > 0").select("sample_id", "bin", F.col("total_fragments").alias("n"))
