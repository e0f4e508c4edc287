"""Record-level extraction: the narrow projections every feature family reads.

All are filters and projections over the read table (``sample_id`` already
derived), so they stay in one code-generated stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import (
    CALL_LETTERS, CHR21_LENGTH, MOTIF_K, bin_of, count_char, end_side, is_fragment,
    is_proper, region_of, xm_values,
)


def proper_pairs(reads: DataFrame, mask: int = 2) -> DataFrame:
    """Records whose flag has every bit of ``mask`` (0x2: properly paired).

    Other bits (duplicate, unmapped) and mapping quality are not looked at,
    and repeated records stay repeated.
    """
    return (reads.filter(F.col("flag").bitwiseAND(F.lit(mask)) == F.lit(mask))
            .select("sample_id", "qname", "flag", "pos", "tlen", "seq", "tags"))


def insert_sizes(reads: DataFrame) -> DataFrame:
    """One fragment length per properly paired fragment: TLEN of the leftmost mate."""
    return (reads.filter(is_fragment())
            .select("sample_id", F.col("tlen").alias("insert_size")))


def fragment_coordinates(reads: DataFrame, contig_length: int = CHR21_LENGTH) -> DataFrame:
    """Start, end, 1 Mb bins and contig third of each properly paired fragment."""
    start = F.col("pos")
    end = F.col("pos") + F.col("tlen").cast("bigint")
    return (reads.filter(is_fragment())
            .select("sample_id", "qname",
                    start.alias("start"), end.alias("end"),
                    bin_of(start).alias("start_bin"), bin_of(end).alias("end_bin"),
                    region_of(start, contig_length).alias("region")))


def methylation_tags(reads: DataFrame) -> DataFrame:
    """One row per 'XM:Z:' tag of a properly paired record; null xm when it has none."""
    return (reads.filter(is_proper())
            .select("sample_id", "qname", "flag", F.explode_outer(xm_values()).alias("xm")))


def methylation_calls(reads: DataFrame) -> DataFrame:
    """Per methylation call string: methylated and unmethylated calls by context."""
    tags = (reads.filter(is_proper())
            .select("sample_id", "qname", "flag", F.explode(xm_values()).alias("xm")))
    return tags.select("sample_id", "qname", "flag",
                       *[count_char(F.col("xm"), ch).cast("int").alias(name)
                         for name, ch in CALL_LETTERS.items()])


def end_motifs(reads: DataFrame, k: int = MOTIF_K) -> DataFrame:
    """First k stored bases of each properly paired read with a side.

    START for the leftmost mate (TLEN > 0), END for the other (TLEN < 0);
    bases are taken as stored: no reverse complement, case and 'N' kept.
    """
    return (reads.filter(is_proper() & (F.col("tlen") != 0) & (F.length("seq") >= k))
            .select("sample_id", end_side().alias("side"),
                    F.substring("seq", 1, k).alias("motif")))
