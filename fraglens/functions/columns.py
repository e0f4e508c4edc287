"""Column expressions for alignment records and feature tables.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the study's alignment files carry after the sample id.
ALIGNMENT_SUFFIX = ".deduplicated.sorted_ds10mill_chr21"
# Bit 0x2 of the SAM flag: the read is part of a properly paired fragment.
PROPER_PAIR_BIT = 2
# Length of chromosome 21 (GRCh38), whose thirds define the position regions.
CHR21_LENGTH = 46709983
# Width of the position bins.
BIN_SIZE = 1_000_000
# Length of an end motif.
MOTIF_K = 4
# Prefix of the methylation call tag.
XM_PREFIX = "XM:Z:"
# Methylation call letters: upper case methylated, lower case not.
CALL_LETTERS = {
    "cpg_meth": "Z", "cpg_unmeth": "z",
    "chg_meth": "X", "chg_unmeth": "x",
    "chh_meth": "H", "chh_unmeth": "h",
}
POSITIVE_STATUS = "als"
CONTROL_STATUS = "ctrl"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def plain_path(uri: Column) -> Column:
    """A path as it was written, from the URL-encoded form in which Spark states a row's file."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def sample_id_from_path(path: Column) -> Column:
    """Sample id of an alignment file: base name, without a final '.bam',
    with every occurrence of the study suffix removed."""
    no_ext = strip_suffix(base_name(path), ".bam")
    return F.replace(no_ext, F.lit(ALIGNMENT_SUFFIX), F.lit(""))


def strip_suffix(text: Column, suffix: str) -> Column:
    """``text`` without a trailing ``suffix`` (unchanged when absent)."""
    return F.when(text.endswith(suffix), text.substr(F.lit(1), F.length(text) - F.lit(len(suffix)))).otherwise(text)


def has_bits(flag: Column, bits: int) -> Column:
    """Whether the flag has every bit of ``bits``."""
    return (flag.bitwiseAND(F.lit(bits)) == F.lit(bits))


def is_proper(flag: Column | None = None) -> Column:
    """Flag bit 0x2: the record is part of a properly paired fragment."""
    return has_bits(F.col("flag") if flag is None else flag, PROPER_PAIR_BIT)


def is_fragment(flag: Column | None = None, tlen: Column | None = None) -> Column:
    """A properly paired record that reports the fragment (leftmost mate)."""
    return is_proper(flag) & ((F.col("tlen") if tlen is None else tlen) > 0)


def xm_values(tags: Column | None = None) -> Column:
    """Values of every 'XM:Z:' tag, in tag order."""
    tags = F.col("tags") if tags is None else tags
    return F.transform(F.filter(tags, lambda t: t.startswith(XM_PREFIX)),
                       lambda t: F.substring(t, len(XM_PREFIX) + 1, 1 << 30))


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one character in ``text`` (case-sensitive)."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def region_of(pos: Column, contig_length: int = CHR21_LENGTH) -> Column:
    """Third of the contig a 1-based start falls in, against real-valued bounds."""
    return (F.when(pos < F.lit(contig_length / 3.0), F.lit(1))
            .when(pos < F.lit(2.0 * contig_length / 3.0), F.lit(2))
            .otherwise(F.lit(3)))


def bin_of(pos: Column, bin_size: int = BIN_SIZE) -> Column:
    """1 Mb bin of a 1-based position: floor(pos / bin_size)."""
    return F.floor(pos / F.lit(bin_size)).cast("bigint")


def end_side(tlen: Column | None = None) -> Column:
    """START for TLEN > 0, END for TLEN < 0, null for 0."""
    tlen = F.col("tlen") if tlen is None else tlen
    return F.when(tlen > 0, F.lit("START")).when(tlen < 0, F.lit("END"))


def label_of(status: Column) -> Column:
    """Model label: 1 only for the exact positive status."""
    return F.when(status.eqNullSafe(F.lit(POSITIVE_STATUS)), 1).otherwise(0).cast("int")


def strict_cohort(status: Column) -> Column:
    """Cohort for comparisons: the status when it is exactly 'als' or 'ctrl'."""
    return F.when(status.isin(POSITIVE_STATUS, CONTROL_STATUS), status)


def pooled_cohort(status: Column) -> Column:
    """Cohort for pooled position profiles: 'als' exactly, everything else 'ctrl'."""
    return F.when(status.eqNullSafe(F.lit(POSITIVE_STATUS)), F.lit(POSITIVE_STATUS)).otherwise(F.lit(CONTROL_STATUS))


def feature_family(feature: Column) -> Column:
    """Reporting family of a matrix feature, by case-sensitive substring."""
    meth = feature.contains("cpg") | feature.contains("chg") | feature.contains("chh") | feature.contains("meth")
    motif = feature.contains("start_") | feature.contains("end_")
    return (F.when(meth, F.lit("Methylation"))
            .when(motif, F.lit("End Motifs"))
            .otherwise(F.lit("Insert Size")))


def md5_prefix_int(text: Column, digits: int = 4) -> Column:
    """Integer value of the first hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
