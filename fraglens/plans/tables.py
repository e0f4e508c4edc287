"""Where the study's tables live inside a data folder.

A data folder holds one Parquet table per name: ``aligned_reads``,
``sample_sheet``, ``bam_headers``, ``bam_files`` and ``result_lines``. Jobs take the
folder as an argument; nothing here names a particular folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.sources.reads import load_landed_reads, with_sample_id
from fraglens.sources.sheet import load_sheet_lines


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed record table with its declared schema."""
    return load_landed_reads(spark, table_path(data_dir, "aligned_reads"))


def reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read table with sample_id; the scan reads only the columns a job uses."""
    return with_sample_id(landed_reads(spark, data_dir))


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample-sheet line with its declared schema."""
    return load_sheet_lines(spark, table_path(data_dir, "sample_sheet"))


def bam_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment-file header lines."""
    return spark.read.schema("file_path string, line_no int, line string").parquet(
        table_path(data_dir, "bam_headers"))


def bam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary alignment files of a delivery, one row per file."""
    return spark.read.schema("file_path string, content binary").parquet(table_path(data_dir, "bam_files"))


def result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text result files from an earlier run."""
    return spark.read.schema("file_path string, line_no int, line string").parquet(
        table_path(data_dir, "result_lines"))
