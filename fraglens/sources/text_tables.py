"""Readers for delimited tables and line-oriented result files.

Published summaries are space- or comma-delimited text with a header;
earlier runs left motif and position results as small text files whose
meaning depends on line order. Result files are read whole (one row per
file) and split into numbered lines; each file is one sample's table of at
most a few thousand lines, so no file is large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.columns import plain_path


def read_feature_table(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | str | None = None) -> DataFrame:
    """A delimited table with a header; a declared schema avoids inference."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_result_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """(file_path, line_no, line) for every line of the text files under ``path``."""
    reader = spark.read.option("wholetext", True).option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.text(path).select(plain_path(F.col("_metadata.file_path")).alias("file_path"),
                                     F.split(F.col("value"), "\n", -1).alias("parts"))
    lines = files.select("file_path", F.size("parts").alias("n"), F.posexplode("parts").alias("i", "line"))
    # a final newline leaves one empty element after the last line
    last_empty = (F.col("i") == F.col("n") - 1) & (F.col("line") == "")
    return lines.filter(~last_empty).select("file_path", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def union_summaries(*tables: DataFrame) -> DataFrame:
    """UNION ALL of per-sample summary tables with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), tables)
