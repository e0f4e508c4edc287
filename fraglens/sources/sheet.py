"""The sample sheet: one row per sheet line, the latest line per Run wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_SCHEMA = T.StructType([
    T.StructField("Run", T.StringType()),
    T.StructField("disease_status", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("collection_site", T.StringType()),
    T.StructField("sheet_line", T.LongType()),
])

SHEET_COLUMNS = [f.name for f in SHEET_SCHEMA.fields]


def load_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Sample-sheet lines from Parquet with the declared schema."""
    return spark.read.schema(SHEET_SCHEMA).parquet(path)


def load_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV sample sheet, columns found by their names; line numbers follow file order.

    Only ``Run`` and ``disease_status`` are needed; other known columns are null where the sheet lacks them.
    """
    raw = spark.read.csv(path, header=True)
    columns = [(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
               for f in SHEET_SCHEMA.fields[:-1]]
    if missing := {"Run", "disease_status"} - set(raw.columns):
        raise ValueError(f"the sample sheet lacks {', '.join(sorted(missing))}")
    return raw.select(*columns).withColumn("sheet_line", F.monotonically_increasing_id())


def latest_sheet(sheet_lines: DataFrame) -> DataFrame:
    """One row per Run: the row with the highest sheet_line, values as typed."""
    latest = F.max_by(F.struct(*[c for c in SHEET_COLUMNS if c != "Run"]), F.col("sheet_line"))
    return (sheet_lines.groupBy("Run").agg(latest.alias("r"))
            .select("Run", *[F.col(f"r.{c}").alias(c) for c in SHEET_COLUMNS if c != "Run"]))


def sheet_conflicts(sheet_lines: DataFrame) -> DataFrame:
    """Runs entered more than once and whether the correction changed the status."""
    status = F.col("disease_status")
    out = (sheet_lines.groupBy("Run").agg(
        F.count(F.lit(1)).alias("n_lines"),
        # null counts as one distinct value
        (F.count_distinct(status) + F.max(status.isNull().cast("int"))).cast("bigint").alias("n_statuses"),
        F.min_by(status, F.col("sheet_line")).alias("first_status"),
        F.max_by(status, F.col("sheet_line")).alias("final_status"),
    ).filter(F.col("n_lines") > 1))
    return out.withColumn("changed", ~F.col("first_status").eqNullSafe(F.col("final_status")))
