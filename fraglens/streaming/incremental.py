"""Streaming versions of the per-sample summaries.

Records are read with ``readStream`` from a landing folder of Parquet files
(the landed record schema). Each job keeps running aggregates in Spark's
checkpointed state store (no watermark: a late record still updates its
sample, and the key space is bounded by samples x motifs / lengths / days),
and each micro-batch upserts the changed rows into a change-log table.
The checkpoint records which files and batches are done, so a restarted
job continues without counting a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.columns import CALL_LETTERS, is_fragment, is_proper, xm_values
from fraglens.operators.extract import end_motifs, insert_sizes
from fraglens.operators.insert_sizes import summarize_histogram
from fraglens.operators.methylation import record_calls, summarize_calls
from fraglens.sources.reads import LANDED_READ_SCHEMA, with_sample_id
from fraglens.streaming import changelog

MOTIF_SCHEMA = T.StructType([T.StructField("sample_id", T.StringType()), T.StructField("side", T.StringType()),
                             T.StructField("motif", T.StringType()), T.StructField("n", T.LongType())])
HIST_SCHEMA = T.StructType([T.StructField("sample_id", T.StringType()), T.StructField("insert_size", T.IntegerType()),
                            T.StructField("n", T.LongType())])
STATS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("mean", T.DoubleType()),
    T.StructField("median", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.IntegerType()), T.StructField("max", T.IntegerType()),
    T.StructField("q25", T.IntegerType()), T.StructField("q75", T.IntegerType()),
    T.StructField("n_fragments", T.LongType())])
METH_SCHEMA = T.StructType([T.StructField("sample_id", T.StringType())]
                           + [T.StructField(c, T.DoubleType()) for c in
                              ("cpg_meth_rate", "chg_meth_rate", "chh_meth_rate", "overall_meth_rate")]
                           + [T.StructField(c, T.LongType()) for c in ("total_cpg", "total_chg", "total_chh", "n_reads")])
QC_SCHEMA = T.StructType([T.StructField("sample_id", T.StringType()), T.StructField("day", T.DateType())]
                         + [T.StructField(c, T.LongType()) for c in ("n_records", "n_proper", "n_with_calls", "n_fragments")])


def landed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream, with sample_id."""
    reader = spark.readStream.schema(LANDED_READ_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_sample_id(reader.parquet(source_dir))


COMPACT_EVERY = 20


def _upsert(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], df: DataFrame, epoch: int) -> None:
    """Write one batch's changed rows; fold the log into a snapshot every COMPACT_EVERY batches."""
    changelog.write_epoch(df, table, epoch)
    if epoch > 0 and epoch % COMPACT_EVERY == 0:
        changelog.compact(spark, table, schema, keys, epoch)


def _run(updates: DataFrame, sink, checkpoint_dir: str, name: str) -> None:
    query = (updates.writeStream.queryName(name).outputMode("update")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_motif_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sample end-motif counts, upserted as records land; returns the current table."""
    table = f"{out_dir}/end_motif_counts"
    counts = (end_motifs(landed_stream(spark, source_dir, max_files_per_trigger))
              .groupBy("sample_id", "side", "motif").agg(F.count(F.lit(1)).alias("n")))
    keys = ["sample_id", "side", "motif"]
    _run(counts, lambda df, epoch: _upsert(spark, table, MOTIF_SCHEMA, keys, df, epoch), checkpoint_dir, "motif_counts")
    return changelog.current(spark, table, MOTIF_SCHEMA, ["sample_id", "side", "motif"])


def streaming_methylation(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sample methylation rates and totals, upserted as records land."""
    table = f"{out_dir}/methylation_summary"
    names = list(CALL_LETTERS) + ["n_tags"]
    sums = (record_calls(landed_stream(spark, source_dir, max_files_per_trigger))
            .groupBy("sample_id").agg(*[F.sum(c).alias(c) for c in names]))
    _run(sums, lambda df, epoch: _upsert(spark, table, METH_SCHEMA, ["sample_id"], summarize_calls(df), epoch),
         checkpoint_dir, "methylation")
    return changelog.current(spark, table, METH_SCHEMA, ["sample_id"])


def streaming_insert_stats(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sample length summary kept current, late top-up records included.

    The state is the per-sample length histogram; each micro-batch upserts
    the changed histogram cells, then recomputes the summary of the samples
    it touched from their full histograms.
    """
    hist_table, stats_table = f"{out_dir}/length_histogram", f"{out_dir}/insert_size_summary"
    cells = (insert_sizes(landed_stream(spark, source_dir, max_files_per_trigger))
             .groupBy("sample_id", "insert_size").agg(F.count(F.lit(1)).alias("n")))

    def sink(df: DataFrame, epoch: int) -> None:
        _upsert(spark, hist_table, HIST_SCHEMA, ["sample_id", "insert_size"], df, epoch)
        touched = df.select("sample_id").distinct()
        hist = changelog.current(df.sparkSession, hist_table, HIST_SCHEMA, ["sample_id", "insert_size"],
                                 upto_epoch=epoch).join(touched, "sample_id", "left_semi")
        _upsert(spark, stats_table, STATS_SCHEMA, ["sample_id"], summarize_histogram(hist), epoch)

    _run(cells, sink, checkpoint_dir, "insert_stats")
    return changelog.current(spark, stats_table, STATS_SCHEMA, ["sample_id"])


def streaming_landing_qc(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Records, usable pairs and records with calls per sample and UTC landing day."""
    table = f"{out_dir}/landing_qc"
    stream = landed_stream(spark, source_dir, max_files_per_trigger)
    daily = stream.groupBy("sample_id", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_proper()).alias("n_proper"),
        F.count_if(F.size(xm_values()) > 0).alias("n_with_calls"),
        F.count_if(is_fragment()).alias("n_fragments"))
    _run(daily, lambda df, epoch: _upsert(spark, table, QC_SCHEMA, ["sample_id", "day"], df, epoch),
         checkpoint_dir, "landing_qc")
    return changelog.current(spark, table, QC_SCHEMA, ["sample_id", "day"])
