"""Published text tables read back unchanged; summaries of sample subsets union to the whole."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fraglens.operators import insert_sizes, matrix
from fraglens.plans import tables
from fraglens.sources import sinks
from fraglens.sources.text_tables import read_feature_table, union_summaries
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def test_space_delimited_summary_round_trip(spark):
    stats = insert_sizes.insert_size_stats(tables.reads(spark, data_dir("sf0.001")))
    path = tempfile.mkdtemp(prefix="table-") + "/insert_size_summary"
    sinks.write_table(stats, path, sep=" ")
    back = read_feature_table(spark, path, " ", stats.schema)
    assert_same_rows(rows_of_spark(back), rows_of_spark(stats))


def test_wide_matrix_round_trip_and_union(spark):
    reads = tables.reads(spark, data_dir("sf0.001"))
    fm = matrix.build_feature_matrix(reads, tables.sheet_lines(spark, data_dir("sf0.001")))
    wide = fm.wide()
    path = tempfile.mkdtemp(prefix="wide-") + "/all_features_combined"
    sinks.write_table(wide, path)
    back = read_feature_table(spark, path, ",", wide.schema)
    assert back.columns == ["sample_id", *fm.features, "disease_status"]
    assert_same_rows(rows_of_spark(back), rows_of_spark(wide))
    assert_same_rows(rows_of_spark(matrix.matrix_from_wide(back).long), rows_of_spark(fm.long))
    first = back.filter(F.col("sample_id") < "CFD0000010")
    rest = back.filter(~(F.col("sample_id") < "CFD0000010"))
    assert_same_rows(rows_of_spark(union_summaries(first, rest)), rows_of_spark(back))


def test_published_motif_files_are_in_section_order(spark):
    import glob

    import pyarrow.parquet as pq

    from fraglens.plans import features
    out = tempfile.mkdtemp(prefix="motifs-")
    features.end_motif_counts(spark, data_dir("sf0.001"), out).count()
    folders = glob.glob(f"{out}/end_motifs/sample_id=*")
    assert folders
    for folder in folders:
        files = [f for f in glob.glob(f"{folder}/*.parquet")]
        assert len(files) == 1
        rows = pq.read_table(files[0]).to_pylist()
        keys = [(0 if r["side"] == "START" else 1, -r["n"]) for r in rows]
        assert keys == sorted(keys)
