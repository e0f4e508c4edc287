"""The command line runs the whole study from a Parquet record table and a CSV sample sheet."""

from __future__ import annotations

import csv
import os
import tempfile

import pyarrow.parquet as pq

from fraglens.__main__ import main
from tests.conftest import data_dir


def test_run_command_publishes_every_table(spark):
    work = tempfile.mkdtemp(prefix="cli-")
    sheet = pq.read_table(os.path.join(data_dir("sf0.001"), "sample_sheet.parquet")).to_pylist()
    sheet.sort(key=lambda r: r["sheet_line"])
    with open(f"{work}/sheet.csv", "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(["Run", "disease_status", "age", "sex", "collection_site"])
        for r in sheet:
            writer.writerow([r["Run"], r["disease_status"] or "", r["age"] if r["age"] is not None else "",
                             r["sex"] or "", r["collection_site"]])
    code = main(["run", "--alignments", os.path.join(data_dir("sf0.001"), "aligned_reads.parquet"),
                 "--sheet", f"{work}/sheet.csv", "--sheet-format", "csv", "--out", f"{work}/out",
                 "--replicates", "2"])
    assert code == 0
    for table in ("insert_size_summary", "all_features_combined", "feature_selection_results", "best_features",
                  "classification_results", "feature_importances", "cohort_box_stats", "discriminative_motifs"):
        assert os.path.exists(f"{work}/out/{table}/_SUCCESS"), table
