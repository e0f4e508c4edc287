"""Typed ingest: schema mismatches fail the run; SAM text lines parse into the read table."""

from __future__ import annotations

import tempfile

import pytest

from fraglens.plans import features
from fraglens.sources.reads import parse_sam_lines, read_sam_text


def test_ingest_fails_on_records_that_do_not_fit_the_schema(spark):
    folder = tempfile.mkdtemp(prefix="badtypes-")
    # made-up records whose flag column holds text instead of integers
    bad = spark.createDataFrame([("/x/S1.bam", "q", "ninety-nine", 100)], "file_path string, qname string, flag string, pos bigint")
    bad.write.parquet(f"{folder}/aligned_reads.parquet")
    with pytest.raises(Exception):
        features.bam_ingest(spark, folder, tempfile.mkdtemp(prefix="out-")).collect()


def test_sam_lines_parse(spark):
    tab = "\t"
    # made-up SAM text for the test: two header lines, a record with tags, one without tags and qualities
    lines = [
        ("/d/S1.deduplicated.sorted_ds10mill_chr21.bam", "@HD\tVN:1.6\tSO:coordinate"),
        ("/d/S1.deduplicated.sorted_ds10mill_chr21.bam", "@SQ\tSN:chr21\tLN:46709983"),
        ("/d/S1.deduplicated.sorted_ds10mill_chr21.bam",
         tab.join(["r1", "99", "chr21", "100", "42", "4M", "=", "150", "54", "ACGT", "FFFF", "NM:i:0", "XM:Z:Z.h."])),
        ("/d/S1.sorted.bam", tab.join(["r2", "4", "*", "0", "0", "*", "*", "0", "0", "*", "*"])),
    ]
    df = spark.createDataFrame(lines, "file_path string, line string")
    got = sorted(tuple(r) for r in parse_sam_lines(df).collect())
    assert got == [
        ("S1", "r1", 99, "chr21", 100, 42, "4M", "=", 150, 54, "ACGT", "FFFF", ["NM:i:0", "XM:Z:Z.h."]),
        ("S1.sorted", "r2", 4, "*", 0, 0, "*", "*", 0, 0, "*", None, []),
    ]
    bad = spark.createDataFrame([("/d/S1.bam", tab.join(["r3", "x", "chr21", "1", "0", "*", "*", "0", "0", "*", "*"]))],
                                "file_path string, line string")
    with pytest.raises(Exception):
        parse_sam_lines(bad).collect()


def test_file_names_with_blanks_and_percent_signs_keep_their_sample(spark, tmp_path):
    # made-up SAM lines in files whose names Spark states in URL-encoded form
    names = ["A b", "50%", "x%20y", "c+d é"]
    for name in names:
        (tmp_path / f"{name}.bam").write_text("@HD\tVN:1.6\nq\t99\tchr21\t5\t42\t4M\t=\t9\t150\tACGT\t*\n")
    assert sorted(r.sample_id for r in read_sam_text(spark, str(tmp_path)).collect()) == sorted(names)
