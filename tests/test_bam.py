"""Reading BAM files: a hand-built record, and a round trip of the study records."""

from __future__ import annotations

import gzip
import os
import random
import struct
import tempfile

from pyspark.sql import functions as F

from fraglens.plans import tables
from fraglens.plans.features import bam_decode, bam_selection
from fraglens.sources.bam import bam_folder, decode_files, decode_record, read_bam
from fraglens.sources.reads import bam_ingest
from tests.bam_writer import block, blocks, encode_record, write_bam
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

FIELDS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual", "tags"]


def test_hand_built_record():
    # one made-up record, laid out byte by byte: ref 0, pos 99 (0-based), name "r1", MAPQ 42,
    # CIGAR 3M, flag 99, 3 bases ACG with no qualities, mate on ref 0 at 199, TLEN 150, tags NM:i:1 XM:Z:Z.h
    body = struct.pack("<iiBBHHHiiii", 0, 99, 3, 42, 0, 1, 99, 3, 0, 199, 150)
    body += b"r1\x00" + struct.pack("<I", 3 << 4 | 0) + bytes([0x12, 0x40]) + bytes([0xFF] * 3)
    body += b"NMc" + struct.pack("<b", 1) + b"XMZZ.h\x00"
    got = decode_record(body, ["chr21"])
    assert got == ("r1", 99, "chr21", 100, 42, "3M", "=", 200, 150, "ACG", None, ["NM:i:1", "XM:Z:Z.h"])


def test_round_trip_of_study_records(spark):
    landed = tables.landed_reads(spark, data_dir("sf0.001"))
    # BAM stores bases as 4-bit codes (no lower case) and one quality per base,
    # so records outside that are left out of the comparison
    representable = (F.col("seq").rlike("^([ACGTN=]+|\\*)$")
                     & (F.col("qual").isNull() | (F.length("qual") == F.length("seq")))
                     & ((F.col("rnext") != F.col("rname")) | (F.col("rnext") == "=")))
    rows = landed.filter(representable).collect()
    root = tempfile.mkdtemp(prefix="bam-")
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append(tuple(r[c] for c in FIELDS))
    for path, recs in by_file.items():
        local = root + path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        refs = sorted({r[2] for r in recs if r[2] != "*"} | {r[6] for r in recs if r[6] not in ("=", "*")})
        write_bam(local, recs, [(name, 46709983) for name in refs])
    decoded, damaged = read_bam(spark, root)
    assert damaged.isEmpty()
    typed = bam_ingest(decoded).drop("landed_at")
    expected = bam_ingest(landed.filter(representable)).drop("landed_at")
    assert decoded.select("file_path").distinct().count() == len(by_file)
    assert_same_rows(rows_of_spark(typed), rows_of_spark(expected))


def test_damaged_files_give_no_records(spark):
    # made-up files: one record longer than a run, cut and damaged in several ways
    row = ("r1", 99, "chr21", 100, 42, "4M", "=", 200, 150, "ACGT", None, ["XM:Z:" + "z" * 9000, "ZI:i:7"])
    path = f"{tempfile.mkdtemp(prefix='bam-')}/a.bam"
    write_bam(path, [row] * 300, [("chr21", 46709983)])
    whole = open(path, "rb").read()
    flipped = bytearray(whole)
    flipped[len(whole) // 2] ^= 255
    closing = len(block(b""))
    write_bam(path, [], [("chr21", 46709983)])
    bad = row[:11] + (["XM:Z:z"],)
    malformed = gzip.decompress(whole) + encode_record(bad, ["chr21"]).replace(b"XMZ", b"XM?")
    files = {"whole": whole, "blocks without sizes": gzip.compress(gzip.decompress(whole)) + gzip.compress(b""), "bad record": blocks(malformed), "no records": open(path, "rb").read(), "cut": whole[:-closing - 9], "not closed": whole[:-closing],
             "flipped": bytes(flipped), "empty": b"", "missing": None, "other": b"text"}
    table = spark.createDataFrame(list(files.items()), "file_path string, content binary").withColumn("landed_at", F.current_timestamp())
    landed, damaged = decode_files(table)
    assert {r["file_path"] for r in damaged.collect()} == set(files) - {"whole", "blocks without sizes", "no records"}
    assert sorted(tuple(r) for r in landed.groupBy("file_path", *FIELDS).count().collect()) == [(name, *row, 300) for name in ("blocks without sizes", "whole")]


def test_one_large_file_is_decoded_by_many_tasks(spark):
    # made-up records of very different lengths, one of them longer than several parts
    rows = [(f"r{k}", 99, "chr21", k, 42, "4M", "=", 200, 150, "ACGT", None, ["XM:Z:" + random.randbytes(k % 97 * 40).hex()]) for k in range(600)]
    rows[300] = rows[300][:11] + (["XM:Z:" + random.randbytes(150_000).hex()],)
    folder = tempfile.mkdtemp(prefix="bam-")
    write_bam(f"{folder}/a b%20c+d.bam", rows, [("chr21", 46709983)])
    landed, damaged = decode_files(bam_folder(spark, folder), part_bytes=1 << 16)
    assert damaged.isEmpty() and landed.select("file_path").distinct().count() == 1
    assert sorted(tuple(r) for r in landed.select(*FIELDS).collect()) == sorted(rows)
    parts = spark.read.parquet(*(f for f in landed.inputFiles() if "decoded_parts" in f)).where("part is null")
    assert parts.select("_metadata.file_path").distinct().count() > 4


def test_selection_reads_chosen_samples_and_fields(spark):
    folder = data_dir("sf0.01")
    everything = bam_decode(spark, folder)
    assert_same_rows(rows_of_spark(bam_selection(spark, folder, flags=0, fields=tuple(everything.columns))), rows_of_spark(everything))
    one = everything.groupBy("sample_id").count().orderBy("sample_id").first()["sample_id"]
    chosen = bam_selection(spark, folder, [one, "unknown"], 66, ("pos", "sample_id"))
    assert_same_rows(rows_of_spark(chosen), rows_of_spark(everything.where(F.expr(f"sample_id = '{one}' and (flag & 66) = 66")).select("pos", "sample_id")))


def test_decode_job_sets_cut_files_aside(spark):
    files = tables.bam_files(spark, data_dir("sf0.01"))
    expected = 0
    for file in files.collect():
        try:
            data = gzip.decompress(file["content"])
        except EOFError:
            continue
        at = 12 + struct.unpack_from("<i", data, 4)[0]
        for _ in range(struct.unpack_from("<i", data, at - 4)[0]):
            at += 8 + struct.unpack_from("<i", data, at)[0]
        while at < len(data):
            at += 4 + struct.unpack_from("<i", data, at)[0]
            expected += 1
    decoded = bam_decode(spark, data_dir("sf0.01"))
    assert decoded.count() == expected > 0
    assert decoded.where("rname not in ('chr21', 'chr7', '*') or pos < 0 or length(seq) != length(qual)").isEmpty()


def test_full_run_from_bam_files(spark):
    from fraglens.plans.pipeline import full_run
    landed = tables.landed_reads(spark, data_dir("sf0.001"))
    rows = landed.filter(F.col("seq").rlike("^([ACGTN=]+|\\*)$")
                         & (F.col("qual").isNull() | (F.length("qual") == F.length("seq")))).collect()
    root = tempfile.mkdtemp(prefix="bamrun-")
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_path"]), []).append(tuple(r[c] for c in FIELDS))
    os.makedirs(f"{root}/bam")
    for name, recs in by_file.items():
        refs = sorted({r[2] for r in recs if r[2] != "*"} | {r[6] for r in recs if r[6] not in ("=", "*")})
        write_bam(f"{root}/bam/{name}", recs, [(n, 46709983) for n in refs])
    manifest = {r["table_name"]: r["n_rows"] for r in full_run(
        spark, f"{root}/bam", tables.table_path(data_dir("sf0.001"), "sample_sheet"), f"{root}/out",
        replicates=1, alignment_format="bam").collect()}
    samples = {os.path.basename(p).replace(".bam", "").replace(".deduplicated.sorted_ds10mill_chr21", "")
               for p in by_file}
    assert manifest["methylation_summary"] == len(samples)
    assert manifest["feature_selection_results"] == 11 and manifest["classification_results"] == 2
