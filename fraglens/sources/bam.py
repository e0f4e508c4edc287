"""Alignment files (BAM) as landed records.

A BAM file is a series of gzip members holding a header and little-endian records, which run across the
members' borders; the last member is empty. Positions are 0-based on disk and 1-based in the table.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from types import SimpleNamespace
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators.joins import join_per_sample
from fraglens.session import persist_table, ship_package
from fraglens.sources.reads import LANDED_READ_SCHEMA

# 4-bit base codes of the BAM format, in code order.
SEQ_CODES = "=ACMGRSVTWYHKDBN"
# CIGAR operation codes of the BAM format, in code order.
CIGAR_OPS = "MIDNSHP=X"
# Array element types of 'B' tags and their struct codes.
ARRAY_TYPES = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}
INTEGER_TYPES = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I"}
PIECE_BYTES = 1 << 17
RUN_BYTES = 1 << 20
PART_BYTES = 1 << 22
MOST_BLOCK_BYTES = 1 << 16
PAIRS = [a + b for a in SEQ_CODES for b in SEQ_CODES]
PRINTED_QUALITY = bytes(min(q + 33, 255) for q in range(256))


def _unpacked(raw) -> Iterator[bytes]:
    """The content of each compressed block; zlib tests its checksum and length."""
    data = raw.read(PIECE_BYTES)
    while data:
        block, parts = zlib.decompressobj(31), []
        while not block.eof:
            if not data:
                raise ValueError("cut off inside a block")
            parts.append(block.decompress(data))
            data = block.unused_data or raw.read(PIECE_BYTES)
        yield b"".join(parts)


class _Stream:
    """Reads of exact length across the blocks of a file."""

    def __init__(self, raw):
        self.blocks, self.held, self.at, self.last = _unpacked(raw), b"", 0, None
        self.passed = 0

    def read(self, n: int) -> bytes:
        while len(self.held) - self.at < n and (block := next(self.blocks, None)) is not None:
            self.held, self.at, self.last = self.held[self.at:] + block, 0, block
        if len(self.held) - self.at < n:
            raise ValueError("cut off inside the header or a record")
        self.at += n
        self.passed += n
        return self.held[self.at - n:self.at]

    def ended(self) -> bool:
        """Whether nothing is left; a whole file ends in an empty block."""
        while self.at == len(self.held) and (block := next(self.blocks, None)) is not None:
            self.held, self.at, self.last = block, 0, block
        if self.at == len(self.held) and self.last != b"":
            raise ValueError("the closing empty block is missing")
        return self.at == len(self.held)


def _read_header(stream: _Stream) -> list[str]:
    if stream.read(4) != b"BAM\x01":
        raise ValueError("not a BAM file")
    (l_text,) = struct.unpack("<i", stream.read(4))
    stream.read(l_text)
    (n_ref,) = struct.unpack("<i", stream.read(4))
    names = []
    for _ in range(n_ref):
        (l_name,) = struct.unpack("<i", stream.read(4))
        names.append(stream.read(l_name).rstrip(b"\x00").decode())
        stream.read(4)
    return names


def _tags(buf: bytes, at: int) -> list[str]:
    out = []
    while at < len(buf):
        tag, kind = buf[at:at + 2].decode(), chr(buf[at + 2])
        at += 3
        if kind == "A":
            out.append(f"{tag}:A:{chr(buf[at])}")
            at += 1
        elif kind in INTEGER_TYPES:
            code = INTEGER_TYPES[kind]
            (value,) = struct.unpack_from("<" + code, buf, at)
            out.append(f"{tag}:i:{value}")
            at += struct.calcsize(code)
        elif kind == "f":
            (value,) = struct.unpack_from("<f", buf, at)
            out.append(f"{tag}:f:{value:g}")
            at += 4
        elif kind in ("Z", "H"):
            end = buf.index(b"\x00", at)
            out.append(f"{tag}:{kind}:{buf[at:end].decode()}")
            at = end + 1
        elif kind == "B":
            sub = chr(buf[at])
            (count,) = struct.unpack_from("<i", buf, at + 1)
            code = ARRAY_TYPES[sub]
            values = struct.unpack_from(f"<{count}{code}", buf, at + 5)
            text = ",".join(f"{v:g}" if sub == "f" else str(v) for v in values)
            out.append(f"{tag}:B:{sub}" + ("," + text if text else ""))
            at += 5 + count * struct.calcsize(code)
        else:
            raise ValueError(f"unknown tag type {kind!r}")
    return out


def decode_record(buf: bytes, refs: list[str]):
    """One BAM record (without its length prefix) as landed-table fields."""
    (ref_id, pos, l_name, mapq, _bin, n_cigar, flag, l_seq, next_ref, next_pos, tlen) = \
        struct.unpack_from("<iiBBHHHiiii", buf, 0)
    at = 32
    qname = buf[at:at + l_name - 1].decode()
    at += l_name
    ops = struct.unpack_from(f"<{n_cigar}I", buf, at)
    cigar = "".join(f"{op >> 4}{CIGAR_OPS[op & 15]}" for op in ops) or "*"
    at += 4 * n_cigar
    packed = buf[at:at + (l_seq + 1) // 2]
    seq = "".join(map(PAIRS.__getitem__, packed))[:l_seq] or "*"
    at += (l_seq + 1) // 2
    qual_bytes = buf[at:at + l_seq]
    qual = None if l_seq == 0 or qual_bytes[0] == 0xFF else qual_bytes.translate(PRINTED_QUALITY).decode("latin-1")
    at += l_seq
    rname = refs[ref_id] if ref_id >= 0 else "*"
    rnext = "*" if next_ref < 0 else ("=" if next_ref == ref_id else refs[next_ref])
    return (qname, flag, rname, pos + 1, mapq, cigar, rnext, next_pos + 1, tlen, seq, qual, _tags(buf, at))


def record_runs(raw) -> Iterator[tuple[list[str], bytes]]:
    """Contig names and about ``RUN_BYTES`` of whole records at a time; ValueError where a file is damaged."""
    stream = _Stream(raw)
    contigs, run, held = _read_header(stream), [], 0
    while not stream.ended():
        size = stream.read(4)
        (length,) = struct.unpack("<i", size)
        if length < 32:
            raise ValueError("a record is too short")
        run += [size, stream.read(length)]
        held += length
        if held >= RUN_BYTES:
            yield contigs, b"".join(run)
            run, held = [], 0
    if run:
        yield contigs, b"".join(run)


def _block_size(data: bytes, at: int) -> int:
    """The size that a compressed block states in its header (extra field 'BC'); 0 if none starts here."""
    if data[at:at + 4] != b"\x1f\x8b\x08\x04" or at + 12 > len(data):
        return 0
    field, end = at + 12, at + 12 + int.from_bytes(data[at + 10:at + 12], "little")
    while field + 4 <= min(end, len(data)):
        length = int.from_bytes(data[field + 2:field + 4], "little")
        if data[field:field + 2] == b"BC" and length == 2:
            return int.from_bytes(data[field + 4:field + 6], "little") + 1
        field += 4 + length
    return 0


def unpack_part(data: bytes, size: int, first: bool, last: bool) -> tuple[int, int, bytes]:
    """Unpack the blocks that start in the first ``size`` bytes of a part of a file.

    Returns where the first of them starts, where the next part's first must start, and their content.
    ValueError if they are damaged or state no sizes.
    """
    at = 0
    if not first:
        at = data.find(b"\x1f\x8b\x08\x04")
        while at >= 0 and not ((step := _block_size(data, at)) and (_block_size(data, at + step) or at + step == len(data))):
            at = data.find(b"\x1f\x8b\x08\x04", at + 1)
    start, content = at, [b""]
    while 0 <= at < size:
        step = _block_size(data, at)
        if not step or at + step > len(data):
            raise ValueError("a block is cut off or states no size")
        block = zlib.decompressobj(31)
        content.append(block.decompress(data[at:at + step]))
        if not block.eof or block.unused_data:
            raise ValueError("a block does not end where its size says")
        at += step
    if start < 0 or last and (at != len(data) or content[-1]):
        raise ValueError("no block, or no closing one")
    return start, at, b"".join(content)


def _likely(data: bytes, at: int, contigs: int) -> int:
    """Where the record at ``at`` would end, or -1 if no record can start there."""
    if at + 36 > len(data):
        return -1
    size, contig, _, name, _, _, operations, _, bases, mate, _ = struct.unpack_from("<iiiBBHHHiii", data, at)
    fixed = 32 + name + 4 * operations + (bases + 1) // 2 + bases
    closed = at + 35 + name >= len(data) or data[at + 35 + name] == 0
    return at + 4 + size if name and bases >= 0 and closed and -1 <= contig < contigs and -1 <= mate < contigs and fixed <= size else -1


def first_record(data: bytes, contigs: int) -> int:
    """The first place from which likely records follow each other up to the end; the length of ``data`` if there is none."""
    for start in range(max(len(data) - 35, 0)):
        at = start
        while 0 <= at <= len(data) - 36:
            at = _likely(data, at, contigs)
        if at >= 0:
            return start
    return len(data)


def _opened(file):
    if hasattr(file, "content"):
        return io.BytesIO(file.content or b"")
    from pyarrow import fs
    filesystem, path = fs.FileSystem.from_uri(quote(file.file_path, safe="/:@"))
    return filesystem.open_input_file(path)


def _parts(part_bytes: int):
    """Parts of every file, with the contig names and, for the first one, the length of the header.

    Only files given by their content have it cut up here; of others the tasks that unpack them read their part.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                row = {"file_path": file.file_path, "landed_at": file.landed_at, "part": -1, "size": 0, "skip": 0, "contigs": None, "content": None}
                with _opened(file) as raw:
                    total = raw.seek(0, 2) if isinstance(raw, io.BytesIO) else raw.size()
                    raw.seek(0)
                    try:
                        stream = _Stream(raw)
                        row["contigs"], row["skip"] = _read_header(stream), stream.passed
                    except (ValueError, zlib.error):
                        total = 0
                    if not total:
                        yield pd.DataFrame([row])
                    for part in range(-(-total // part_bytes)):
                        row |= {"part": part, "size": total}
                        if hasattr(file, "content"):
                            raw.seek(part * part_bytes)
                            row["content"] = raw.read(part_bytes + MOST_BLOCK_BYTES)
                        yield pd.DataFrame([row])
    return cut


def _frames(file_path: str, landed_at, contigs: list[str], data: bytes, start: int = 0) -> Iterator[pd.DataFrame]:
    """Records that follow each other in ``data``, some at a time; ValueError at a malformed one."""
    names, rows, at, sent = [f.name for f in LANDED_READ_SCHEMA], [], start, start
    while at < len(data):
        (length,) = struct.unpack_from("<i", data, at)
        if length < 32 or at + 4 + length > len(data):
            raise ValueError("a record does not fit")
        try:
            rows.append((file_path, *decode_record(data[at + 4:at + 4 + length], contigs), landed_at))
        except (ValueError, LookupError, struct.error) as e:
            raise ValueError(f"malformed record: {e}") from e
        at += 4 + length
        if at - sent >= RUN_BYTES or at == len(data):
            yield pd.DataFrame(rows, columns=names)
            rows, sent = [], at


def _read_parts(part_bytes: int, columns: list[str]):
    """Records inside every part, and one row with what is left at its borders."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                border = {"file_path": row.file_path, "landed_at": row.landed_at, "contigs": row.contigs, "part": row.part, "again": True}
                if row.part >= 0:
                    base, data = row.part * part_bytes, row.content
                    last = base + part_bytes >= row.size
                    if data is None:
                        with _opened(SimpleNamespace(file_path=row.file_path)) as raw:
                            raw.seek(base)
                            data = raw.read(part_bytes + MOST_BLOCK_BYTES)
                    try:
                        begin, end, content = unpack_part(data, len(data) if last else part_bytes, not row.part, last)
                        start = row.skip if not row.part else first_record(content, len(row.contigs))
                        at = stop = min(start, len(content))
                        while at + 4 <= len(content) and (at := at + 4 + int.from_bytes(content[at:at + 4], "little")) <= len(content):
                            stop = at
                        for frame in _frames(row.file_path, row.landed_at, row.contigs, content[:stop], start):
                            yield frame[columns]
                        border |= {"again": start > len(content), "begin": base + begin, "end": base + end, "last": last,
                                   "head": content[:start] if row.part else b"", "found": start < len(content) or not row.part, "tail": content[stop:]}
                    except (ValueError, zlib.error):
                        pass
                yield pd.DataFrame([border])
    return read


def _join_borders(columns: list[str]):
    """Records that cross the borders of a file's parts; a row with ``again`` if the parts do not fit together."""
    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts, found = parts.sort_values("part"), []
        path, landed, contigs = parts.iloc[0][["file_path", "landed_at", "contigs"]]
        try:
            if parts["again"].any() or (parts["end"].to_numpy()[:-1] != parts["begin"].to_numpy()[1:]).any():
                raise ValueError
            held = []
            for part in parts.itertuples():
                held.append(part.head)
                if part.found:
                    found += _frames(path, landed, contigs, b"".join(held))
                    held = [part.tail]
            if any(held):
                raise ValueError
        except ValueError:
            found = [pd.DataFrame({"file_path": [path], "again": [True]})]
        found = pd.concat(found or [pd.DataFrame({"file_path": []}, dtype=object)])
        return found.assign(**{c: None for c in [*columns, "again"] if c not in found})[[*columns, "again"]]
    return join


def _read_in_order(columns: list[str]):
    """Records of whole files, and a row with the reason for a damaged one."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                try:
                    with _opened(file) as raw:
                        for contigs, run in record_runs(raw):
                            for frame in _frames(file.file_path, file.landed_at, contigs, run):
                                yield frame[columns]
                except (ValueError, zlib.error) as e:
                    yield pd.DataFrame([{"file_path": file.file_path, "damage": str(e)}])
    return read


def decode_files(files: DataFrame, columns: list[str] | None = None, part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """The records of alignment files as landed records, and the damaged files with the reason.

    ``files`` has ``file_path``, ``landed_at`` and, unless the files are to be opened by their paths,
    ``content``. A file that is cut off, fails a checksum, lacks its closing block or holds a malformed record
    gives no records. ``columns`` names the columns wanted, ``file_path`` always among them.

    A file is cut into parts of ``part_bytes``, which many tasks unpack and decode. Each task finds the first block and the
    first record that start in its part; what lies before and after its records is joined with the neighbours' in one
    small step per file, which also tests that the parts fit together. Files where they do not, as damaged ones and those
    whose blocks state no size, are read again in order, which gives the reason.
    """
    spark = files.sparkSession
    ship_package(spark)
    columns = ["file_path", *(c for c in columns or LANDED_READ_SCHEMA.names if c != "file_path")]
    wanted = ", ".join(f"{c} {LANDED_READ_SCHEMA[c].dataType.simpleString()}" for c in columns)
    border = "contigs array<string>, part int, again boolean, begin long, end long, last boolean, head binary, found boolean, tail binary"
    landing = "" if "landed_at" in columns else ", landed_at timestamp"
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))) * 4
    parts = files.mapInPandas(_parts(part_bytes), "file_path string, landed_at timestamp, part int, size long, skip int, contigs array<string>, content binary").repartition(tasks)
    read = persist_table(parts.mapInPandas(_filled(_read_parts(part_bytes, columns), f"{wanted}{landing}, {border}"), f"{wanted}{landing}, {border}"), "decoded_parts")
    joined = persist_table(read.where("part is not null").select("file_path", "landed_at", *(c.split()[0] for c in border.split(", ")))
                           .groupBy("file_path").applyInPandas(_join_borders(columns), f"{wanted}, again boolean"), "joined_borders")
    again = joined.where("again").select("file_path")
    whole = join_per_sample(files, again, "left_semi", "file_path")
    ordered = persist_table(whole.mapInPandas(_filled(_read_in_order(columns), f"{wanted}, damage string"), f"{wanted}, damage string"), "read_in_order")
    damaged = ordered.where("damage is not null").select("file_path", "damage")
    landed = join_per_sample(read.where("part is null").select(*columns), again, "left_anti", "file_path")
    in_order = join_per_sample(ordered.where("damage is null").select(*columns), damaged.select("file_path"), "left_anti", "file_path")
    return landed.unionByName(joined.where("again is null").select(*columns)).unionByName(in_order), damaged


def _filled(read, schema: str):
    """Frames with all columns of a schema, null where a frame lacks them."""
    names = [c.split()[0] for c in schema.split(", ")]
    return lambda batches: (frame.assign(**{c: None for c in names if c not in frame})[names] for frame in read(batches))


def bam_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The BAM files under ``folder``, to be opened by their paths; nothing is read yet."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.bam").option("recursiveFileLookup", True).load(folder)
            .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("landed_at")))


def read_bam(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Landed records of every whole BAM file under ``folder``, which may be on any file system, and the damaged files."""
    return decode_files(bam_folder(spark, folder))
