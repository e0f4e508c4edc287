"""A small BAM writer for tests: encodes landed-table rows into the binary format."""

from __future__ import annotations

import struct
import zlib

from fraglens.sources.bam import CIGAR_OPS, SEQ_CODES


def _cigar(text: str) -> list[int]:
    if text == "*":
        return []
    ops, num = [], ""
    for ch in text:
        if ch.isdigit():
            num += ch
        else:
            ops.append(int(num) << 4 | CIGAR_OPS.index(ch))
            num = ""
    return ops


def _tag(text: str) -> bytes:
    tag, kind, value = text.split(":", 2)
    if kind == "i":
        return tag.encode() + b"i" + struct.pack("<i", int(value))
    if kind == "A":
        return tag.encode() + b"A" + value.encode()
    if kind == "f":
        return tag.encode() + b"f" + struct.pack("<f", float(value))
    return tag.encode() + kind.encode() + value.encode() + b"\x00"


def encode_record(row, refs: list[str]) -> bytes:
    qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual, tags = row
    ref_id = refs.index(rname) if rname != "*" else -1
    next_id = ref_id if rnext == "=" else (-1 if rnext == "*" else refs.index(rnext))
    bases = "" if seq == "*" else seq
    ops = _cigar(cigar)
    name = qname.encode() + b"\x00"
    codes = [SEQ_CODES.index(b) for b in bases] + ([0] if len(bases) % 2 else [])
    packed = bytes(codes[i] << 4 | codes[i + 1] for i in range(0, len(codes), 2))
    quals = bytes([0xFF] * len(bases)) if qual is None else bytes(ord(c) - 33 for c in qual)
    body = struct.pack("<iiBBHHHiiii", ref_id, pos - 1, len(name), mapq, 0, len(ops), flag, len(bases),
                       next_id, pnext - 1, tlen)
    body += name + struct.pack(f"<{len(ops)}I", *ops) + packed + quals + b"".join(_tag(t) for t in tags)
    return struct.pack("<i", len(body)) + body


def block(data: bytes) -> bytes:
    """One compressed block that states its size in the extra field 'BC'."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    head = bytes.fromhex("1f8b08040000000000ff0600424302 00") + struct.pack("<H", len(packed) + 25)
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data))


def blocks(data: bytes, size: int = 5000) -> bytes:
    """Compressed blocks that cut across records, and the closing empty one."""
    return b"".join(block(data[k:k + size]) for k in range(0, len(data), size)) + block(b"")


def write_bam(path: str, rows, refs: list[tuple[str, int]]) -> None:
    names = [n for n, _ in refs]
    header = b"@HD\tVN:1.6\tSO:coordinate\n"
    data = b"BAM\x01" + struct.pack("<i", len(header)) + header + struct.pack("<i", len(refs))
    for name, length in refs:
        data += struct.pack("<i", len(name) + 1) + name.encode() + b"\x00" + struct.pack("<i", length)
    data += b"".join(encode_record(r, names) for r in rows)
    with open(path, "wb") as fh:
        fh.write(blocks(data))
