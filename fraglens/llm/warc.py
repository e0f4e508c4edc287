"""Web archives: writing pages as WARC records, and putting segmented records together again."""

from __future__ import annotations

import base64
import gzip
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators.joins import join_per_sample
from fraglens.session import persist_table, ship_package

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 12
RECORDS_PER_FILE = 20_000
LEAST_REVISIT_BYTES = 1000
HELD_BYTES = 1 << 23
END = "\r\n"
SEGMENT = "record_id string, type string, uri string, refers_to string, digest string, segmented boolean, number int, total long, block binary, error string"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for k in range(0, len(payload), size) if (part := payload[k:k + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(framed[at:at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    return END.join(lines).encode() + block


def _records(segment_bytes: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page, url, payload, refers, digest in batch.itertuples(index=False, name=None):
                payload, revisit = bytes(payload), not pd.isna(refers)
                name = f"urn:page:{page}"
                uri = "".join(c for c in url or "" if c not in "\r\n") or None
                http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                        f"Content-Length: {len(payload)}" if revisit else "Transfer-Encoding: chunked", "", ""]
                block = END.join(http).encode() + (b"" if revisit else chunked(payload))
                parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
                first = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>", "WARC-Target-URI": uri,
                         "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                         "WARC-Refers-To": f"<urn:page:{int(refers)}>" if revisit else None}
                out.append(_record(first | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0]))
                for k, part in enumerate(parts[1:], 2):
                    out.append(_record({
                        "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{k}>", "WARC-Segment-Origin-ID": f"<{name}>",
                        "WARC-Segment-Number": k, "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part))
            yield pd.DataFrame({"record": out})
    return write


def write_warc(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per page to gzipped archives under ``path``.

    Takes ``page_id`` (long), ``url`` and ``html`` (null: empty). Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, the one with the largest page_id is a response and the others are
    revisits that name it. Blocks longer than ``segment_bytes`` go on in continuation records. Of rows that
    repeat a page_id one is written; rows without page_id are not. An empty table gives no records.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    digests = persist_table(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("bytes")), "page_digests")
    if not digests.groupBy("page_id").count().where("count > 1").isEmpty():
        pages = pages.groupBy("page_id").agg(F.min(F.struct("url", "payload")).alias("row")).select("page_id", "row.*")
    holder = (digests.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = digests.join(holder, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    rows = join_per_sample(pages, revisits, "left", on="page_id").select("page_id", "url", "payload", "refers_to", F.sha1("payload").alias("digest"))
    # the writer ends every line with the two line breaks that end a record
    (rows.mapInPandas(_records(segment_bytes), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip"))


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of archives, which are read as streams; a row with the error where one breaks off."""
    for batch in batches:
        for path in batch["path"]:
            rows, held = [], 0
            try:
                filesystem, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
                with filesystem.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _parse(stream):
                        rows.append((*row, None))
                        held += len(row[-1])
                        if held > HELD_BYTES:
                            yield _frame(rows)
                            rows, held = [], 0
            except (EOFError, zlib.error, gzip.BadGzipFile, ValueError, KeyError) as e:
                rows.append((None,) * 9 + (f"{path.rsplit('/', 1)[-1]} is damaged: {e}",))
            yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENT.split(", ")], dtype=object)
    return frame.astype({"number": "Int32", "total": "Int64"})


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("a record is cut off")
        digest, total = headers.get("warc-payload-digest"), headers.get("warc-segment-total-length")
        yield (headers.get("warc-segment-origin-id", headers["warc-record-id"]).strip("<>"), headers["warc-type"], headers.get("warc-target-uri"),
               (headers.get("warc-refers-to") or "").strip("<>") or None, digest, "warc-segment-number" in headers,
               int(headers.get("warc-segment-number", 1)), int(total) if total else None, block)


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, payloads, errors = [], [], []
        for blocks, total in zip(batch["blocks"], batch["total"]):
            block, error, payload, size = b"".join(map(bytes, blocks)), None, None, None
            if not pd.isna(total) and total != len(block):
                error = "the segments do not add up to the total length"
            else:
                head, _, body = block.partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                try:
                    payload = unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
                    size = len(payload) or int(fields.get(b"content-length", 0))
                except ValueError as e:
                    error = f"bad framing: {e}"
            sizes.append(size)
            payloads.append(payload)
            errors.append(error)
        yield batch.drop(columns=["blocks", "total"]).assign(payload_bytes=pd.array(sizes, "Int64"), payload=payloads, error=errors)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``, segmented ones put together.

    Segments are grouped by the record they continue and joined in the order of their numbers; the sum
    of their lengths must equal the total that the last one states. The HTTP body is then freed of chunked
    framing. Returns ``record_id``, ``type``, ``uri``, ``refers_to``, ``digest`` (as stated), ``payload_bytes``
    (for a revisit, of the payload it stands for), ``payload`` and ``error``, which says why a record could
    not be restored (a missing segment, a wrong length, bad framing) and is null otherwise. An archive that is damaged or cut off
    gives the records before that place, and one row with nothing but the error. Archives are read once, as streams, whatever their size.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    records = persist_table(files.mapInPandas(_segments, SEGMENT), "warc_records")
    names = ["record_id", "type", "uri", "refers_to", "digest"]
    whole = records.where("not segmented").select(*names, F.array("block").alias("blocks"), "total")
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    first = [F.min_by(c, "number").alias(c) for c in names[1:]]
    last = F.coalesce(F.max("total"), F.lit(-1))
    joined = records.where("segmented").groupBy("record_id").agg(*first, parts["block"].alias("blocks"), last.alias("total"))
    out = ", ".join(f"{c} string" for c in names) + ", payload_bytes long, payload binary, error string"
    return whole.unionByName(joined).mapInPandas(_payloads, out).unionByName(records.where("error is not null").select("error"), allowMissingColumns=True)
