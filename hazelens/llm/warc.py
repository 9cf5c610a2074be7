"""Web archives: writing, normalising and reading WARC files.

Some crawlers compress a whole archive as one gzip stream, so that no record can be
read without inflating all before it.  The normaliser inflates such a file once,
writes every record as a gzip member of its own, and puts the members' offsets and
lengths in an index beside it.

Defined results: a null page is an empty payload, a null address an empty one.  Of
equal payloads, the page with the largest id is stored and the others refer to it;
rows repeated under that id, and rows without an id, are stored in full.  An empty
table gives no archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, materialize, table, totals_per_key
from hazelens.session import fresh_folder
from hazelens.sources.storage import session_stores

LEVEL = 3
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, payload binary")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the response's headers, with the full length, and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def next_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's headers, its block, and its bytes as stored; None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    head = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:-1])
    size = int(head["Content-Length"])
    rest = stream.read(size + 4)
    if len(rest) != size + 4:
        raise EOFError("the archive ends within a record")
    return head, rest[:size], b"".join(lines) + rest


def parse(head: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda urn: int(x) if (x := urn.removeprefix("<urn:page:").rstrip(">")) else None
    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"page_id": number(head["WARC-Record-ID"]), "payload_bytes": length,
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": head["WARC-Type"], "refers_to": number(head.get("WARC-Refers-To", "")),
            "url": head.get("WARC-Target-URI", ""), "payload": payload}


def normalize(source: BinaryIO, target: BinaryIO) -> list[dict]:
    """Rewrite a gzip archive with one member per record; return the offset index."""
    index, offset = [], 0
    with gzip.open(source) as stream:
        while found := next_record(stream):
            head, _, raw = found
            member = gzip.compress(raw, LEVEL, mtime=0)
            target.write(member)
            index.append({"id": head["WARC-Record-ID"], "offset": offset, "length": len(member)})
            offset += len(member)
    return index


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html, refers_to) rows as archives of one gzip stream each: (path, records)."""
    stores = session_stores(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, written = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0

        def fill(out):
            nonlocal written
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0) as stream:
                for batch in batches:
                    for page_id, url, html, refers_to in zip(*batch.columns):
                        stream.write(record(page_id.as_py(), url.as_py(), html.as_py() or b"",
                                            refers_to.as_py(), date))
                        written += 1
        stores.publish(path, fill)
        yield pa.record_batch([[path], [written]], ["path", "records"])

    rows = pages.select("page_id", "url", F.col("html").cast("binary"), "refers_to")
    return materialize(rows.mapInArrow(write, "path string, records long"), "archives")


def normalize_archives(archives: DataFrame) -> DataFrame:
    """Normalise every archive, with its index in a file beside it: (path, index_path, records)."""
    stores = session_stores(archives.sparkSession)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                members = path.removesuffix(".warc.gz") + ".members.warc.gz"
                store, source = stores.locate(path)
                index: list[dict] = []

                def fill(out):
                    with store.open_input_stream(source, compression=None) as stream:
                        index.extend(normalize(stream, out))
                stores.publish(members, fill)
                stores.publish(f"{members}.index", lambda out: out.write(
                    "".join(json.dumps(x) + "\n" for x in index).encode()))
                yield pa.record_batch([[members], [f"{members}.index"], [len(index)]],
                                      ["path", "index_path", "records"])

    found = archives.where("records > 0").select("path")
    return materialize(found.repartition(max(1, found.count())).mapInArrow(
        rewrite, "path string, index_path string, records long"), "normalized-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives at the place its index gives."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    stores = session_stores(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path in zip(batch.column("path").to_pylist(), batch.column("index_path").to_pylist()):
                store, place = stores.locate(path)
                with store.open_input_stream(stores.locate(index_path)[1], compression=None) as f:
                    index = [json.loads(x) for x in f.read().splitlines()]
                with store.open_input_file(place) as archive:
                    rows, size = [], 0
                    for entry in index:
                        member = archive.read_at(entry["length"], entry["offset"])
                        head, block, _ = next_record(io.BytesIO(zlib.decompress(member, 31)))
                        rows.append(parse(head, block))
                        size += len(block)
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "index_path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def link_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest id with the same payload, null for that page itself."""
    html = F.coalesce("html", F.lit(""))
    digests = materialize(pages.where(F.col("page_id").isNotNull()).where(F.octet_length(html) >= least_bytes)
                          .select("page_id", F.sha1(html.cast("binary")).alias("digest")), "payload-digests")
    salted = add_salt(digests, "page_id")
    repeated = totals_per_key(salted, ["digest"], top=F.max("page_id"), rows=F.count(F.lit(1))).where("rows > 1")
    # Written first, so that its real size decides how it is joined with the pages.
    revisits = materialize(attach_totals(salted, repeated, ["digest"]).where("page_id < top")
                           .select(F.col("page_id").alias("_page_id"), F.col("digest").alias("_digest"),
                                   F.col("top").alias("refers_to")).distinct(), "revisits")
    # An id may be reused for another payload, which is stored in full.
    same = (F.col("page_id") == F.col("_page_id")) & (F.sha1(html.cast("binary")) == F.col("_digest"))
    return pages.join(revisits, same, "left").drop("_page_id", "_digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list their records as read back."""
    pages = link_revisits(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    written = write_archives(pages, fresh_folder(spark, "warc"))
    return read_archives(normalize_archives(written)).drop("payload", "url")
