"""WARC archives: writing them, and normalising whole-file gzip streams.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a stream once, piece by piece, writes every record
again as a gzip member of its own and puts an index of offsets beside the new
archive, so that any record can be read alone. Files are written through
``pyarrow.fs`` into the shared work folder under new names; only files listed
in a task's committed output count, so lost and repeated tasks do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentiscope.session import scratch_path

from sentiscope.llm.tables import on_workers, stored

#: Payload bytes after which a new archive begins.
ARCHIVE_BYTES = 64 * 2 ** 20

#: Payloads shorter than this are written again instead of being revisited.
MIN_REVISIT_BYTES = 100

#: Bytes read from a compressed file at a time.
READ_BYTES = 2 ** 20

ARCHIVES = "archive string, records long"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(page_id, url: str | None, html: str | None, digest: str, refers_to) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of an equal one."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    revisit = refers_to is not None
    body = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    stream = zlib.decompressobj(31)
    while data := source.read(READ_BYTES):
        while data:
            yield stream.decompress(data, READ_BYTES)
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(31)
    yield stream.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the whole bytes of each record of a WARC stream."""
    buffer = bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in buffer):
        head_end = buffer.index(b"\r\n\r\n") + 4
        fields = dict(line.split(": ", 1) for line in buffer[:head_end].decode().split("\r\n")[1:] if line)
        end = head_end + int(fields["Content-Length"]) + 4
        if not fill(lambda: len(buffer) >= end):
            raise ValueError(f"archive ends inside record {fields.get('WARC-Record-ID')}")
        yield fields, bytes(buffer[:end])
        del buffer[:end]
    if buffer.strip():
        raise ValueError("archive ends inside a record's header")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows with page_id, url, html, digest and refers_to as archives of one gzip stream each.

    Returns the archives' paths and record counts, to be stored before use.
    """
    on_workers(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, records, size = None, 0, 0
        for batch in batches:
            refers = batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None)
            for page_id, url, html, digest, refers_to in zip(batch["page_id"], batch["url"], batch["html"],
                                                             batch["digest"], refers):
                if target is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, local = _opened(path)
                    raw = system.open_output_stream(local, compression=None)
                    target = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1)
                record = record_bytes(page_id, url, html, digest, refers_to)
                target.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    target.close()
                    raw.close()
                    yield pd.DataFrame({"archive": [path], "records": [records]})
                    target, records, size = None, 0, 0
        if target is not None:
            target.close()
            raw.close()
            yield pd.DataFrame({"archive": [path], "records": [records]})

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return pages.select(ids[0], "url", "html", "digest", ids[1]).mapInPandas(write, ARCHIVES)


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member for each record and its index beside it; returns the records.

    The index is a file of JSON lines: record id, type, offset and length.
    """
    (system, path), (out_system, out_path) = _opened(source), _opened(target)
    offset, records = 0, 0
    with (system.open_input_stream(path, compression=None) as data,
          out_system.open_output_stream(out_path, compression=None) as out,
          out_system.open_output_stream(out_path + ".index", compression=None) as index):
        for fields, record in split_records(inflated(data)):
            member = gzip.compress(record, 6, mtime=0)
            out.write(member)
            index.write(json.dumps({"id": fields.get("WARC-Record-ID"), "type": fields.get("WARC-Type"),
                                    "offset": offset, "length": len(member)}).encode() + b"\n")
            offset, records = offset + len(member), records + 1
    return records


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives listed in a table, each in one task; returns the new archives."""
    on_workers(archives.sparkSession)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                yield pd.DataFrame({"archive": [target], "records": [normalise_archive(archive, target)]})

    return archives.mapInPandas(rewrite, ARCHIVES)


def read_record(archive, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and HTTP body of the record at an offset of an open normalised archive."""
    archive.seek(offset)
    fields, record = next(split_records(iter([gzip.decompress(archive.read(length))])))
    return fields, record.split(b"\r\n\r\n", 2)[2][:-4]


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives by its index entry: page, payload, type and reference."""
    on_workers(archives.sparkSession)

    def number(urn: str | None) -> int | None:
        value = urn and urn.removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value and value != "None" else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                system, local = _opened(path)
                rows = []
                with system.open_input_stream(local + ".index", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with system.open_input_file(local) as archive:
                    for entry in entries:
                        fields, payload = read_record(archive, entry["offset"], entry["length"])
                        revisit = entry["type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {entry['id']} in {path} is damaged")
                        rows.append((number(entry["id"]), int(fields["X-Payload-Length"]), digest, entry["type"],
                                     number(fields.get("WARC-Refers-To"))))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive rows with page_id, url and html; returns the normalised archives and their records.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    one with the smallest page_id is written as a response and the others as
    revisits of it; repeated rows with that id are responses too. A null html
    is an empty payload, and so is its digest. A null page_id or url is kept;
    an empty table gives no archive. Other columns are left out.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    first = (pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES)
             .groupBy(F.sha2(payload, 256).alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    linked = (hashed.join(first, "digest", "left")
              .withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))))
    folder = scratch_path(spark, "warc")
    fs.FileSystem.from_uri(folder)[0].create_dir(_opened(folder)[1], recursive=True)
    written = stored(write_archives(linked, folder), "warc")
    tasks = max(1, written.count())
    archives = stored(normalise(written.repartition(tasks, "archive"), folder), "warc")
    return archives, read_archives(archives.repartition(tasks, "archive"))
