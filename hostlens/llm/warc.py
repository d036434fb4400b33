"""Writing web pages to WARC archives, and bringing archives into a form that can be read in parts.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its beginning. The normaliser inflates such a stream once and writes
every record as a gzip member of its own, with a sidecar file that says where
each member begins. Records whose payload another record already holds become
revisit records, which name that record in place of the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import staged
from hostlens.sources.store import new_run_id, store_root

#: An archive is closed when it holds so much text.
ARCHIVE_BYTES = 64 << 20
#: Smaller payloads are written again instead of being referred to.
LEAST_REVISIT_BYTES = 1000
_CHUNK = 1 << 20
_GZIP = 31
_LEVEL = 3
_ID = "<urn:page:{}>"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _page_record(page_id: int | None, url: str | None, payload: bytes, digest: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _ID.format("" if page_id is None else page_id),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(fields, _HTTP.format(len(payload)).encode() + payload)


def _revisit_record(fields: dict[str, str], payload_bytes: int, refers_to: int) -> bytes:
    """The record of those `fields` without its payload; its length is kept in a field of its own."""
    kept = {k: v for k, v in fields.items() if k != "Content-Length"}
    more = {"WARC-Type": "revisit", "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _ID.format(refers_to)}
    return _record({**kept, **more, "Payload-Length": str(payload_bytes)}, b"")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzip stream of one or more members."""
    inflate, held = zlib.decompressobj(_GZIP), bytearray()

    def more() -> bool:
        nonlocal inflate
        data = (inflate.unused_data if inflate.eof else b"") or stream.read(_CHUNK)
        if inflate.eof:
            inflate = zlib.decompressobj(_GZIP)
        held.extend(inflate.decompress(data))
        return bool(data)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held:
                    raise ValueError("the archive ends inside a record")
                return
        lines = held[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        size = end + 4 + int(fields["Content-Length"])
        while len(held) < size + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield fields, bytes(held[end + 4 : size])
        del held[: size + 4]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _write_archives(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        store, inside = _open(folder)
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, place, held, packer = f"{uuid.uuid4().hex}.warc.gz", 0, 0, zlib.compressobj(_LEVEL, wbits=_GZIP)
                    out = store.open_output_stream(f"{inside}/{name}", compression=None)
                payload = (html or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                record = _page_record(page_id, url, payload, digest)
                out.write(packer.compress(record))
                rows.append((f"{folder}/{name}", place, page_id, len(payload), digest))
                place, held = place + 1, held + len(record)
                if held >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
            if rows:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["archive", "place", "page_id", "payload_bytes", "digest"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) to archives in `folder`, each one gzip stream.

    Returns one row for each record: archive, place (from 0), page_id,
    payload_bytes and digest. A null html counts as empty. Every attempt of a
    task writes files of its own, and only those named in the result count.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(_open(folder)[1], recursive=True)
    schema = "archive string, place long, page_id long, payload_bytes long, digest string"
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return staged(pages.mapInArrow(_write_archives(folder), schema), "written_records")


def revisits(records: DataFrame, least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Records whose payload a record with a larger page_id has: archive, place and refers_to."""
    large = records.where((F.col("payload_bytes") >= least) & F.col("page_id").isNotNull())
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(last, "digest").where("page_id < refers_to").select("archive", "place", "refers_to")


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            refers_to = dict(zip(row["places"], row["targets"], strict=True))
            path = f"{row['archive'].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz"
            store, source = _open(row["archive"])
            target, offset, index = _open(path)[1], 0, []
            with store.open_input_stream(source, compression=None) as read, store.open_output_stream(target, compression=None) as out:
                for place, (fields, block) in enumerate(read_records(read)):
                    if place in refers_to:
                        size = len(block) - block.index(b"\r\n\r\n") - 4
                        record = _revisit_record(fields, size, refers_to[place])
                    else:
                        record = _record({k: v for k, v in fields.items() if k != "Content-Length"}, block)
                    packer = zlib.compressobj(_LEVEL, wbits=_GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append(f"{offset} {len(member)} {fields['WARC-Record-ID']}\n")
                    offset += len(member)
            with store.open_output_stream(f"{target}.index") as out:
                out.write("".join(index).encode())
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(index)]})


def normalised(archives: DataFrame, repeats: DataFrame) -> DataFrame:
    """Rewrite archives of one gzip stream so that every record is a member of its own.

    `archives` has a column archive, `repeats` the rows of `revisits`. Beside
    each new archive stands its sidecar, `<archive>.index`, with a line for
    each record: offset and length in bytes, and the record's id. Returns
    archive (the new one) and records. The streams are inflated once and
    never held whole.
    """
    lists = repeats.groupBy("archive").agg(F.collect_list("place").alias("places"), F.collect_list("refers_to").alias("targets"))
    none = F.array().cast("array<bigint>")
    jobs = archives.select("archive").distinct().join(lists, "archive", "left")
    jobs = jobs.select("archive", F.coalesce("places", none).alias("places"), F.coalesce("targets", none).alias("targets"))
    return staged(_one_each(jobs).mapInArrow(_normalise, "archive string, records long"), "normalised_archives")


def _one_each(archives: DataFrame) -> DataFrame:
    """The rows dealt out so that each task gets one archive."""
    rows = staged(archives, "archive_jobs")
    return rows.repartition(max(1, rows.count()))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for batch in batches:
        for path in batch.column("archive").to_pylist():
            store, inside = _open(path)
            with store.open_input_stream(f"{inside}.index") as read:
                index = [line.split(" ", 2) for line in read.read().decode().splitlines()]
            rows, held = [], 0
            with store.open_input_file(inside) as archive:
                for offset, size, _ in index:
                    archive.seek(int(offset))
                    record = zlib.decompress(archive.read(int(size)), _GZIP)
                    end = record.index(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in record[:end].decode().split("\r\n")[1:] if ": " in x)
                    block = record[end + 4 : -4]
                    rows.append(_row(fields, block))
                    held += len(block)
                    if held > 16 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _row(fields: dict[str, str], block: bytes) -> dict:
    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    row = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return row | {"refers_to": number("WARC-Refers-To"), "payload_bytes": int(fields["Payload-Length"]), "payload_digest": digest}
    payload = block[block.index(b"\r\n\r\n") + 4 :]
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, found by their sidecars.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload; a revisit has no payload of its own.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return _one_each(archives.select("archive")).mapInArrow(_read, schema)


def archived(pages: DataFrame) -> DataFrame:
    """Write (page_id, url, html) to normalised archives in the shared folder; returns archive and records.

    Of equal payloads of 1000 bytes or more the record with the largest page_id
    keeps the payload, and the others refer to it. Repeated rows with that id
    keep it all; so do rows with a null id. An empty table gives no archives.
    """
    written = write_archives(pages, f"{store_root(pages.sparkSession, 'archives')}/{new_run_id()}")
    return normalised(written, revisits(written))
