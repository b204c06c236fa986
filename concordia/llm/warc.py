"""Web archives: write pages as compressed WARC records, and read archives back in byte ranges.

Each record is a gzip member of its own, so a reader can start anywhere: a task scans its byte range for gzip magic,
tries each place by decoding a header there, and owns the records that start inside the range, to their ends.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.common import file_system, new_file, slices
from concordia.session import cut_lineage, fresh_location

MAGIC = b"\x1f\x8b\x08"
RECORD = "record_id string, record_type string, url string, refers_to string, digest string, payload_bytes long, payload binary"


def record_bytes(record_id: str, url: str, payload: bytes, digest: bytes, refers_to: str | None) -> bytes:
    """One gzip member. A revisit keeps the reply's header, its length included, and leaves the payload out."""
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = reply if refers_to else reply + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """The row of a decompressed record. The digest is checked against the payload where there is one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields["content-length"])]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        reply, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", reply)
        size = int(told[1]) if told else len(payload)
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    known = base64.b32decode(digest.removeprefix("sha1:")).hex() if digest.startswith("sha1:") else None
    if kind == "response" and known not in (None, hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": plain("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "refers_to": plain("warc-refers-to"),
        "digest": known, "payload_bytes": size, "payload": None if kind == "revisit" else payload,
    }


def records_in_range(source, start: int, stop: int, block: int = 1 << 20) -> Iterator[bytes]:
    """Decompressed records whose gzip member starts from `start` to before `stop`; the last may end behind `stop`."""
    at, buffer, base = start, b"", start  # buffer holds the bytes from base on

    def more() -> bytes:
        source.seek(base + len(buffer))
        return source.read(block)

    while at < stop:
        found = buffer.find(MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(buffer) - 2)
            buffer, base = buffer[at - base :], at
            if base + len(buffer) >= stop + 2 or not (read := more()):
                return
            buffer += read
            continue
        at = base + found
        if at >= stop:
            return
        buffer, base = buffer[found:], at
        inflate, out, used = zlib.decompressobj(31), [], 0
        try:
            while not inflate.eof:
                if used == len(buffer):
                    if not (read := more()):
                        raise zlib.error("cut off")
                    buffer += read
                out.append(inflate.decompress(buffer[used:]))
                out = out if out[0] else out[1:] or out
                used = len(buffer)
                if out[0] and not out[0].startswith(b"WARC/"[: len(out[0])]):
                    raise zlib.error("no record")
            used -= len(inflate.unused_data)
        except zlib.error:  # the magic stood inside other data
            at += 1
            continue
        yield b"".join(out)
        at, buffer, base = base + used, buffer[used:], base + used


def write_archives(pages: DataFrame, key: str, url: str, body: str, least: int = 1000) -> str:
    """Write a record for every page and return the folder of the archives.

    Of pages whose bodies are equal and have `least` bytes or more, the one with the largest key is stored whole; the
    others become revisits of it. Null bodies are empty, null urls too. Pages with a null key never stand for others,
    unless all of a group have none: then each is stored whole, as are repeated rows of the largest key.
    """
    spark = pages.sparkSession
    folder = fresh_location(spark, "archives")
    system, root = file_system(folder)
    system.create_dir(root)  # an empty table leaves an empty folder
    raw = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), raw.alias("body"), F.sha1(raw).alias("digest"))
    long = rows.filter(F.octet_length("body") >= least)
    # Saved, so that its true size decides the join, and a digest with many pages can be split.
    repeated = cut_lineage(long.groupBy("digest").agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null").drop("n"))
    told = rows.join(repeated, "digest", "left").select(
        "id", "url", "body", "digest", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to")
    )

    def write(batches):
        path, sink, n = None, None, 0
        system, root = file_system(folder)
        for batch in slices(batches, "body"):
            if sink is None:
                system.create_dir(root)
                path = new_file(root, ".warc.gz.part")
                sink = system.open_output_stream(path, compression=None)
            for page, address, payload, digest, other in zip(*(c.to_pylist() for c in batch.columns)):
                sink.write(record_bytes(f"urn:page:{page}", address, payload, bytes.fromhex(digest), other and f"urn:page:{other}"))
                n += 1
        if sink:
            sink.close()
            yield pa.record_batch([pa.array([path]), pa.array([n])], names=["path", "n"])

    for row in told.mapInArrow(write, "path string, n long").select("path").collect():  # a row per file
        system, path = file_system(folder)[0], row["path"]
        system.move(path, path.removesuffix(".part"))  # only whole files of tasks that count get the final name
    return folder


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the `.warc.gz` files in a folder: id, type, url, referred record, digest, length and payload.

    Files are cut into ranges of `range_bytes`, a task for each or for several; a large file takes many tasks.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    ranges = ranges.repartition(min(max(ranges.count(), 1), 10_000))  # a fixed number, as these small rows mean much work

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    held, size = [], 0
                    for data in records_in_range(source, start, start + range_bytes):
                        held.append(parse_record(data))
                        size += len(data)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    text = ["record_id", "record_type", "url", "refers_to", "digest"]
    schema = pa.schema([*((c, pa.string()) for c in text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return ranges.mapInArrow(read, RECORD)
