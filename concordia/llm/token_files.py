"""Token ids in binary files of compressed byte or bit planes, readable by chunk.

A file holds, in this order:
  chunks     65,536 ids each (the last fewer), as 4 byte planes or 32 bit planes, each compressed with zstandard
  documents  an Arrow stream, compressed: `key` and `n_tokens` of each document, in file order
  index      an Arrow stream: `offset` and `ids` of each chunk, and the compressed sizes of its `planes`
  tail       two unsigned 64-bit numbers, where documents and index start, then b"PLANES01"
Ids are unsigned 32-bit. High planes of small ids are all zeros and shrink to a few bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import file_system, new_file, slices, text_of
from concordia.llm.tokenization import Encoder, read_definition, small_batches
from concordia.session import cut_lineage, fresh_location

CHUNK = 1 << 16
MAGIC = b"PLANES01"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The ids' bytes by significance, or their bits."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(columns, axis=1, bitorder="little").T]
    return [plane.tobytes() for plane in columns.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.stack([np.unpackbits(r, count=n) for r in rows]), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class Writer:
    """Writes one file; holds at most a chunk of ids and the file's indexes."""

    def __init__(self, sink, bits: bool = False):
        self.sink, self.bits, self.pack = sink, bits, zstandard.ZstdCompressor(3)
        self.rest, self.held, self.documents, self.chunks, self.at, self.n = [], 0, [], [], 0, 0

    def add(self, documents: pa.RecordBatch, ids: np.ndarray) -> None:
        """documents: key and n_tokens; ids: theirs, one document after the other."""
        self.documents.append(documents)
        self.rest.append(ids)
        self.held += len(ids)
        self.n += len(ids)
        if self.held >= CHUNK:
            ids = np.concatenate(self.rest)
            full = len(ids) // CHUNK * CHUNK
            for start in range(0, full, CHUNK):
                self._chunk(ids[start : start + CHUNK])
            self.rest, self.held = [ids[full:].copy()], len(ids) - full

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self.pack.compress(p) for p in to_planes(ids, self.bits)]
        self.chunks.append({"offset": self.at, "ids": len(ids), "planes": [len(p) for p in planes]})
        for plane in planes:
            self.sink.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if self.held:
            self._chunk(np.concatenate(self.rest))
        documents = self.pack.compress(_stream(pa.Table.from_batches(self.documents)))
        schema = pa.schema({"offset": pa.int64(), "ids": pa.int64(), "planes": pa.list_(pa.int64())})
        self.sink.write(documents + _stream(pa.Table.from_pylist(self.chunks, schema)))
        self.sink.write(struct.pack("<QQ", self.at, self.at + len(documents)) + MAGIC)


class Reader:
    """Reads a file's documents, or any run of its ids by the chunks that hold them."""

    def __init__(self, source):
        self.source, self.unpack = source, zstandard.ZstdDecompressor()
        size = source.size()
        start, index, magic = struct.unpack("<QQ8s", self._bytes(size - 24, 24))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.documents = pa.ipc.open_stream(self.unpack.decompress(self._bytes(start, index - start))).read_all()
        self.chunks = pa.ipc.open_stream(self._bytes(index, size - 24 - index)).read_all().to_pylist()
        self.ends = np.cumsum([c["ids"] for c in self.chunks], dtype=np.int64)

    def _bytes(self, offset: int, n: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(n)

    def chunk(self, number: int) -> np.ndarray:
        c = self.chunks[number]
        cuts = np.concatenate([[0], np.cumsum(c["planes"])])
        data = self._bytes(c["offset"], int(cuts[-1]))
        return from_planes([self.unpack.decompress(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], c["ids"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop of the file."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        if stop <= start or first == len(self.ends):
            return np.empty(0, "<u4")
        before = int(self.ends[first - 1]) if first else 0
        return np.concatenate([self.chunk(i) for i in range(first, min(last + 1, len(self.ends)))])[start - before : stop - before]


def write_tokens(docs: DataFrame, key: str, tokenizer: str, end_id: int, column: str = "text", bits: bool = False) -> DataFrame:
    """Encode whole texts, append `end_id` to each and write them in ascending order of `key`, one file per task.

    Returns the manifest (path, part, n_ids), files in key order by `part`. Only files it names count, so repeated
    or lost tasks leave no double rows. Null texts are empty; null keys come first; equal keys keep any order.
    """
    definition = read_definition(tokenizer)
    small_batches(docs.sparkSession)
    folder = fresh_location(docs.sparkSession, "tokens")
    ordered = docs.select(F.col(key).alias("key"), text_of(column).alias("text")).repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]):
        encoder, writer, sink = Encoder(definition), None, None
        system, root = file_system(folder)
        for batch in slices(batches, "text", 8 << 20):
            if writer is None:
                system.create_dir(root)
                path = new_file(root, ".tokens")
                sink = system.open_output_stream(path)
                writer = Writer(sink, bits)
            ids, ends = encoder.encode_texts(batch["text"])
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            writer.add(pa.record_batch([batch["key"], pa.array(np.diff(ends) + 1)], names=["key", "n_tokens"]), ids)
        if writer:
            writer.close()
            sink.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.record_batch([pa.array([name]), pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([writer.n])], names=["path", "part", "n_ids"])

    return cut_lineage(ordered.mapInArrow(write, "path string, part int, n_ids long"))


def read_tokens(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """(key, start, ids) of every document in the manifest's files; `start` counts the ids of all documents before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    file = Reader(source)
                    documents = file.documents.combine_chunks()
                    ends = np.concatenate([[0], np.cumsum(documents["n_tokens"].to_numpy())])
                    row = 0
                    while row < len(ends) - 1:  # as many documents at once as a few chunks hold
                        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + 16 * CHUNK, "right")) - 1)
                        ids, base = file.ids(int(ends[row]), int(ends[stop])), ends[row]
                        lists = [ids[a - base : b - base].tobytes() for a, b in zip(ends[row:stop], ends[row + 1 : stop + 1])]
                        keys = documents["key"].slice(row, stop - row).combine_chunks()
                        yield pa.record_batch([keys, pa.array(ends[row:stop] + start), pa.array(lists, pa.binary())], names=["key", "start", "ids"])
                        row = stop

    spread = files.select("path", "start").repartition(min(max(manifest.count(), 1), 10_000))  # a fixed number, as these small rows mean much work
    return spread.mapInArrow(read, f"key {key_type}, start long, ids binary")
