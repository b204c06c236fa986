"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

All scores are exact inner products of whole numbers, found by the method of the Four Russians. The candidates' components
are stored as bit planes, eight dimensions to a byte. For each group of eight dimensions, an anchor has a table of the sums
of all 256 subsets of its components. A candidate's byte of a plane picks its sum from the table, the sums of all groups are
added, and the planes are added up by shifts.

Candidates lie in shards, ordered by label. Each task holds one shard and reads the anchors block by block from the shared
folder, so no shard is copied and no task holds more than a shard and a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import file_system
from concordia.llm.search import complete
from concordia.session import cut_lineage, fresh_location

BLOCK = 256  # anchors scored at once
NONE = np.iinfo(np.int64).min


class Rows(NamedTuple):
    """Rows with whole-number vectors, padded to a multiple of eight dimensions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def to_rows(batch: pa.RecordBatch, scale: int) -> Rows:
    sizes = batch["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(batch), -(-int(sizes.max()) // 8) * 8))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.floor(batch["vector"].flatten().to_numpy() * scale)
    if np.abs(vectors).max() >= 1 << 20:
        raise ValueError("vector components are too large for exact scores")
    return Rows(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors.astype(np.int64))


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """(plane, row, group of eight dimensions) as bytes; two's complement, so the last plane counts negatively."""
    bits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1) for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group of eight dimensions, byte, anchor): the sum of the components whose bits are set in the byte."""
    groups = anchors.shape[1] // 8
    table = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):  # the last dimension of a group has the lowest bit
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + anchors[:, 7 - bit :: 8].T[:, None]
    return table


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """(anchor, row): the inner products of all anchors with all rows of the planes."""
    groups = min(planes.shape[2], anchors.shape[1] // 8)
    bound = (int(np.abs(anchors).max(initial=0)) << len(planes)) * groups * 8
    table = subset_sums(anchors[:, : groups * 8].astype(np.int32 if bound < 1 << 31 else np.int64))
    out = np.empty((len(anchors), planes.shape[1]), np.int64)
    for start in range(0, planes.shape[1], 512):  # small enough to stay in the processor's cache
        part = planes[:, start : start + 512]
        total = np.zeros((part.shape[1], len(anchors)), table.dtype)
        picked = np.empty_like(total)
        for number in range(len(planes) - 1, -1, -1):
            total <<= 1
            for group in range(groups):
                np.take(table[group], part[number, :, group], axis=0, out=picked, mode="clip")
                if number == len(planes) - 1:
                    total -= picked
                else:
                    total += picked
        out[:, start : start + 512] = total.T
    return out


def ranked(found: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores as keys that no two rows of an anchor share, higher for smaller ids; and the row for each key's low bits."""
    order = np.argsort(-ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    return found * len(ids) + place, order


def pack_shards(rows: DataFrame, scale: int, size: int) -> DataFrame:
    """The candidates in shards of `size`: ids, labels, and the planes' bytes with their shape."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while len(batch):
                room = size - sum(map(len, held))
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if len(held[-1]) == room:
                    yield one(held)
                    held = []
        if held:
            yield one(held)

    def one(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = to_rows(pa.Table.from_batches(held).combine_chunks().to_batches()[0], scale)
        planes = to_planes(found.vectors)
        columns = [pa.array([a.tobytes()], pa.binary()) for a in (found.ids, found.labels, planes)]
        return pa.record_batch([*columns, pa.array([planes.shape[0]])], names=["ids", "labels", "planes", "n_planes"])

    parts = max(1, -(-rows.count() // size))
    ordered = rows.repartitionByRange(parts, "label", "id").sortWithinPartitions("label", "id")
    packed = cut_lineage(ordered.mapInArrow(pack, "ids binary, labels binary, planes binary, n_planes long"))
    return packed.repartition(parts, F.xxhash64("ids"))


def against(shards: DataFrame, anchors: DataFrame, choose: Callable, schema: str, scale: int) -> DataFrame:
    """`choose(anchors, batch, shard ids, shard labels, planes)` for every shard and every block of anchors, which are saved in order of label."""
    folder = fresh_location(anchors.sparkSession, "anchors")
    anchors.sortWithinPartitions("label").write.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                planes = np.frombuffer(row["planes"], np.uint8).reshape(row["n_planes"], len(ids), -1)
                blocks = ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=BLOCK, batch_readahead=1, fragment_readahead=1)
                for block in blocks:
                    if len(block):
                        yield from choose(to_rows(block, scale), block, ids, labels, planes)

    return shards.mapInArrow(run, schema)


def mine(
    vectors: DataFrame, is_anchor: Column, key: str, column: str, label: str,
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256, shard: int = 8192,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that `is_anchor` marks.

    An anchor's positives are the `positives` other rows of its label with the highest scores. For each, the `negatives`
    highest rows of other labels are returned whose score is between `least` and `most` percent of the positive's. Ties go to
    the smaller id; fewer rows are returned where there are no more. Components count as floor(scale * x). Rows with a null id
    or label or an incomplete vector take no part, repeated rows count once, missing components of shorter vectors count as 0,
    and other columns are left out. Empty tables give no rows. Components of 2^20 / scale or more are refused.
    """
    named = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(column).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = cut_lineage(named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & complete(F.col("vector"))).distinct())
    anchors, shards = rows.filter("anchor").drop("anchor"), cut_lineage(pack_shards(rows.drop("anchor"), scale, shard))

    def same_label(asked, block, ids, labels, planes):
        mine, theirs = np.isin(asked.labels, labels), np.isin(labels, asked.labels)
        if not mine.any():
            return
        own, ids, labels = asked.ids[mine], ids[theirs], labels[theirs]
        keys, order = ranked(scores(planes[:, theirs], asked.vectors[mine]), ids)
        keys[(asked.labels[mine][:, None] != labels) | (own[:, None] == ids)] = NONE
        best = np.partition(keys, -positives, axis=1)[:, -positives:] if len(ids) > positives else keys
        at, _ = np.nonzero(best != NONE)
        best = best[best != NONE]
        yield pa.record_batch([own[at], ids[order[best % len(ids)]], best // len(ids)], names=["id", "positive_id", "score"])

    found = against(shards, anchors, same_label, "id long, positive_id long, score long", scale)
    best = Window.partitionBy("id").orderBy(F.col("score").desc(), "positive_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
    found = found.groupBy("id").agg(F.collect_list(F.struct("score", "positive_id")).alias("positives"))  # a few for each anchor

    def other_labels(asked, block, ids, labels, planes):
        keys, order = ranked(scores(planes, asked.vectors), ids)
        keys[asked.labels[:, None] == labels] = NONE
        keys.sort(axis=1)
        pairs = block["positives"].flatten()
        owner = np.repeat(np.arange(len(block)), block["positives"].value_lengths().to_numpy())
        score, positive = (pairs.field(c).to_numpy() for c in ("score", "positive_id"))
        low, high = -(-score * least // 100), score * most // 100
        end = np.array([np.searchsorted(keys[o], (h + 1) * len(ids)) for o, h in zip(owner, high)], np.int64)
        place = end[:, None] - 1 - np.arange(negatives)
        taken = keys[owner[:, None], np.maximum(place, 0)]
        at, _ = np.nonzero(good := (place >= 0) & (taken != NONE) & (taken >= low[:, None] * len(ids)))
        taken = taken[good]
        yield pa.record_batch(
            [asked.ids[owner[at]], positive[at], ids[order[taken % len(ids)]], score[at], taken // len(ids)],
            names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
        )

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    mined = against(shards, anchors.join(found, "id"), other_labels, schema, scale)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
