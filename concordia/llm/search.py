"""Exact search for the highest inner products: MaxScore over shards, whose results are merged.

A shard stores the vectors by dimension, as postings. For a query, each dimension has a bound on what it can add in the
shard. The dimensions whose bounds together cannot lift a row into the results are not essential: the others are
traversed for all rows, and these are probed only for rows that can still reach the results.

Each task holds one shard and reads the queries block by block from the shared folder, so neither is copied for the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import file_system, small_batches
from concordia.session import cut_lineage, fresh_location

SHARD = 8192


def search_shard(postings: np.ndarray, top: np.ndarray, low: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best rows of a shard, ties to the smaller id; rows with the id `own` take no part."""
    bound = np.maximum(query * top, query * low)  # the most that each dimension can add
    order = np.argsort(-np.abs(query) * np.maximum(np.abs(top), np.abs(low)), kind="stable")
    rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])  # what the dimensions from a place on can add
    others = np.flatnonzero(ids != own)
    if len(others) <= k:
        return others, query @ postings[:, others]
    first = min(8, len(order))
    score = query[order[:first]] @ postings[order[:first]]
    score[ids == own] = -np.inf
    seeds = np.argpartition(-score, k - 1)[:k]
    floor = (query @ postings[:, seeds]).min()  # k rows reach this, so the results do
    essential = max(first, int(np.argmax(rest <= floor)) if (rest <= floor).any() else len(order))
    score += query[order[first:essential]] @ postings[order[first:essential]]
    live, at = np.flatnonzero(score + rest[essential] >= floor), essential
    score = score[live]
    while at < len(order) and len(live):
        stop = min(at + 8, len(order))
        score = score + query[order[at:stop]] @ postings[np.ix_(order[at:stop], live)]
        keep, at = score + rest[stop] >= floor, stop
        live, score = live[keep], score[keep]
    best = np.lexsort((ids[live], -score))[:k]
    return live[best], score[best]


def complete(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, key: str, column: str, k: int, scale: int = 256, block: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): for each query the k rows with the highest inner products, other ids only.

    Components count as floor(scale * x), so scores are whole numbers and exact. Ties go to the smaller id. Repeated rows count once. Null keys
    and incomplete vectors take no part; missing components of shorter vectors count as 0. Every block of queries meets
    every shard once, and no task holds more than one such pair.
    """
    small_batches(vectors.sparkSession)

    def pack(size: int):
        def run(batches):
            held = []
            def packed():
                ids = np.concatenate([h[0] for h in held])
                width = max(h[1].shape[1] for h in held)
                rows = np.concatenate([np.pad(h[1], ((0, 0), (0, width - h[1].shape[1]))) for h in held])
                return [(ids[i : i + size], rows[i : i + size]) for i in range(0, len(ids), size)]
            def out(parts):
                return pa.record_batch([pa.array([i.tobytes() for i, _ in parts], pa.binary()), pa.array([r.tobytes() for _, r in parts], pa.binary())], names=["ids", "rows"])
            for batch in batches:
                if not len(batch):
                    continue
                sizes = pc.list_value_length(batch["vector"]).to_numpy()
                rows = np.zeros((len(batch), int(sizes.max())))
                rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(batch["vector"].flatten().to_numpy() * scale)
                held.append((batch["id"].to_numpy(), rows.astype(np.int64)))
                if sum(len(h[0]) for h in held) >= size:
                    parts = packed()
                    held = [p for p in parts if len(p[0]) < size]
                    yield out([p for p in parts if len(p[0]) == size])
            if held:
                yield out(packed())
        return run

    def packed(rows: DataFrame, size: int) -> DataFrame:
        full = rows.filter(F.col(key).isNotNull() & complete(F.col(column)))
        full = full.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector")).distinct()
        parts = max(1, -(-full.count() // size))
        return full.repartition(parts).mapInArrow(pack(size), "ids binary, rows binary")

    shards, folder = cut_lineage(packed(vectors, SHARD)), fresh_location(vectors.sparkSession, "queries")
    packed(queries, block).write.parquet(folder)

    def search(batches):
        system, path = file_system(folder)
        for batch in batches:
            for ids, rows in zip(batch["ids"], batch["rows"]):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                postings = np.ascontiguousarray(np.frombuffer(rows.as_buffer(), np.int64).reshape(len(ids), -1).T.astype(float))
                top, low = postings.max(1), postings.min(1)
                blocks = ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=1, batch_readahead=1, fragment_readahead=1)
                for own, asked in ((b["ids"][0], b["rows"][0]) for b in blocks if len(b)):
                    own = np.frombuffer(own.as_buffer(), np.int64)
                    asked = np.frombuffer(asked.as_buffer(), np.int64).reshape(len(own), -1)[:, : len(postings)].astype(float)
                    width = asked.shape[1]
                    found = [search_shard(postings[:width], top[:width], low[:width], ids, q, i, k) for q, i in zip(asked, own)]
                    sizes = [len(f[0]) for f in found]
                    yield pa.record_batch(
                        [pa.array(np.repeat(own, sizes)), pa.array(ids[np.concatenate([f[0] for f in found])]), pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))],
                        names=["query_id", "id", "score"],
                    )

    found = shards.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
