"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.session import cut_lineage


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

    Each round jumps to the next shard count at which the key would move; going from n to n + 1 shards
    moves about 1 / (n + 1) of the keys, all of them into the new shard.
    """
    state = keys.astype(np.uint64)
    shard, jump = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = jump[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        jump[live] = ((shard[live] + 1) * (2.0**31 / ((state[live] >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to shards - 1 of the key column. Equal keys share a shard; null counts as a key of its own."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")

    @F.pandas_udf("int")
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return assign(F.xxhash64(key.cast("string")))


def assign_shards(rows: DataFrame, key: str, shards: int, buckets: int = 256) -> DataFrame:
    """The rows with `shard`, `grown_shard` (with one shard more) and `slot`, a gapless number from 0 in the shard.

    Slots follow from counts per (shard, bucket) and a row number inside each, so no task orders a whole shard.
    Buckets hash all columns, so rows with one repeated key spread too. Only equal rows share a bucket by
    necessity. An empty table gives an empty result; columns named as the new ones are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot")]
    content = F.struct(*own).alias("row")
    bucket = F.pmod(F.xxhash64(*own, F.lit(1)), F.lit(buckets))
    places = [shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"), bucket.alias("bucket")]
    placed = cut_lineage(rows.select(content, *places))
    cell = ["shard", "bucket"]
    sizes = placed.groupBy(*cell).count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))  # shards x buckets rows at most
    number = F.row_number().over(Window.partitionBy(*cell).orderBy(F.col("row")[key])) - 1
    numbered = placed.withColumn("number", number).join(F.broadcast(starts), cell)
    return numbered.select("row.*", "shard", "grown_shard", (F.col("start") + F.col("number")).alias("slot"))
