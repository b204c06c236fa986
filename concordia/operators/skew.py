"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. When one domain carries a third of all
contacts, that task does a third of the work. Salting spreads one side of such a key over several
tasks and repeats each row of the other side once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.session import cut_lineage

SALT = "_salt"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    salt_from: str | Column,
    buckets: int,
) -> DataFrame:
    """Equi-join `big` to `small` on `on`, with each key spread over `buckets` salt values.

    `salt_from` picks the big-side column(s) whose hash chooses a row's bucket; it should vary
    within a key (for example the contact id), so that a hot key fills every bucket. `how` must keep
    big-side rows only once (inner, left_semi or left outer with big on the left).
    """
    if buckets <= 1:
        return big.join(small, on, how)
    salt_col = salt_from if isinstance(salt_from, Column) else F.col(salt_from)
    b = big.withColumn(SALT, F.pmod(F.xxhash64(salt_col), F.lit(buckets)).cast("int"))
    s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return b.join(s, [*on, SALT], how).drop(SALT)


def key_salts(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int) -> DataFrame:
    """(key, _n, _left): over how many salts a join should spread each key, and whether the left side has more rows.

    A key of l x r pairs gets one salt per `pairs_per_task` pairs. Keys that need one salt only are left out.
    The table is saved, so that Spark can split a hot key in the joins to it.
    """
    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    sizes = count(left, "_l").join(count(right, "_r"), key)
    n = F.ceil(F.col("_l").cast("double") * F.col("_r") / F.lit(pairs_per_task)).cast("int")
    return cut_lineage(sizes.select(key, n.alias("_n"), (F.col("_l") >= F.col("_r")).alias("_left")).filter("_n > 1"))


def pair_join(left: DataFrame, right: DataFrame, key: str, salts: DataFrame) -> DataFrame:
    """Inner equi-join on `key` for keys with many rows on both sides.

    `salts` comes from `key_salts`. The side with more rows of a key is dealt over the key's salts by the hash of
    the whole row, the other side is repeated once per salt, so every pair meets in exactly one task.
    """

    def spread(df: DataFrame, larger: Column) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64(*df.columns), F.col("_n")).cast("int"))
        every = F.sequence(F.lit(0), F.col("_n") - 1)
        salt = F.when(F.col("_n").isNull(), F.array(F.lit(0))).when(larger, own).otherwise(every)
        return df.join(salts, key, "left").select(*df.columns, F.explode(salt).alias(SALT))

    return spread(left, F.col("_left")).join(spread(right, ~F.col("_left")), [key, SALT]).drop(SALT)
