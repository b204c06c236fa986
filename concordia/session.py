"""Session settings and the shared folder the job writes to.

Intermediate and output tables go below the folder the cluster names in `spark.checkpoint.dir`,
which every executor can reach; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the job relies on; `configure` applies them where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key in a join also where that costs another shuffle after it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder to write to")
    return path.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save `df` as a Parquet table in the shared folder and return it read back.

    Used for intermediates that later steps read several times and between iterations of graph
    algorithms. A lost executor then recomputes from the saved files, not from the first step, and
    readers get column pruning and filter pushdown on the saved table.
    """
    path = f"{shared_dir(df.sparkSession)}/saved/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_round(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of one round of an iterative job, in the shared checkpoint folder.

    Rounds are read once, whole, by the next round, so the checkpoint's row format suits them and
    avoids writing many small Parquet files per round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
