"""The history of masters over the quarterly runs: which company was a domain's master from when to when."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class MasterHistory:
    """A Parquet table of the (primary_domain, company_id) pairs of every run, one folder per run date.

    Adding a run again replaces its own folder only, so repeating a run leaves the history as it was, and a run that
    was left out can be added later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, masters: DataFrame, run_date: date) -> None:
        """Save the pairs of one run. Masters without a domain are left out."""
        pairs = masters.filter(F.col("primary_domain").isNotNull()).select("primary_domain", "company_id").distinct()
        # A row without a domain stands for the run itself, which may have elected no master.
        run = self.spark.range(1).select(F.lit(None).cast("string").alias("primary_domain"), F.lit(None).cast("bigint").alias("company_id"))
        rows = pairs.unionByName(run).withColumn("run_date", F.lit(run_date))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(self.path)

    def read(self) -> DataFrame:
        """(primary_domain, company_id, valid_from, valid_to): one row per pair and unbroken series of runs that hold it.

        valid_to is the date of the first run after the series, NULL while the last run holds the pair.
        """
        runs = self.spark.read.schema("primary_domain string, company_id bigint, run_date date").parquet(self.path)
        dates = F.array(*[F.lit(d) for d in sorted(r.run_date for r in runs.select("run_date").distinct().collect())])  # one per run
        pair = ["primary_domain", "company_id"]
        numbered = runs.filter(F.col("primary_domain").isNotNull()).withColumn("number", F.array_position(dates, F.col("run_date")))
        series = F.col("number") - F.row_number().over(Window.partitionBy(*pair).orderBy("number"))
        found = numbered.withColumn("series", series).groupBy(*pair, "series").agg(F.min("run_date").alias("valid_from"), F.max("number").alias("last"))
        return found.select(*pair, "valid_from", F.get(dates, F.col("last")).alias("valid_to"))
