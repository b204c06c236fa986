"""Saved tables: create once, append by position, create or replace, drop, widen, merge.

Two stores share one interface. `CatalogStore` keeps tables in a schema of the session catalog
(`saveAsTable`, `insertInto`, `DROP TABLE`, `ALTER TABLE ... ADD COLUMNS`). `PathStore` keeps them
as plain Parquet folders below one location, so a later session (a restarted run) finds them without
any catalog. Parquet has no in-place MERGE, so an update writes the whole table anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from concordia.operators.propagation import merge_fill_nulls
from concordia.session import cut_lineage


class TableExistsError(RuntimeError):
    """A table that must be new already exists."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class CatalogStore:
    """Tables of one schema of the session catalog, whose names in it begin with `prefix`.

    A schema that does not exist yet is created, below `location` if one is given.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, prefix: str = ""):
        self.spark = spark
        self.database = database
        self.prefix = prefix
        place = f" LOCATION '{location.rstrip('/')}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{place}")
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, location: str) -> "CatalogStore":
        return cls(spark, f"harmonize_{uuid.uuid4().hex[:10]}", location)

    def name(self, table: str) -> str:
        return f"{self.database}.{self.prefix}{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create(self, df: DataFrame, table: str) -> None:
        """Save as a new table; fails, leaving the existing table unchanged, if the name is taken."""
        try:
            df.write.mode("errorifexists").format("parquet").saveAsTable(self.name(table))
        except AnalysisException as exc:
            if self.exists(table):
                raise TableExistsError(f"table {self.name(table)} already exists") from exc
            raise

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows matching columns by position; `df` may read the target table itself."""
        df.write.insertInto(self.name(table), overwrite=False)

    def replace(self, df: DataFrame, table: str) -> None:
        """Create the table or replace any table of that name."""
        df.write.mode("overwrite").format("parquet").saveAsTable(self.name(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name(table))}")

    def publish(self, table: str, name: str) -> None:
        """Give the table its final name in the schema, in place of any table of that name. No data is copied."""
        final = _quote(f"{self.database}.{name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {final}")
        self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} RENAME TO {final}")

    def add_column(self, table: str, column: str, type_name: str) -> None:
        """Widen the saved table with an all-NULL column at the end."""
        self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} ADD COLUMNS (`{column}` {type_name})")

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def merge_fill_nulls(self, table: str, source: DataFrame, on: str, column: str) -> None:
        """Fill NULLs of `column` from `source`; rows are neither inserted nor deleted.

        The merged rows are saved as a new version under the schema's location and the table is
        repointed to it, since the files being read cannot be overwritten.
        """
        merged = merge_fill_nulls(self.read(table), source, on, column)
        path = f"{self.location}/{self.prefix}{table}__v{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(table))


class PathStore:
    """Tables as plain Parquet folders `<location>/<table>`, readable by their path.

    `replace` overwrites what an earlier run wrote there. A query may not overwrite the files it reads, so an update
    first saves its rows in the shared folder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.read(table)
        except AnalysisException:
            return False
        return True

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def update(self, df: DataFrame, table: str) -> None:
        """Replace the table by rows computed from it."""
        self.replace(cut_lineage(df), table)

    def create(self, df: DataFrame, table: str) -> None:
        if self.exists(table):
            raise TableExistsError(f"table {table} already exists under {self.location}")
        self.replace(df, table)

    def append(self, df: DataFrame, table: str) -> None:
        """Append by position; `df` may read the table."""
        df.toDF(*self.read(table).columns).write.mode("append").parquet(self.path(table))

    def merge_fill_nulls(self, table: str, source: DataFrame, on: str, column: str) -> None:
        self.update(merge_fill_nulls(self.read(table), source, on, column), table)


class KeyedFolder:
    """A Parquet table dealt into parts by the hash of a key, so that an update rewrites only the parts that it changes."""

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = 64):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("part")

    def write(self, df: DataFrame) -> None:
        """Write the rows; parts that hold none of them stay as they are."""
        dealt = df.withColumn("part", self.part).repartition("part", F.pmod(F.xxhash64(*df.columns), F.lit(4)))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)

    def merge_fill_nulls(self, source: DataFrame, column: str) -> None:
        """Fill NULLs of `column` from the source row with the same key; rows are neither inserted nor deleted."""
        stored = self.spark.read.parquet(self.path)
        news = cut_lineage(source.join(stored.filter(F.col(column).isNull()).select(self.key).distinct(), self.key, "left_semi"))
        touched = F.broadcast(news.filter(F.col(column).isNotNull()).select(self.part.alias("part")).distinct())  # one row per part at most
        # A query may not overwrite the files it reads, so the new rows are saved first.
        self.write(cut_lineage(merge_fill_nulls(stored.join(touched, "part", "left_semi").drop("part"), news, self.key, column)))
