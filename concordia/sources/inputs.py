"""The five inputs of the harmonization job and their required columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("companies", "hv_contacts", "mv_positions", "company_naics", "company_relations")

# Columns each stage of the run reads, in the order the schema report lists them.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "companies": (
        "company_id", "primary_domain", "company_country", "company_status", "primary_name",
        "employee_count", "actual_revenue", "logo_url", "country_code", "digits", "location_id",
    ),
    "hv_contacts": (
        "contactid", "domain", "primaryCountry", "personalCountry", "lvl", "isSuspended", "isDeleted",
    ),
    "mv_positions": ("person_id", "company_id", "title_level", "person_source"),
    "company_naics": ("company_id", "naics"),
    "company_relations": ("company_id", "relationship_company_domain", "relationship", "relationship_country"),
}


class MissingColumnError(ValueError):
    """An input lacks a column the run needs."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Inputs:
    companies: DataFrame
    hv_contacts: DataFrame
    mv_positions: DataFrame
    company_naics: DataFrame
    company_relations: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Lazily open the five input tables found in `source_dir`."""
    return Inputs(**{name: read_table(spark, source_dir, name) for name in TABLE_NAMES})


class MissingTableError(ValueError):
    """An input is not in the catalog."""


def load_catalog_inputs(spark: SparkSession, names: dict[str, str]) -> Inputs:
    """Open the five inputs by their catalog names, for example {"hv_contacts": "raw.hv_contacts_20250703", ...}."""
    missing = [f"{name} ({names.get(name)})" for name in TABLE_NAMES if name not in names or not spark.catalog.tableExists(names[name])]
    if missing:
        raise MissingTableError(f"input tables are missing: {', '.join(missing)}")
    return Inputs(**{name: spark.table(names[name]) for name in TABLE_NAMES})


def missing_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, column) pairs that are required but absent; names match without regard to case."""
    missing = []
    for table, required in REQUIRED_COLUMNS.items():
        found = {c.lower() for c in tables[table].columns} if table in tables else set()
        missing.extend((table, c) for c in required if c.lower() not in found)
    return missing


def check_required_columns(tables: dict[str, DataFrame]) -> None:
    """Fail before any stage runs when a required column is absent."""
    missing = missing_columns(tables)
    if missing:
        names = ", ".join(f"{t}.{c}" for t, c in missing)
        raise MissingColumnError(f"required input columns are missing: {names}")


def schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table, column): the Spark SQL type found and the table's row count.

    The check of required columns runs first, on the driver, from the schemas alone. Row counts are
    one aggregate per table, exploded over the table's required columns, so no join is needed.
    """
    check_required_columns(tables)
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables[table]
        types = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(types.get(c.lower())).cast("string").alias("found_type"))
            for c in required
        ])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.inline(entries), "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "found_type", F.col("n_rows").cast("bigint"))
