"""Attribute propagation: records in other countries of a master's domain take the master's value.

A sibling of master M is a live record S of M's domain, in another (known) country and with
another company id. Each attribute is one spec: how to read the value, when the master's value is
usable, how an unknown sibling value compares, and how the delivery is shaped. The four QA files
and four ingestion files are the same operator driven by four specs.

Both sides are projected to the columns the attribute needs before the pair join. Masters are deduplicated and those whose value
is unusable dropped before it, so the join only meets pairs that can qualify. Siblings are deduplicated with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY, Policy
from concordia.functions.expressions import (
    is_live,
    is_logo_placeholder,
    joined_codes,
    revenue_value,
    scale_revenue,
)
from concordia.operators.contacts import lookup_counts_by_company
from concordia.operators.skew import key_salts, pair_join
from concordia.session import cut_lineage

ValueFn = Callable[[DataFrame, Policy], Column]


@dataclass(frozen=True)
class AttributeSpec:
    """How one attribute is compared and delivered."""

    name: str
    delivery_column: str
    # Value of a record, read from a companies-shaped row (masters for the master side).
    value: Callable[[Policy], Column]
    # Master value that may overwrite a sibling's.
    usable: Callable[[Column, Policy], Column]
    # Whether master value m differs from sibling value s (s may be NULL).
    differs: Callable[[Column, Column], Column]
    # Value written to the QA and ingestion files.
    output: Callable[[Column, Policy], Column] = lambda v, p: v
    deduplicate_delivery: bool = True
    sort_delivery: bool = True
    # How QA rows meet the contact lookup; an inner join keeps only siblings in the lookup.
    lookup_join: str = "left"

    @property
    def old_column(self) -> str:
        return f"old_{self.name}"

    @property
    def new_column(self) -> str:
        return f"new_{self.name}"


EMPLOYEE_COUNT = AttributeSpec(
    name="employee_count",
    delivery_column="employee_count",
    value=lambda p: F.col("employee_count"),
    usable=lambda m, p: m.isNotNull() & (m != F.lit(0)),
    differs=lambda m, s: m != F.coalesce(s, F.lit(0)),
    deduplicate_delivery=False,
)

REVENUE = AttributeSpec(
    name="revenue",
    delivery_column="revenue",
    value=lambda p: revenue_value("actual_revenue"),
    usable=lambda m, p: m.isNotNull(),
    # Compared before scaling, as numbers: '12.5' equals '12.50'.
    differs=lambda m, s: m != F.coalesce(s, F.lit(0.0)),
    output=lambda v, p: scale_revenue(v, p),
)

LOGO = AttributeSpec(
    name="logo_url",
    delivery_column="logo",
    value=lambda p: F.col("logo_url"),
    usable=lambda m, p: m.isNotNull() & (m != F.lit("")) & ~is_logo_placeholder(m, p),
    differs=lambda m, s: m != F.coalesce(s, F.lit("")),
)

NAICS = AttributeSpec(
    name="naics",
    delivery_column="naics",
    value=lambda p: F.col("naics"),
    usable=lambda m, p: m.isNotNull() & (m != F.lit("")),
    differs=lambda m, s: m != F.coalesce(s, F.lit("")),
    sort_delivery=False,
    lookup_join="inner",
)

SPECS = {s.name: s for s in (EMPLOYEE_COUNT, REVENUE, LOGO, NAICS)}


def _live_records(companies: DataFrame, policy: Policy) -> DataFrame:
    """Rows that can be siblings: live, with a domain and a country."""
    return companies.filter(
        is_live("company_status", policy) & F.col("primary_domain").isNotNull() & F.col("company_country").isNotNull()
    )


def pair_salts(masters: DataFrame, companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Over how many tasks the pairs of each domain are spread. One table serves all attributes of the same masters."""
    return key_salts(_live_records(companies, policy), masters, "primary_domain", policy.pairs_per_task)


def _pair_join(siblings: DataFrame, masters: DataFrame, companies: DataFrame, policy: Policy, salts: DataFrame | None = None) -> DataFrame:
    """Siblings joined to the masters of their domain, each domain spread by the number of its pairs.

    Siblings are counted on the company rows alone, so that what was joined to them is not computed twice.
    """
    salts = pair_salts(masters, companies, policy) if salts is None else salts
    return pair_join(siblings, masters, "primary_domain", salts)


def sibling_pairs(masters: DataFrame, companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (master, sibling) pairs: same domain, another known country, another id, live sibling."""
    m = (
        masters.filter(F.col("primary_domain").isNotNull() & F.col("company_country").isNotNull())
        .select(F.col("company_id").alias("master_company_id"), "primary_domain",
                F.col("company_country").alias("master_company_country"))
        .distinct()
    )
    s = _live_records(companies, policy).select("company_id", "primary_domain", "company_country").distinct()
    return (
        _pair_join(s, m, companies, policy)
        .filter((F.col("company_country") != F.col("master_company_country"))
                & (F.col("company_id") != F.col("master_company_id")))
        .select("master_company_id", "company_id", "primary_domain", "master_company_country", "company_country")
    )


def naics_rollup(company_naics: DataFrame, drop_blank: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each company's distinct codes, sorted as text and joined; '' when all its codes are NULL.

    With `drop_blank=True` empty codes are left out as well.
    """
    code = F.col("naics")
    if drop_blank:
        code = F.when(code != F.lit(""), code)
    return (
        company_naics.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(joined_codes(code, policy).alias("naics"))
    )


def sibling_code_lists(company_naics: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per company: distinct codes that are neither NULL nor '', joined; the sibling side of the code comparison."""
    return naics_rollup(company_naics, drop_blank=True, policy=policy)


def _sibling_side(companies: DataFrame, spec: AttributeSpec, policy: Policy,
                  sibling_values: DataFrame | None) -> DataFrame:
    """Every live record with its value. Repeated records stay: they add pairs in proportion only, which are made distinct anyway."""
    s = _live_records(companies, policy)
    if sibling_values is not None:
        # Per-company values (the code lists) are joined after the live filter, once per company row.
        s = s.join(sibling_values.withColumnRenamed("naics", "_s_value"), "company_id", "left")
        value = F.coalesce(F.col("_s_value"), F.lit(""))
    else:
        value = spec.value(policy)
    return s.select(
        "company_id", "primary_domain", "company_country", value.alias("_s_value"),
        "company_status", "primary_name",
    )


def _master_side(masters: DataFrame, spec: AttributeSpec, policy: Policy) -> DataFrame:
    m = masters.select(
        F.col("company_id").alias("master_company_id"),
        F.col("primary_domain"),
        F.col("company_country").alias("master_company_country"),
        spec.value(policy).alias("_m_value"),
        F.col("company_status").alias("master_company_status"),
        "rule_name",
    )
    return m.filter(
        F.col("primary_domain").isNotNull() & F.col("master_company_country").isNotNull()
        & spec.usable(F.col("_m_value"), policy)
    ).distinct()


def attribute_corrections(
    masters: DataFrame,
    companies: DataFrame,
    spec: AttributeSpec,
    policy: Policy = DEFAULT_POLICY,
    sibling_values: DataFrame | None = None,
    salts: DataFrame | None = None,
) -> DataFrame:
    """Corrections of one attribute: the sibling's identity and old value, the master's identity and new
    value, and the master's rule; one row per distinct tuple.

    `sibling_values` supplies per-company sibling values (company_id, naics) for code lists, `salts` the result of
    `pair_salts` if there is one.
    """
    m = _master_side(masters, spec, policy)
    s = _sibling_side(companies, spec, policy, sibling_values)
    pairs = _pair_join(s, m, companies, policy, salts).filter(
        (F.col("company_country") != F.col("master_company_country"))
        & (F.col("company_id") != F.col("master_company_id"))
        & spec.differs(F.col("_m_value"), F.col("_s_value"))
    )
    return pairs.select(
        "company_id", "primary_domain", "company_country",
        spec.output(F.col("_s_value"), policy).alias(spec.old_column),
        "company_status", "primary_name", "master_company_id",
        F.col("primary_domain").alias("master_primary_domain"), "master_company_country",
        spec.output(F.col("_m_value"), policy).alias(spec.new_column),
        "master_company_status", "rule_name",
    ).distinct()


def attribute_qa(
    masters: DataFrame,
    companies: DataFrame,
    lookup: DataFrame,
    spec: AttributeSpec,
    policy: Policy = DEFAULT_POLICY,
    sibling_values: DataFrame | None = None,
    salts: DataFrame | None = None,
) -> DataFrame:
    """QA rows of one attribute: its corrections with the sibling's contact counts."""
    qa = attribute_corrections(masters, companies, spec, policy, sibling_values, salts)
    qa = qa.join(lookup_counts_by_company(lookup), "company_id", spec.lookup_join)
    return qa.select(
        "company_id", "primary_domain", "company_country", spec.old_column, "company_status", "primary_name",
        "master_company_id", "master_primary_domain", "master_company_country", spec.new_column,
        "master_company_status", F.col("hvc").alias("hv_count"), F.col("mvc").alias("mv_count"),
        (F.col("hvc") + F.col("mvc")).alias("total_count"), "rule_name",
    )


def distinct_delivery(
    masters: DataFrame, companies: DataFrame, spec: AttributeSpec, policy: Policy = DEFAULT_POLICY,
    sibling_values: DataFrame | None = None,
) -> DataFrame:
    """The distinct ingestion rows of one attribute, without pairing every master with every sibling.

    Masters are first reduced to one row per domain, country and value with their smallest and largest id: a sibling has
    another id than some of them unless both equal its own.
    """
    m = cut_lineage(
        _master_side(masters, spec, policy).groupBy("primary_domain", "master_company_country", "_m_value")
        .agg(F.min("master_company_id").alias("_first_id"), F.max("master_company_id").alias("_last_id"))
    )
    s = _sibling_side(companies, spec, policy, sibling_values)
    found = _pair_join(s, m, companies, policy).filter(
        (F.col("company_country") != F.col("master_company_country"))
        & ((F.col("company_id") != F.col("_first_id")) | (F.col("company_id") != F.col("_last_id")))
        & spec.differs(F.col("_m_value"), F.col("_s_value"))
    )
    return found.select(
        F.col("primary_domain").alias("domain"), F.col("company_country").alias("countryCode"), F.col("primary_name").alias("name"),
        F.col("company_status").alias("status"), spec.output(F.col("_m_value"), policy).alias(spec.delivery_column),
    ).distinct()


def attribute_delivery(qa: DataFrame, spec: AttributeSpec) -> DataFrame:
    """Ingestion file of one attribute from its QA rows or corrections: domain, countryCode, name, status and the new value."""
    out = qa.select(
        F.col("primary_domain").alias("domain"),
        F.col("company_country").alias("countryCode"),
        F.col("primary_name").alias("name"),
        F.col("company_status").alias("status"),
        F.col(spec.new_column).alias(spec.delivery_column),
    )
    if spec.deduplicate_delivery:
        out = out.distinct()
    if spec.sort_delivery:
        out = out.orderBy(*out.columns)  # by domain first; the others let a large domain span several tasks
    return out


def employee_count_qa(masters, companies, lookup, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return attribute_qa(masters, companies, lookup, EMPLOYEE_COUNT, policy)


def revenue_qa(masters, companies, lookup, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return attribute_qa(masters, companies, lookup, REVENUE, policy)


def logo_qa(masters, companies, lookup, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return attribute_qa(masters, companies, lookup, LOGO, policy)


def naics_qa(masters_with_naics, companies, lookup, company_naics, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return attribute_qa(
        masters_with_naics, companies, lookup, NAICS, policy,
        sibling_values=sibling_code_lists(company_naics, policy),
    )


def employee_count_ingest(qa: DataFrame) -> DataFrame:
    """Employee-count ingestion file: every QA tuple once, repeats across masters kept, sorted by domain."""
    return attribute_delivery(qa, EMPLOYEE_COUNT)


def revenue_ingest(qa: DataFrame) -> DataFrame:
    return attribute_delivery(qa, REVENUE)


def logo_ingest(qa: DataFrame) -> DataFrame:
    return attribute_delivery(qa, LOGO)


def naics_ingest(qa: DataFrame) -> DataFrame:
    return attribute_delivery(qa, NAICS)


def delivery_from_stored_qa(stored_qa: DataFrame) -> DataFrame:
    """Employee-count ingestion columns from a saved employee-count QA table, unsorted, repeats kept."""
    return stored_qa.select(
        F.col("primary_domain").alias("domain"),
        F.col("company_country").alias("countryCode"),
        F.col("primary_name").alias("name"),
        F.col("company_status").alias("status"),
        F.col("new_employee_count").alias("employee_count"),
    )


def merge_fill_nulls(target: DataFrame, source: DataFrame, on: str, column: str) -> DataFrame:
    """Update-only merge: fill NULLs of `column` from the source row with the same key.

    No row is inserted or deleted and non-NULL values are never changed. A key with several source
    rows is ambiguous, as in SQL MERGE; the check is part of the output expression, so it runs
    whenever the column is computed.
    """
    src = source.groupBy(on).agg(F.count(F.lit(1)).alias("_n_src"), F.max(column).alias("_src_value"))
    filled = F.coalesce(
        F.col(column),
        F.when(F.col("_n_src") > 1, F.raise_error(F.lit(f"merge source has several rows for one {on}")))
        .otherwise(F.col("_src_value")),
    )
    joined = target.join(src, on, "left")
    return joined.select(*[filled.alias(column) if c == column else F.col(c) for c in target.columns])


def add_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """Append an all-NULL column."""
    return df.withColumn(name, F.lit(None).cast(type_name))


def naics_backfill(masters: DataFrame, company_naics: DataFrame, drop_blank: bool = False,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Masters with `naics` added (when absent) and filled where NULL from each id's code list.

    Ids without any code row keep NULL. The code lists are built for master ids only.
    """
    if "naics" not in masters.columns:
        masters = add_column(masters, "naics", "string")
    ids = masters.select("company_id").distinct()
    codes = company_naics.join(ids, "company_id", "left_semi")
    return merge_fill_nulls(masters, naics_rollup(codes, drop_blank, policy), "company_id", "naics")


def naics_merge_ambiguity(masters: DataFrame, company_naics: DataFrame) -> DataFrame:
    """Master ids with code rows that carry several (domain, status) pairs, NULLs counting as values."""
    with_codes = masters.join(company_naics.select("company_id").distinct(), "company_id", "left_semi")
    keys = F.struct("primary_domain", "company_status")
    return (
        with_codes.groupBy("company_id")
        .agg(F.count_distinct(keys).alias("n_keys"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_keys") > 1)
        .select("company_id", F.col("n_keys").cast("bigint"), F.col("n_rows").cast("bigint"))
    )
