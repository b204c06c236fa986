"""Checks and reports over the masters, the lookup and the corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY, Policy
from concordia.functions.expressions import is_blank, is_live, revenue_problem, revenue_value, scale_revenue
from concordia.session import cut_lineage

QA_NEW_VALUE = {
    "employee_count": "new_employee_count",
    "revenue": "new_revenue",
    "logo_url": "new_logo_url",
    "naics": "new_naics",
}


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def duplicate_master_audit(masters: DataFrame, policy: Policy = DEFAULT_POLICY, limit: int | None = 1000) -> DataFrame:
    """Master rows of domains that keep several distinct masters once location columns are ignored.

    Ordered by domain, then the other columns in table order, NULLs first; the first `limit` rows.
    """
    ignore = {c.lower() for c in policy.audit_ignore}
    kept = [c for c in masters.columns if c.lower() not in ignore]
    flagged = cut_lineage(
        masters.select(*kept).distinct()
        .filter(F.col("primary_domain").isNotNull())
        .groupBy("primary_domain").count()
        .filter(F.col("count") > 1)
        .select("primary_domain")
    )
    rows = masters.join(flagged, "primary_domain", "left_semi").select(*masters.columns)
    order = [F.col("primary_domain").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in masters.columns if c != "primary_domain"
    ]
    out = rows.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def revenue_normalized(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every company row with its revenue in whole units."""
    return companies.select(
        "company_id", "location_id", "actual_revenue",
        scale_revenue(revenue_value("actual_revenue"), policy).alias("revenue"),
    )


def revenue_parse_quarantine(companies: DataFrame) -> DataFrame:
    """Rows whose revenue text is present but does not read as a finite number."""
    return (
        companies.select("company_id", "location_id", "actual_revenue", revenue_problem("actual_revenue").alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def company_key_quarantine(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows whose domain, country or status cannot place them; the first failing check names the problem."""
    problem = (
        F.when(F.col("primary_domain").isNull(), F.lit("null_domain"))
        .when(is_blank("primary_domain"), F.lit("blank_domain"))
        .when(F.col("company_country").isNull(), F.lit("null_country"))
        .when(~F.coalesce(F.col("company_status").isin(*policy.known_statuses), F.lit(False)), F.lit("unknown_status"))
    )
    return companies.select("company_id", "location_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def domain_text_variants(companies: DataFrame, hv_contacts: DataFrame) -> DataFrame:
    """Stored domain forms that collapse to one form once trimmed of spaces and lower-cased."""
    forms = (
        companies.filter(F.col("primary_domain").isNotNull())
        .groupBy(F.col("primary_domain").alias("variant"))
        .agg(F.count(F.lit(1)).alias("n_company_rows"))
        .join(
            hv_contacts.filter(F.col("domain").isNotNull())
            .groupBy(F.col("domain").alias("variant"))
            .agg(F.count(F.lit(1)).alias("n_contact_rows")),
            "variant", "full_outer",
        )
        .withColumn("normalized", F.lower(F.trim(F.col("variant"))))
        .filter(F.col("normalized") != F.lit(""))
    )
    multi = forms.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("normalized")
    return forms.join(multi, "normalized", "left_semi").select(
        "normalized", "variant",
        F.coalesce(F.col("n_company_rows"), F.lit(0)).cast("bigint").alias("n_company_rows"),
        F.coalesce(F.col("n_contact_rows"), F.lit(0)).cast("bigint").alias("n_contact_rows"),
    )


def orphan_references(companies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per referring table: rows and distinct ids whose company id has no company record."""
    ids = companies.select("company_id").filter(F.col("company_id").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        orphans = df.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).join(ids, "company_id", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"), F.count("company_id").cast("bigint").alias("n_ids"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_contact_domains(companies: DataFrame, hv_contacts: DataFrame) -> DataFrame:
    """Contact domains equal to no company domain, with their rows and distinct contacts."""
    domains = companies.select(F.col("primary_domain").alias("domain")).filter(F.col("domain").isNotNull()).distinct()
    return (
        hv_contacts.filter(F.col("domain").isNotNull())
        .groupBy("domain", "contactid").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("domain").agg(F.sum("n").cast("bigint").alias("n_rows"), F.count("contactid").cast("bigint").alias("n_contacts"))
        .join(domains, "domain", "left_anti")
    )


def sample_domains(qa: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """QA rows of a random selection of domains: each domain is kept with probability `fraction`.

    The choice is a hash of (seed, domain), so it needs no join and does not depend on partitioning.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("primary_domain")), F.lit(1 << 52)).cast("double")
         / F.lit(float(1 << 52)))
    return qa.filter(F.col("primary_domain").isNotNull() & (u < F.lit(fraction)))


def revenue_equal_after_rounding(revenue_qa: DataFrame) -> DataFrame:
    """Revenue corrections whose scaled old and new values are equal."""
    return revenue_qa.filter(
        F.col("old_revenue").isNotNull() & F.col("new_revenue").isNotNull()
        & (F.col("old_revenue") == F.col("new_revenue"))
    ).select("company_id", "primary_domain", "company_country", "master_company_id", "old_revenue", "new_revenue")


def _sibling_rows(qa_by_attribute: dict[str, DataFrame]) -> DataFrame:
    parts = [
        qa.select("company_id", "primary_domain", "company_country", "master_company_id",
                  F.col(QA_NEW_VALUE[attr]).cast("string").alias("new_value"))
        .withColumn("attribute", F.lit(attr))
        for attr, qa in qa_by_attribute.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sibling_correction_matrix(qa_by_attribute: dict[str, DataFrame]) -> DataFrame:
    """Per corrected sibling record: which attributes are corrected and by how many masters."""
    rows = _sibling_rows(qa_by_attribute)
    return rows.groupBy("company_id", "primary_domain", "company_country").agg(
        *[F.max(F.col("attribute") == F.lit(a)).alias(f"{'logo' if a == 'logo_url' else a}_fix") for a in QA_NEW_VALUE],
        F.count_distinct("master_company_id").cast("bigint").alias("n_masters"),
    )


def conflicting_corrections(qa_by_attribute: dict[str, DataFrame]) -> DataFrame:
    """Siblings that receive several distinct new values for one attribute."""
    rows = _sibling_rows(qa_by_attribute)
    return (
        rows.groupBy("attribute", "company_id", "primary_domain", "company_country")
        .agg(F.count_distinct("new_value").alias("n_values"), F.count_distinct("master_company_id").alias("n_masters"))
        .filter(F.col("n_values") > 1)
        .select("attribute", "company_id", "primary_domain", "company_country",
                F.col("n_values").cast("bigint"), F.col("n_masters").cast("bigint"))
    )


def corrections_by_country(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Delivered rows and distinct domains per attribute and sibling country."""
    parts = [
        d.select("domain", "countryCode").withColumn("attribute", F.lit(attr)) for attr, d in deliveries.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("attribute", "countryCode").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct("domain").cast("bigint").alias("n_domains")
    )


def sibling_pair_fanout(masters: DataFrame, companies: DataFrame, top: int = 100, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The `top` domains with the most master-sibling pairs (a top-k report), counted without building a pair.

    A domain's pairs are all its masters times all its live records, less those of one country and those of one id, plus those
    of both. Masters and records without any partner are then told apart in the `top` domains only.
    """
    domain, country, company = "primary_domain", "company_country", "company_id"
    placed = lambda df, m, s: df.filter(F.col(domain).isNotNull() & F.col(country).isNotNull()).select(
        domain, country, company, F.lit(m).alias("m"), F.lit(s).alias("s"))
    rows = placed(masters, 1, 0).unionByName(placed(companies.filter(is_live("company_status", policy)), 0, 1))
    cells = cut_lineage(rows.groupBy(domain, country, company).agg(F.max("m").alias("m"), F.max("s").alias("s")))

    def sums(by: list[str], name: str) -> DataFrame:
        return cells.groupBy(*by).agg(F.sum("m").alias(f"m_{name}"), F.sum("s").alias(f"s_{name}"), F.sum(F.col("m") * F.col("s")).alias(f"both_{name}"))

    def shared(by: list[str], name: str) -> DataFrame:
        return sums(by, name).groupBy(domain).agg(F.sum(F.col(f"m_{name}") * F.col(f"s_{name}")).alias(f"in_{name}"))

    counted = sums([domain], "all").filter("m_all > 0 and s_all > 0").join(shared([domain, country], "country"), domain).join(shared([domain, company], "id"), domain)
    counted = counted.withColumn("n_pairs", F.expr("m_all * s_all - in_country - in_id + both_all")).filter("n_pairs > 0")
    first = cut_lineage(counted.orderBy(F.col("n_pairs").desc(), domain).limit(top).select(domain, "n_pairs", "m_all", "s_all"))
    few = F.broadcast(first)  # `top` rows
    own = cells.join(few, domain)
    own = own.join(sums([domain, country], "country").join(F.broadcast(first.select(domain)), domain), [domain, country])
    own = own.join(sums([domain, company], "id").join(F.broadcast(first.select(domain)), domain), [domain, company])
    paired = lambda side, other: F.count_distinct(F.when(F.expr(f"{side} = 1 and {other}_all - {other}_country - {other}_id + {other} > 0"), F.col(company)))
    return (
        own.groupBy(domain, "n_pairs").agg(paired("m", "s").alias("n_masters"), paired("s", "m").alias("n_siblings"))
        .select(domain, F.col("n_pairs").cast("bigint"), "n_masters", "n_siblings")
        .orderBy(F.col("n_pairs").desc(), domain)
    )


def delivery_changes(current: dict[str, DataFrame], previous: dict[str, DataFrame]) -> DataFrame:
    """Every distinct delivered row of two quarters as 'new', 'repeated' or 'withdrawn', from one grouped pass over both.

    Each argument maps an attribute to its ingestion rows: domain, countryCode, name, status and the value, compared as text.
    """
    parts = []
    for quarter, deliveries in (("now", current), ("before", previous)):
        for attribute, rows in deliveries.items():
            *place, value = rows.columns
            parts.append(rows.select(F.lit(attribute).alias("attribute"), *place, F.col(value).cast("string").alias("value"), F.lit(quarter).alias("quarter")))
    rows = reduce(DataFrame.unionByName, parts)
    keys = [c for c in rows.columns if c != "quarter"]
    found = rows.groupBy(*keys).agg(F.max(F.col("quarter") == "now").alias("now"), F.max(F.col("quarter") == "before").alias("before"))
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "withdrawn").otherwise("repeated")
    return found.select(*keys, change.alias("change"))


def domain_consistency_summary(
    masters: DataFrame, scope: DataFrame, qa_by_attribute: dict[str, DataFrame]
) -> DataFrame:
    """Per mastered domain: live records, countries, masters, rules and corrections per attribute."""
    m = (
        masters.filter(F.col("primary_domain").isNotNull())
        .groupBy("primary_domain")
        .agg(
            F.count_distinct("company_id").cast("bigint").alias("n_masters"),
            F.array_join(F.array_sort(F.collect_set("rule_name")), ",").alias("rules"),
        )
    )
    s = scope.groupBy("primary_domain").agg(
        F.count_distinct("company_id").cast("bigint").alias("n_live"),
        F.count_distinct("company_country").cast("bigint").alias("n_countries"),
    )
    out = m.join(s, "primary_domain", "left")
    names = {"employee_count": "n_employee_count", "revenue": "n_revenue", "logo_url": "n_logo", "naics": "n_naics"}
    for attr, qa in qa_by_attribute.items():
        c = qa.groupBy("primary_domain").agg(
            F.count_distinct(F.struct("company_id", "company_country")).alias(names[attr])
        )
        out = out.join(c, "primary_domain", "left")
    return out.select(
        "primary_domain",
        F.coalesce(F.col("n_live"), F.lit(0)).cast("bigint").alias("n_live"),
        F.coalesce(F.col("n_countries"), F.lit(0)).cast("bigint").alias("n_countries"),
        "n_masters", "rules",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names.values()],
    )
