"""Contact evidence: which contacts and people count for which company records.

hv contacts are tied to a company record by domain and resolved country, mv people by company id.
Repeated exports and re-exported versions of a person count once per key. hv contacts meet the asked keys first, as most
of them belong to none; mv people are reduced to distinct (company, person) rows before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY, Policy
from concordia.functions.expressions import (
    contact_counts,
    contact_country,
    is_live,
    is_manager,
)
from concordia.operators.skew import salted_join
from concordia.session import cut_lineage

SCOPE_COLUMNS = ["company_id", "primary_domain", "company_country"]


def qualifying_contacts(hv_contacts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(domain, country, contactid, is_mgr) of every contact row that counts; re-exported contacts repeat."""
    return hv_contacts.filter(contact_counts(policy) & F.col("domain").isNotNull() & F.col("contactid").isNotNull()).select(
        F.col("domain").alias("primary_domain"),
        contact_country(policy).alias("company_country"),
        "contactid",
        is_manager("lvl", policy).alias("is_mgr"),
    )


def contacts_at(keys: DataFrame, contacts: DataFrame) -> DataFrame:
    """(domain, country, contactid, n, n_mgr): distinct contacts at the given keys (domain, country, apart).

    A key that is `apart` has one row per contact, any other key one row in all, without a contactid. A contact is at
    manager level when any of its rows at that key is. Contacts meet the keys before anything else, so those that no key
    asks for are moved once at most, and the counts need no further shuffle unless a hot key was split.
    """
    key = ["primary_domain", "company_country"]
    people = contacts.join(keys, key).groupBy(*key, "apart", "contactid").agg(F.max("is_mgr").alias("is_mgr"))
    return people.groupBy(*key, F.when(F.col("apart"), F.col("contactid")).alias("contactid")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_mgr").alias("n_mgr")
    )


def count_contacts_by_group(
    keys: DataFrame,
    contacts: DataFrame,
    group_cols: list[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Distinct matching contacts per group of company keys.

    `keys` holds `group_cols` plus `primary_domain` and `company_country`; a contact matches a key
    with the same domain and country. A group's count is over the union of its keys' contacts. Rows of `contacts` may repeat.

    A group of one key takes that key's count, so contacts are never copied per company. Groups with the same several
    keys form a class, which is counted once: it joins the contacts of its keys, salted by contact id, and counts the
    union. Returns (group_cols, n, n_mgr) for groups with at least one match.
    """
    key = ["primary_domain", "company_country"]
    groups = keys.filter(F.col("primary_domain").isNotNull() & F.col("company_country").isNotNull()).groupBy(*group_cols)
    groups = groups.agg(F.collect_set(F.struct(*key)).alias("_keys"))  # the few places of one company
    groups = cut_lineage(groups)
    wanted = groups.select((F.size("_keys") > 1).alias("apart"), F.inline("_keys")).groupBy(*key).agg(F.max("apart").alias("apart"))
    found = cut_lineage(contacts_at(cut_lineage(wanted), contacts))
    total = [F.sum("n").alias("n"), F.sum("n_mgr").alias("n_mgr")]
    # Group columns may bear the names of the key.
    place = [F.col("_keys")[0][c].alias(f"_{c}") for c in key]
    per_key = cut_lineage(found.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(*total))
    single = groups.filter(F.size("_keys") == 1).select(*group_cols, *place).join(per_key, [f"_{c}" for c in key])
    several = groups.filter(F.size("_keys") > 1).select(*group_cols, F.md5(F.to_json(F.array_sort("_keys"))).alias("_class"), "_keys")
    members = several.groupBy("_class").agg(F.any_value("_keys").alias("_keys")).select("_class", F.inline("_keys"))
    matched = salted_join(found.filter("contactid is not null"), members, key, "inner", salt_from="contactid", buckets=policy.salt_buckets)
    united = (
        matched.groupBy("_class", "contactid")
        .agg(F.max("n_mgr").alias("n_mgr"))
        .groupBy("_class")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_mgr").alias("n_mgr"))
    )
    columns = [*group_cols, "n", "n_mgr"]
    return single.select(*columns).unionByName(several.join(cut_lineage(united), "_class").select(*columns))


def mv_person_counts(mv_positions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct people of the counted source per company id, in total and at manager level or above.

    People are deduplicated per (company, person) first; that shuffle is keyed by the person too,
    so a company holding many positions is spread over many tasks.
    """
    people = (
        mv_positions.filter(
            (F.col("person_source") == F.lit(policy.person_source))
            & F.col("company_id").isNotNull()
            & F.col("person_id").isNotNull()
        )
        .select("company_id", "person_id", is_manager("title_level", policy).alias("is_mgr"))
        .groupBy("company_id", "person_id")
        .agg(F.max("is_mgr").alias("is_mgr"))
    )
    return people.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_mgr").alias("n_mgr"))


def master_domains(masters: DataFrame) -> DataFrame:
    """Distinct non-NULL domains of the master rows."""
    return masters.select("primary_domain").filter(F.col("primary_domain").isNotNull()).distinct()


def company_scope(companies: DataFrame, masters: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (company_id, primary_domain, company_country) of live records in mastered domains."""
    return (
        companies.filter(is_live("company_status", policy) & F.col("primary_domain").isNotNull())
        .select(*SCOPE_COLUMNS)
        .join(cut_lineage(master_domains(masters)), "primary_domain", "left_semi")
        .distinct()
        .select(*SCOPE_COLUMNS)
    )


def hv_contact_counts(scope: DataFrame, hv_contacts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct counting hv contacts per scoped company id; companies without a match are absent."""
    counts = count_contacts_by_group(scope, qualifying_contacts(hv_contacts, policy), ["company_id"], policy)
    return counts.select("company_id", F.col("n").cast("bigint").alias("hvc"))


def mv_contact_counts(scope: DataFrame, mv_positions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct counted-source people per scoped company id; companies with none are absent."""
    ids = scope.select("company_id").distinct()
    return (
        mv_person_counts(mv_positions, policy)
        .join(ids, "company_id", "left_semi")
        .select("company_id", F.col("n").cast("bigint").alias("mvc"))
    )


def contact_lookup(scope: DataFrame, hv_counts: DataFrame, mv_counts: DataFrame) -> DataFrame:
    """One row per scope row with both counts; a missing count is 0. Ids with several scope rows repeat."""
    return (
        scope.select("company_id")
        .join(hv_counts, "company_id", "left")
        .join(mv_counts, "company_id", "left")
        .select(
            "company_id",
            F.coalesce(F.col("hvc"), F.lit(0)).cast("bigint").alias("hvc"),
            F.coalesce(F.col("mvc"), F.lit(0)).cast("bigint").alias("mvc"),
        )
    )


def build_contact_lookup(
    companies: DataFrame, masters: DataFrame, hv_contacts: DataFrame, mv_positions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    scope = company_scope(companies, masters, policy)
    return contact_lookup(
        scope, hv_contact_counts(scope, hv_contacts, policy), mv_contact_counts(scope, mv_positions, policy)
    )


def lookup_counts_by_company(lookup: DataFrame) -> DataFrame:
    """One row per company id of the lookup. Its rows of one id carry the same counts, so taking
    the first is exact and keeps later joins to the lookup from multiplying rows."""
    return lookup.groupBy("company_id").agg(F.max("hvc").alias("hvc"), F.max("mvc").alias("mvc"))


def approx_contact_lookup(
    scope: DataFrame, hv_contacts: DataFrame, mv_positions: DataFrame,
    policy: Policy = DEFAULT_POLICY, lg_config_k: int = 14,
) -> DataFrame:
    """The contact lookup with HyperLogLog estimates in place of exact distinct counts.

    hv contacts are sketched per (domain, country) straight from the raw rows: no distinct shuffle
    and no copy of a key's contacts per company. Each company unions the sketches of its keys. mv
    people are sketched per company id.
    """
    key_sketches = (
        hv_contacts.filter(contact_counts(policy) & F.col("domain").isNotNull() & F.col("contactid").isNotNull())
        .select(F.col("domain").alias("primary_domain"), contact_country(policy).alias("company_country"), "contactid")
        .groupBy("primary_domain", "company_country")
        .agg(F.hll_sketch_agg("contactid", lg_config_k).alias("sk"))
    )
    keys = scope.filter(F.col("primary_domain").isNotNull() & F.col("company_country").isNotNull())
    hv = (
        keys.join(cut_lineage(key_sketches), ["primary_domain", "company_country"], "inner")
        .groupBy("company_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("hvc"))
    )
    mv = (
        mv_positions.filter(
            (F.col("person_source") == F.lit(policy.person_source))
            & F.col("company_id").isNotNull() & F.col("person_id").isNotNull()
        )
        .groupBy("company_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k)).alias("mvc"))
        .join(scope.select("company_id").distinct(), "company_id", "left_semi")
    )
    return contact_lookup(scope, hv, mv)


QUANTILES = (0.5, 0.9, 0.99)


def contact_count_quantiles(lookup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of hvc and mvc over the lookup rows; no row when the lookup is empty."""
    agg = lookup.agg(
        F.percentile_approx("hvc", list(QUANTILES), accuracy).alias("hvc"),
        F.percentile_approx("mvc", list(QUANTILES), accuracy).alias("mvc"),
    )
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(q).cast("double").alias("q"), F.col(m)[i].cast("bigint").alias("value"))
        for m in ("hvc", "mvc") for i, q in enumerate(QUANTILES)
    ])
    return agg.select(F.inline(rows)).filter(F.col("value").isNotNull())
