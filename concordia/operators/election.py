"""Master election: each web domain gets its master records by three ordered rules.

Rule 1 takes every home-country whitelist record. Rule 2 takes the home-country active records of
domains that Rule 1 left undecided, when all of the domain's foreign live records are active.
Rule 3 ranks the whitelist records of domains still undecided and without any home-country live
record by their contact evidence, and takes every record of the winning company.

A domain is decided once it has a master. "Not among the decided domains" is a left anti join on
non-NULL domains, so a record with a NULL domain neither joins Rules 2 and 3 nor blocks them; the
literal SQL `NOT IN` behaviour, where one NULL empties both rules, is `masters_literal_not_in`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY, Policy
from concordia.functions.expressions import is_foreign, is_home, is_live
from concordia.session import cut_lineage
from concordia.operators.contacts import (
    count_contacts_by_group,
    master_domains,
    mv_person_counts,
    qualifying_contacts,
)

SCORE_COLUMNS = ["hvc", "hvc_mgr_plus", "mvc_mgr_plus", "mvc"]


def _status(value: str) -> F.Column:
    return F.col("company_status") == F.lit(value)


def tag_rule(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("rule_name", F.lit(label))


def domains_of(df: DataFrame) -> DataFrame:
    """Distinct non-NULL domains of some rows."""
    return master_domains(df)


def exclude_keys(df: DataFrame, other: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Rows of `df` whose key is not among the keys of `other`.

    By default a left anti join on non-NULL keys: NULL keys of `other` are ignored and rows with a
    NULL key are kept. With `null_aware=True` it is SQL `key NOT IN (other.key)`: every row when
    `other` is empty, no row when `other` holds a NULL, else rows with a non-NULL unmatched key. The
    two facts about `other` are scalar subqueries evaluated once, so no row is joined to a gate.
    """
    keys = other.select(F.col(key).alias(key))
    known = cut_lineage(keys.filter(F.col(key).isNotNull()).distinct())
    anti = df.join(known, key, "left_anti").select(*df.columns)
    if not null_aware:
        return anti
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("n_null"))
    n_rows = stats.select("n").scalar()
    n_null = stats.select("n_null").scalar()
    return anti.filter((n_rows == 0) | ((n_null == 0) & F.col(key).isNotNull()))


def master_rule1(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every home-country whitelist row, all columns kept, tagged with the Rule 1 label."""
    rows = companies.filter(is_home("company_country", policy) & _status(policy.whitelist_status))
    return tag_rule(rows, policy.rule_labels[0])


def foreign_active_only_domains(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Domains with foreign live records, all of them active. One partial aggregate per domain."""
    return (
        companies.filter(
            F.col("primary_domain").isNotNull()
            & is_live("company_status", policy)
            & is_foreign("company_country", policy)
        )
        .groupBy("primary_domain")
        .agg(F.count_if(_status(policy.whitelist_status)).alias("_n_whitelist"))
        .filter(F.col("_n_whitelist") == 0)
        .select("primary_domain")
    )


def save_rule_domains(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """`rule_domains`, saved: one pass over the companies serves Rules 2 and 3, and Spark can split a hot domain in
    joins to a saved table, which it cannot do in joins to an aggregate."""
    return cut_lineage(rule_domains(companies, policy))


def _decided_by(rule: int, companies: DataFrame, rules: DataFrame | None, policy: Policy) -> DataFrame:
    rules = save_rule_domains(companies, policy) if rules is None else rules
    return rules.filter(F.col("rule") == rule).select("primary_domain")


def master_rule2(
    companies: DataFrame, decided: DataFrame | None = None, policy: Policy = DEFAULT_POLICY,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Home-country active rows of undecided domains whose foreign live records are all active.

    `decided` holds rows with a `primary_domain` column (for example the saved Rule 1 masters);
    without it the undecided domains come from the domain classification, `rules` if it is saved already.
    """
    rows = companies.filter(
        is_home("company_country", policy) & _status(policy.active_status) & F.col("primary_domain").isNotNull()
    )
    if decided is None:
        rule2 = _decided_by(2, companies, rules, policy)
    else:
        rule2 = cut_lineage(foreign_active_only_domains(companies, policy).join(domains_of(decided), "primary_domain", "left_anti"))
    rows = rows.join(rule2, "primary_domain", "left_semi")
    return tag_rule(rows.select(*companies.columns), policy.rule_labels[1])


def home_live_domains(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return domains_of(companies.filter(is_home("company_country", policy) & is_live("company_status", policy)))


def rule3_candidates(
    companies: DataFrame, decided: DataFrame | None = None, policy: Policy = DEFAULT_POLICY,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Whitelist rows of undecided domains that have no home-country live record.

    `decided` holds the rows decided so far (Rules 1 and 2); without it the domains come from the
    domain classification, `rules` if it is saved already.
    """
    rows = companies.filter(_status(policy.whitelist_status) & F.col("primary_domain").isNotNull())
    if decided is None:
        rows = rows.join(_decided_by(3, companies, rules, policy), "primary_domain", "left_semi")
    else:
        taken = cut_lineage(domains_of(decided).unionByName(home_live_domains(companies, policy)))
        rows = rows.join(taken, "primary_domain", "left_anti")
    return rows.select(*companies.columns)


def candidate_scores(
    candidates: DataFrame, hv_contacts: DataFrame, mv_positions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Contact scores per distinct (company_id, primary_domain) of the candidates; 0 when none match.

    Each source is aggregated on its own (no hv x mv fan-out): hv contacts by the candidate's
    domain and country, mv people by company id.
    """
    pairs = candidates.select("company_id", "primary_domain").distinct()
    hv = count_contacts_by_group(
        candidates, qualifying_contacts(hv_contacts, policy), ["company_id", "primary_domain"], policy
    )
    mv = mv_person_counts(mv_positions, policy)
    return (
        pairs.join(hv, ["company_id", "primary_domain"], "left")
        .join(mv.withColumnRenamed("n", "mvn").withColumnRenamed("n_mgr", "mvn_mgr"), "company_id", "left")
        .select(
            "company_id",
            "primary_domain",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("hvc"),
            F.coalesce(F.col("mvn"), F.lit(0)).cast("bigint").alias("mvc"),
            F.coalesce(F.col("n_mgr"), F.lit(0)).cast("bigint").alias("hvc_mgr_plus"),
            F.coalesce(F.col("mvn_mgr"), F.lit(0)).cast("bigint").alias("mvc_mgr_plus"),
        )
    )


def rank_key() -> F.Column:
    """Sort key whose minimum is the best candidate: higher scores first, then the smaller id.

    `mvc_mgr_plus` deliberately outranks `mvc`.
    """
    return F.struct(*[(-F.col(c)).alias(c) for c in SCORE_COLUMNS], F.col("company_id").alias("company_id"))


def rule3_winners(scores: DataFrame) -> DataFrame:
    """(primary_domain, company_id) of the best candidate per domain.

    A min over a struct is a partial aggregate: each task sends one best row per domain, so a
    domain with very many candidates never lands in one task.
    """
    return (
        scores.groupBy("primary_domain")
        .agg(F.min(rank_key()).alias("best"))
        .select("primary_domain", F.col("best.company_id").alias("company_id"))
    )


def master_rule3(companies: DataFrame, scores: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every companies row of a winning company id, whatever its domain or status, once each."""
    winners = rule3_winners(scores).select("company_id").distinct()
    rows = companies.join(winners, "company_id", "left_semi")
    return tag_rule(rows.select(*companies.columns), policy.rule_labels[2])


def rule_domains(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(primary_domain, rule) for every domain Rule 2 or Rule 3 will decide, from one aggregate.

    The cascade's tests only ask which kinds of records a domain has, so one partial aggregate per
    domain answers all of them: Rule 1 owns domains with a home-country whitelist record; Rule 2 the
    remaining domains with a home-country active record and foreign live records that are all
    active; Rule 3 the domains with no home-country live record and at least one whitelist record.
    """
    p = domain_profile(companies, policy)
    undecided = F.col("n_home_whitelist") == 0
    rule2 = undecided & (F.col("n_home_active") > 0) & (F.col("n_foreign_live") > 0) & (F.col("n_foreign_whitelist") == 0)
    rule3 = undecided & (F.col("n_home_live") == 0) & (F.col("n_whitelist") > 0)
    return p.select(
        "primary_domain", F.when(rule2, F.lit(2)).when(rule3, F.lit(3)).alias("rule")
    ).filter(F.col("rule").isNotNull())


def elect_masters(
    companies: DataFrame, hv_contacts: DataFrame, mv_positions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The three-rule cascade: Rule 1, Rule 2 and Rule 3 rows, repeats kept.

    Equal to applying the rules in order (`master_rule2` and `rule3_candidates` with the domains
    decided so far), but the decided domains come from a single aggregate of `companies`.
    """
    r1 = master_rule1(companies, policy)
    rules = save_rule_domains(companies, policy)
    r2 = master_rule2(companies, None, policy, rules)
    cands = rule3_candidates(companies, None, policy, rules)
    r3 = master_rule3(companies, candidate_scores(cands, hv_contacts, mv_positions, policy), policy)
    return r1.unionByName(r2).unionByName(r3)


def masters_literal_not_in(
    companies: DataFrame, hv_contacts: DataFrame, mv_positions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The cascade with every "domain not decided" test as SQL `NOT IN`.

    One Rule 1 row with a NULL domain makes every later `NOT IN` unknown, so Rules 2 and 3 add no
    row. Rule 3's "no home-country live record" test is `NOT IN` too, against the domains of the
    undecided home-country live rows.
    """
    # Each NOT IN gate is a subquery over the rows before it; saving those rows keeps the gates of
    # later rules from re-running the earlier ones.
    r1 = cut_lineage(master_rule1(companies, policy))
    base = exclude_keys(
        companies.filter(is_home("company_country", policy) & _status(policy.active_status)),
        r1, "primary_domain", null_aware=True,
    )
    foreign_ok = (
        companies.filter(is_live("company_status", policy) & is_foreign("company_country", policy))
        .join(domains_of(base), "primary_domain", "left_semi")
        .groupBy("primary_domain")
        .agg(F.count_if(_status(policy.whitelist_status)).alias("_n_whitelist"))
        .filter(F.col("_n_whitelist") == 0)
        .select("primary_domain")
    )
    r2 = cut_lineage(
        tag_rule(base.join(foreign_ok, "primary_domain", "left_semi").select(*companies.columns), policy.rule_labels[1])
    )
    decided = r1.select("primary_domain").unionByName(r2.select("primary_domain"))
    home_live = cut_lineage(exclude_keys(
        companies.filter(is_home("company_country", policy) & is_live("company_status", policy)),
        decided, "primary_domain", null_aware=True,
    ).select("primary_domain"))
    cands = exclude_keys(companies.filter(_status(policy.whitelist_status)), decided, "primary_domain", null_aware=True)
    cands = exclude_keys(cands, home_live, "primary_domain", null_aware=True)
    scores = candidate_scores(cands, hv_contacts, mv_positions, policy)
    # A NULL domain can only reach Rule 3 when nothing was decided; it then forms its own group.
    winners = (
        scores.groupBy("primary_domain").agg(F.min(rank_key()).alias("best"))
        .select(F.col("best.company_id").alias("company_id")).distinct()
    )
    r3 = tag_rule(companies.join(winners, "company_id", "left_semi").select(*companies.columns), policy.rule_labels[2])
    return r1.unionByName(r2).unionByName(r3)


def domain_profile(companies: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per non-NULL domain: row counts and the facts that decide its rule. One partial aggregate."""
    home = is_home("company_country", policy)
    foreign = is_foreign("company_country", policy)
    live = is_live("company_status", policy)
    wl = _status(policy.whitelist_status)
    act = _status(policy.active_status)
    return (
        companies.filter(F.col("primary_domain").isNotNull())
        .groupBy("primary_domain")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(live).alias("n_live"),
            F.count_if(home & wl).alias("n_home_whitelist"),
            F.count_if(home & act).alias("n_home_active"),
            F.count_if(home & live).alias("n_home_live"),
            F.count_if(foreign & live).alias("n_foreign_live"),
            F.count_if(foreign & wl).alias("n_foreign_whitelist"),
            F.count_if(wl).alias("n_whitelist"),
        )
    )


def unmastered_domains(companies: DataFrame, masters: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Domains no master row carries, with the reason the rules passed them over."""
    p = domain_profile(companies, policy).join(domains_of(masters), "primary_domain", "left_anti")
    reason = (
        F.when((F.col("n_home_active") > 0) & (F.col("n_foreign_whitelist") > 0), F.lit("foreign_whitelist"))
        .when((F.col("n_home_active") > 0) & (F.col("n_foreign_live") == 0), F.lit("no_foreign_live"))
        .when((F.col("n_home_live") == 0) & (F.col("n_whitelist") == 0), F.lit("no_live_us_no_whitelist"))
        .otherwise(F.lit("other"))
    )
    return p.select(
        "primary_domain", reason.alias("reason"),
        F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_live").cast("bigint").alias("n_live"),
    )


def master_rule_summary(masters: DataFrame) -> DataFrame:
    """Rows, companies, domains and domains with several companies, per rule."""
    per_domain = (
        masters.filter(F.col("primary_domain").isNotNull())
        .groupBy("rule_name", "primary_domain")
        .agg(F.count_distinct("company_id").alias("_ids"))
        .groupBy("rule_name")
        .agg(F.count(F.lit(1)).alias("n_domains"), F.count_if(F.col("_ids") >= 2).alias("n_multi_domains"))
    )
    per_rule = masters.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("company_id").alias("n_companies")
    )
    return per_rule.join(per_domain, "rule_name", "left").select(
        "rule_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_companies").cast("bigint"),
        F.coalesce(F.col("n_domains"), F.lit(0)).cast("bigint").alias("n_domains"),
        F.coalesce(F.col("n_multi_domains"), F.lit(0)).cast("bigint").alias("n_multi_domains"),
    )


def rule3_tie_report(scores: DataFrame) -> DataFrame:
    """Rule 3 domains whose winner equals the runner-up on all four scores.

    The winner and runner-up are two partial min aggregates (the second over rows other than the
    winner), so no domain is sorted in one task.
    """
    best = scores.groupBy("primary_domain").agg(F.min(rank_key()).alias("best"), F.count(F.lit(1)).alias("_n"))
    best = best.filter(F.col("_n") >= 2).select(
        "primary_domain",
        F.col("best.company_id").alias("winner_company_id"),
        *[(-F.col(f"best.{c}")).alias(c) for c in SCORE_COLUMNS],
    )
    rest = scores.join(best.select("primary_domain", F.col("winner_company_id").alias("company_id")),
                       ["primary_domain", "company_id"], "left_anti")
    second = rest.groupBy("primary_domain").agg(F.min(rank_key()).alias("second")).select(
        "primary_domain",
        F.col("second.company_id").alias("runner_up_company_id"),
        *[(-F.col(f"second.{c}")).alias(f"_r_{c}") for c in SCORE_COLUMNS],
    )
    ties = best.join(second, "primary_domain", "inner").filter(
        F.col("hvc").eqNullSafe(F.col("_r_hvc")) & F.col("hvc_mgr_plus").eqNullSafe(F.col("_r_hvc_mgr_plus"))
        & F.col("mvc_mgr_plus").eqNullSafe(F.col("_r_mvc_mgr_plus")) & F.col("mvc").eqNullSafe(F.col("_r_mvc"))
    )
    n_tied = scores.groupBy("primary_domain", *SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("n_tied"))
    return ties.join(n_tied, ["primary_domain", *SCORE_COLUMNS], "inner").select(
        "primary_domain", "winner_company_id", "runner_up_company_id",
        *[F.col(c).cast("bigint") for c in SCORE_COLUMNS], F.col("n_tied").cast("bigint"),
    )
