"""Runnable jobs: each takes a SparkSession and the folder holding the five input tables and
returns the job's result as a DataFrame.

Jobs that save tables write them below a fresh folder inside the session's shared checkpoint
folder and return what they read back, so the result reflects what was really stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY
from concordia.operators import audit, contacts, election, graph, harmonize, propagation, relationships
from concordia.plans import pipeline
from concordia.plans.history import MasterHistory
from concordia.plans.tables import CatalogStore, KeyedFolder, TableExistsError
from concordia.session import configure, cut_lineage, fresh_location
from concordia.sources.inputs import Inputs, load_inputs, read_table, schema_report
from concordia.streaming import contacts as streams

P = DEFAULT_POLICY


def _inputs(spark: SparkSession, source_dir: str) -> Inputs:
    configure(spark)
    return load_inputs(spark, source_dir)


def _masters(i: Inputs) -> DataFrame:
    """The elected masters, checkpointed: most jobs read them several times."""
    return cut_lineage(election.elect_masters(i.companies, i.hv_contacts, i.mv_positions, P))


def _scope(i: Inputs, masters: DataFrame | None = None) -> DataFrame:
    return contacts.company_scope(i.companies, _masters(i) if masters is None else masters, P)


def _lookup(i: Inputs, masters: DataFrame | None = None) -> DataFrame:
    m = _masters(i) if masters is None else masters
    return contacts.build_contact_lookup(i.companies, m, i.hv_contacts, i.mv_positions, P)


def _masters_naics(i: Inputs, masters: DataFrame | None = None, drop_blank: bool = False) -> DataFrame:
    m = _masters(i) if masters is None else masters
    return propagation.naics_backfill(m, i.company_naics, drop_blank, P)


def _qa(i: Inputs, attr: str, masters: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    m = _masters(i) if masters is None else masters
    lk = cut_lineage(_lookup(i, m)) if lookup is None else lookup
    if attr == "naics":
        return propagation.naics_qa(_masters_naics(i, m), i.companies, lk, i.company_naics, P)
    return propagation.attribute_qa(m, i.companies, lk, propagation.SPECS[attr], P)


def _corrections(i: Inputs, attr: str, masters: DataFrame | None = None) -> DataFrame:
    """The QA rows without contact counts, for jobs that return none: contacts are read for the election only.

    Every corrected record is live and in a master's domain, so the lookup would hold them all.
    """
    m = _masters(i) if masters is None else masters
    if attr != "naics":
        return propagation.attribute_corrections(m, i.companies, propagation.SPECS[attr], P)
    codes = propagation.sibling_code_lists(i.company_naics, P)
    return propagation.attribute_corrections(_masters_naics(i, m), i.companies, propagation.NAICS, P, codes)


def _distinct_deliveries(i: Inputs, attributes: list[str], drop_blank: bool = False) -> dict[str, DataFrame]:
    """The distinct ingestion rows by attribute, found without master-sibling pairs."""
    m = _masters(i)
    rows = {}
    for spec in map(propagation.SPECS.get, attributes):
        codes = spec is propagation.NAICS
        rows[spec.delivery_column] = propagation.distinct_delivery(
            _masters_naics(i, m, drop_blank) if codes else m, i.companies, spec, P, propagation.sibling_code_lists(i.company_naics, P) if codes else None
        )
    return rows


def _as_of(i: Inputs, cutoff: datetime) -> Inputs:
    """The inputs without the companies, contacts and positions that changed at `cutoff` or later."""
    old = lambda df: df.filter(F.col("updated_at").isNull() | (F.col("updated_at") < F.lit(cutoff)))
    return replace(i, companies=old(i.companies), hv_contacts=old(i.hv_contacts), mv_positions=old(i.mv_positions))


def _all_corrections(i: Inputs, masters: DataFrame | None = None) -> dict[str, DataFrame]:
    m = _masters(i) if masters is None else masters
    return {a: _corrections(i, a, m) for a in ("employee_count", "revenue", "logo_url", "naics")}


def _catalog(spark: SparkSession, label: str) -> CatalogStore:
    return CatalogStore.fresh(spark, fresh_location(spark, label))


# Master election -------------------------------------------------------------------------------

def master_rule1(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.master_rule1(_inputs(spark, source_dir).companies, P)


def foreign_active_only_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.foreign_active_only_domains(_inputs(spark, source_dir).companies, P)


def master_rule2(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.master_rule2(_inputs(spark, source_dir).companies, None, P)


def rule3_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.rule3_candidates(_inputs(spark, source_dir).companies, None, P)


def candidate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return election.candidate_scores(election.rule3_candidates(i.companies, None, P), i.hv_contacts, i.mv_positions, P)


def master_rule3(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return election.master_rule3(i.companies, candidate_scores(spark, source_dir), P)


def masters_literal_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return election.masters_literal_not_in(i.companies, i.hv_contacts, i.mv_positions, P)


def exclude_keys_null_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _inputs(spark, source_dir).companies
    return election.exclude_keys(c, election.master_rule1(c, P), "primary_domain", null_aware=True)


def unmastered_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return election.unmastered_domains(i.companies, _masters(i), P)


def master_rule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.master_rule_summary(_masters(_inputs(spark, source_dir)))


def rule3_tie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return election.rule3_tie_report(candidate_scores(spark, source_dir))


def masters_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masters written rule by rule into a saved table, the scoring staging table dropped."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "masters_table_build")
    pipeline.build_masters(store, i, policy=P)
    return store.read("masters")


RUN_DATES = (date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1), date(2025, 7, 1))


def master_history_build(spark: SparkSession, source_dir: str, run_dates: tuple[date, ...] = RUN_DATES) -> DataFrame:
    """The history of masters: each run elects from the records changed before its date (UTC), the last one from all."""
    i = _inputs(spark, source_dir)
    history = MasterHistory(spark, fresh_location(spark, "master_history"))
    *earlier, last = sorted(run_dates)
    for day in earlier:
        history.add(_masters(_as_of(i, datetime.combine(day, time(), timezone.utc))), day)
    history.add(_masters(i), last)
    return history.read()


# Contact counts and audits ---------------------------------------------------------------------

def company_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scope(_inputs(spark, source_dir))


def hv_contact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return contacts.hv_contact_counts(_scope(i), i.hv_contacts, P)


def mv_contact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return contacts.mv_contact_counts(_scope(i), i.mv_positions, P)


def contact_lookup_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lookup built through staging tables for scope and counts, which are then dropped."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "contact_lookup_build")
    _build_lookup_with_staging(store, i)
    return store.read("lookup")


def _build_lookup_with_staging(store: CatalogStore, i: Inputs) -> None:
    store.create(_scope(i), "scope")
    scope = store.read("scope")
    store.create(contacts.hv_contact_counts(scope, i.hv_contacts, P), "hv_counts")
    store.create(contacts.mv_contact_counts(scope, i.mv_positions, P), "mv_counts")
    store.create(contacts.contact_lookup(scope, store.read("hv_counts"), store.read("mv_counts")), "lookup")
    for staging in ("scope", "hv_counts", "mv_counts"):
        store.drop(staging)


def lookup_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.row_count(_lookup(_inputs(spark, source_dir)))


def approx_contact_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return contacts.approx_contact_lookup(_scope(i), i.hv_contacts, i.mv_positions, P)


def contact_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return contacts.contact_count_quantiles(_lookup(_inputs(spark, source_dir)))


def duplicate_master_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.duplicate_master_audit(_masters(_inputs(spark, source_dir)), P, limit=1000)


# Attribute propagation -------------------------------------------------------------------------

def sibling_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return propagation.sibling_pairs(_masters(i), i.companies, P)


def employee_count_qa(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa(_inputs(spark, source_dir), "employee_count")


def revenue_qa(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa(_inputs(spark, source_dir), "revenue")


def logo_qa(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa(_inputs(spark, source_dir), "logo_url")


def naics_qa(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa(_inputs(spark, source_dir), "naics")


def _qa_then_delivery(spark: SparkSession, source_dir: str, attr: str, stage: str) -> DataFrame:
    """Save the QA file, then the ingestion file derived from the saved QA file."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, f"{stage}_delivery")
    spec = propagation.SPECS[attr]
    store.create(_qa(i, attr), f"{stage}_qa")
    store.create(propagation.attribute_delivery(store.read(f"{stage}_qa"), spec), f"{stage}_delivery")
    out = store.read(f"{stage}_delivery")
    return out.orderBy(*out.columns) if spec.sort_delivery else out


def employee_count_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa_then_delivery(spark, source_dir, "employee_count", "employee_count")


def revenue_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa_then_delivery(spark, source_dir, "revenue", "revenue")


def naics_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _qa_then_delivery(spark, source_dir, "naics", "naics")


def logo_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logo ingestion rows, saved as a table that replaces any earlier one of that name."""
    store = _catalog(spark, "logo_delivery")
    store.replace(_distinct_deliveries(_inputs(spark, source_dir), ["logo_url"])["logo"], "logo_delivery")
    out = store.read("logo_delivery")
    return out.orderBy(*out.columns)


def naics_delivery_drop_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_deliveries(_inputs(spark, source_dir), ["naics"], drop_blank=True)["naics"]


def stored_qa_redelivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee-count ingestion rows read from a saved QA table only."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "stored_qa_redelivery")
    store.create(_qa(i, "employee_count"), "employee_count_qa")
    return propagation.delivery_from_stored_qa(store.read("employee_count_qa"))


def revenue_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.revenue_normalized(_inputs(spark, source_dir).companies, P)


def revenue_equal_after_rounding(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.revenue_equal_after_rounding(_corrections(_inputs(spark, source_dir), "revenue"))


def naics_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return propagation.naics_rollup(_inputs(spark, source_dir).company_naics, False, P)


def naics_backfill_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved masters with an empty `naics` column, then filled by an update-only merge of the parts that change."""
    i = _inputs(spark, source_dir)
    masters = KeyedFolder(spark, fresh_location(spark, "naics_backfill_merge"), "company_id")
    masters.write(propagation.add_column(_masters(i), "naics", "string"))
    masters.merge_fill_nulls(propagation.naics_rollup(i.company_naics, False, P), "naics")
    return masters.read()


def naics_merge_ambiguity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return propagation.naics_merge_ambiguity(_masters(i), i.company_naics)


def add_column_null(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "add_column_null")
    store.create(_masters(i), "masters")
    store.add_column("masters", "naics", "string")
    return store.read("masters")


def sibling_correction_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.sibling_correction_matrix(_all_corrections(_inputs(spark, source_dir)))


def conflicting_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.conflicting_corrections(_all_corrections(_inputs(spark, source_dir)))


def corrections_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    qa = _all_corrections(_inputs(spark, source_dir))
    names = {"employee_count": "employee_count", "revenue": "revenue", "logo_url": "logo", "naics": "naics"}
    deliveries = {names[a]: propagation.attribute_delivery(q, propagation.SPECS[a]) for a, q in qa.items()}
    return audit.corrections_by_country(deliveries)


def domain_consistency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    m = _masters(i)
    return audit.domain_consistency_summary(m, _scope(i, m), _all_corrections(i, m))


def sibling_pair_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return audit.sibling_pair_fanout(_masters(i), i.companies, top=100, policy=P)


def qa_spot_check_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return audit.sample_domains(_qa(_inputs(spark, source_dir), "employee_count"), fraction, seed)


def harmonized_companies_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company table with the values its masters agree on, saved beside a review table of those they disagree on."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "harmonized_companies_build")
    rows = cut_lineage(harmonize.harmonize_companies(i.companies, cut_lineage(_masters_naics(i)), i.company_naics, P))
    store.create(rows.drop("conflicts"), "companies_harmonized")
    store.create(harmonize.harmonization_review(rows), "harmonization_review")
    return store.read("companies_harmonized")


def domain_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One saved reference record per mastered domain, from the best of its masters with a usable value."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "domain_golden_records")
    store.create(harmonize.reference_records(_masters_naics(i), i.hv_contacts, i.mv_positions, P), "reference_records")
    return store.read("reference_records")


def sibling_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return harmonize.value_distribution(i.companies, _masters(i), i.company_naics, P)


def quarterly_delivery_changes(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """This quarter's ingestion rows against those that the records changed before `cutoff` would have given."""
    now = _inputs(spark, source_dir)
    return audit.delivery_changes(*[_distinct_deliveries(i, list(propagation.SPECS)) for i in (now, _as_of(now, cutoff))])


# Data quality ----------------------------------------------------------------------------------

def revenue_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with unreadable revenue, written to a side table and read back."""
    store = _catalog(spark, "revenue_parse_quarantine")
    store.create(audit.revenue_parse_quarantine(_inputs(spark, source_dir).companies), "revenue_quarantine")
    return store.read("revenue_quarantine")


def company_key_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that cannot be placed, written to a side table and read back."""
    store = _catalog(spark, "company_key_quarantine")
    store.create(audit.company_key_quarantine(_inputs(spark, source_dir).companies, P), "company_quarantine")
    return store.read("company_quarantine")


def domain_text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return audit.domain_text_variants(i.companies, i.hv_contacts)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return audit.orphan_references(i.companies, {
        "mv_positions": i.mv_positions, "company_naics": i.company_naics, "company_relations": i.company_relations,
    })


def unmatched_contact_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return audit.unmatched_contact_domains(i.companies, i.hv_contacts)


def source_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_report(_inputs(spark, source_dir).as_dict())


# Relationships ---------------------------------------------------------------------------------

def _edges(i: Inputs, masters: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    m = _masters(i) if masters is None else masters
    return (
        relationships.master_relationships(m, i.companies, i.company_relations, policy=P),
        relationships.sibling_relationships(m, i.companies, i.company_relations, P),
    )


def master_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master edges, saved as the master edge table and read back."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "master_relationships")
    store.create(_edges(i)[0], "master_edges")
    return store.read("master_edges")


def master_relationships_edge_country(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return relationships.master_relationships(_masters(i), i.companies, i.company_relations, "edge", P)


def sibling_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sibling edges, saved by creating or replacing the sibling edge table."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "sibling_relationships")
    store.replace(_edges(i)[1], "sibling_edges")
    return store.read("sibling_edges")


def relationship_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return relationships.relationship_diff(*_edges(_inputs(spark, source_dir)))


def relationship_mismatch_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return relationships.relationship_mismatch_keys(*_edges(_inputs(spark, source_dir)))


def relationship_gap_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return relationships.relationship_gap_summary(relationships.relationship_diff(*_edges(_inputs(spark, source_dir))))


def _relationship_delivery(spark: SparkSession, source_dir: str, changed_only: bool) -> DataFrame:
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "relationship_delivery")
    m, s = _edges(i)
    store.create(m, "master_edges")
    store.replace(s, "sibling_edges")
    m, s = store.read("master_edges"), store.read("sibling_edges")
    keys = relationships.relationship_mismatch_keys(m, s)
    deliver = relationships.relationship_delivery_changed if changed_only else relationships.relationship_delivery
    store.create(deliver(m, keys, limit=None), "relationship_delivery")
    return store.read("relationship_delivery").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("domain", "countryCode", "relationship_company_domain",
                                                 "relationship", "relationship_country")]
    )


def relationship_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _relationship_delivery(spark, source_dir, changed_only=False)


def relationship_delivery_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _relationship_delivery(spark, source_dir, changed_only=True)


def harmonized_relationships_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The relationship table with the masters' edges added to their siblings, saved as a new table."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "harmonized_relationships_build")
    store.create(relationships.harmonize_relationships(_masters(i), i.companies, i.company_relations, P), "relations_harmonized")
    return store.read("relations_harmonized")


def corporate_family_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return graph.corporate_families(i.companies, i.company_relations)


def corporate_family_groups_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return graph.ownership_families(i.companies, i.company_relations)


def ultimate_parent_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return graph.ultimate_parents(i.companies, i.company_relations)


def cross_holding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent links that form circles, over the relationship table and the ownership filings."""
    i = _inputs(spark, source_dir)
    return graph.cross_holdings(i.companies, i.company_relations, read_table(spark, source_dir, "ownership_filings"))


# Table operations ------------------------------------------------------------------------------

def table_create_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 1 masters saved as a new table; a second save to the same name is refused."""
    store = _catalog(spark, "table_create_once")
    rule1 = election.master_rule1(_inputs(spark, source_dir).companies, P)
    store.create(rule1, "masters")
    try:
        store.create(rule1, "masters")
    except TableExistsError:
        pass
    else:
        raise RuntimeError("saving over an existing table was not refused")
    return store.read("masters")


def table_append_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 2 rows, computed from the saved Rule 1 table itself, appended to it by position."""
    c = _inputs(spark, source_dir).companies
    store = _catalog(spark, "table_append_by_position")
    store.create(election.master_rule1(c, P), "masters")
    store.append(election.master_rule2(c, store.read("masters"), P), "masters")
    return store.read("masters")


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logo delivery table written twice with create-or-replace: one copy remains."""
    store = _catalog(spark, "table_replace")
    rows = _distinct_deliveries(_inputs(spark, source_dir), ["logo_url"])["logo"]
    store.replace(rows, "logo_delivery")
    store.replace(rows, "logo_delivery")
    return store.read("logo_delivery")


def table_drop_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables left in the schema after the staged lookup build, and the lookup's row count."""
    i = _inputs(spark, source_dir)
    store = _catalog(spark, "table_drop_staging")
    _build_lookup_with_staging(store, i)
    left = len(store.tables())
    return store.read("lookup").agg(F.count(F.lit(1)).cast("bigint").alias("n_lookup_rows")).select(
        F.lit(left).cast("bigint").alias("n_tables_left"), "n_lookup_rows"
    )


# Streams ---------------------------------------------------------------------------------------

def _streamed(spark: SparkSession, source_dir: str, table: str, start: Callable, *key: str) -> str:
    """Run a stream over one input until it has caught up, compact what it stored, and return the place of its table."""
    location = fresh_location(spark, f"{table}_stream")
    schema = getattr(_inputs(spark, source_dir), table).schema
    rows = streams.file_stream(spark, source_dir.rstrip("/"), f"{table}.parquet", schema)
    start(rows, f"{location}/table", f"{location}/_checkpoint").awaitTermination()
    streams.compact(spark, f"{location}/table", *key)
    return f"{location}/table"


def hv_contact_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """hv counts from the contact export read as a stream; companies are joined to what it stored."""
    path = _streamed(spark, source_dir, "hv_contacts", streams.contact_places_stream, *streams.PLACE)
    return streams.hv_counts(spark, path, cut_lineage(_scope(_inputs(spark, source_dir))), P)


def mv_contact_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """mv counts from positions read as a stream; companies are joined to what it stored."""
    path = _streamed(spark, source_dir, "mv_positions", streams.company_people_stream, *streams.PERSON)
    return streams.mv_counts(spark, path, cut_lineage(_scope(_inputs(spark, source_dir))))


def contact_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of current contact versions, one row per contact, merged from the contact export read as a stream."""
    path = _streamed(spark, source_dir, "hv_contacts", streams.latest_contact_stream, "contactid")
    return streams.current_state(spark, path, "contactid").select("contactid", *streams.CONTACT_VERSION_FIELDS, "updated_at")


# The whole run ---------------------------------------------------------------------------------

def quarterly_harmonization_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly run into a fresh output folder; (stage, n_rows) per written stage."""
    i = _inputs(spark, source_dir)
    return pipeline.run_quarterly(spark, i, fresh_location(spark, "quarterly_run"), P)

