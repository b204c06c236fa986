"""One change to the hand-worked case per test."""

from pyspark.sql.utils import AnalysisException
import pytest

from concordia.operators import audit, contacts, election, propagation
from tests.conftest import GOLDEN_COMPANIES, GOLDEN_MV, GOLDEN_RELATIONS, company, make_inputs, rows


def masters_of(i):
    return election.elect_masters(i.companies, i.hv_contacts, i.mv_positions)


def ids_by_rule(m):
    return sorted({(r.rule_name, r.company_id) for r in m.collect()})


def test_null_domain_master_blocks_nothing_but_literal_not_in_loses_rules_2_and_3(spark):
    i = make_inputs(spark, companies=GOLDEN_COMPANIES + [company(30, None, "US", "whitelist", "N")])
    got = ids_by_rule(masters_of(i))
    assert ("Rule - 1", 30) in got and ("Rule - 2", 6) in got and ("Rule - 3", 9) in got
    literal = ids_by_rule(election.masters_literal_not_in(i.companies, i.hv_contacts, i.mv_positions))
    assert {rule for rule, _ in literal} == {"Rule - 1"}


def test_null_country_neither_enables_nor_blocks_rule2(spark):
    changed = [company(12, "d", None, "whitelist", "D-DE", 2) if r[0] == 12 else r for r in GOLDEN_COMPANIES]
    i = make_inputs(spark, companies=changed + [company(18, "d", "FR", "active", "D-FR")])
    assert ("Rule - 2", 11) in ids_by_rule(masters_of(i))


def test_tied_scores_fall_back_to_company_id(spark):
    i = make_inputs(spark, mv=[r for r in GOLDEN_MV if r[0] not in (203, 204, 205)])
    assert ("Rule - 3", 8) in ids_by_rule(masters_of(i))
    scores = election.candidate_scores(election.rule3_candidates(i.companies), i.hv_contacts, i.mv_positions)
    tie = election.rule3_tie_report(scores).collect()
    assert [(r.winner_company_id, r.runner_up_company_id, r.n_tied) for r in tie] == [(8, 9, 2)]


def test_rule3_winner_brings_all_its_rows_and_merge_ambiguity_is_reported(spark):
    i = make_inputs(spark, companies=GOLDEN_COMPANIES + [company(9, "c", "GB", "inactive", "C-GB", 60, location=2)])
    m = masters_of(i)
    assert sorted(r.company_status for r in m.collect() if r.company_id == 9) == ["inactive", "whitelist"]
    amb = propagation.naics_merge_ambiguity(m, i.company_naics).collect()
    assert [(r.company_id, r.n_keys, r.n_rows) for r in amb] == [(9, 2, 2)]


def test_merge_raises_on_several_source_rows(spark, golden):
    target = spark.createDataFrame([(1, None)], "company_id bigint, naics string")
    source = spark.createDataFrame([(1, "a"), (1, "b")], "company_id bigint, naics string")
    with pytest.raises(Exception):
        propagation.merge_fill_nulls(target, source, "company_id", "naics").collect()


def _revenue_rows(spark, changed):
    i = make_inputs(spark, companies=changed)
    m = masters_of(i)
    lk = contacts.build_contact_lookup(i.companies, m, i.hv_contacts, i.mv_positions)
    return propagation.revenue_qa(m, i.companies, lk)


def test_revenue_equal_decimals_are_not_corrections(spark):
    changed = [company(2, "a", "DE", "active", "A-DE", 40, "12.50") if r[0] == 2 else r for r in GOLDEN_COMPANIES]
    qa = _revenue_rows(spark, changed)
    assert not [r for r in qa.collect() if r.company_id == 2]


def test_revenue_compared_before_rounding(spark):
    changed = [company(2, "a", "DE", "active", "A-DE", 40, "12.5000001") if r[0] == 2 else r for r in GOLDEN_COMPANIES]
    qa = _revenue_rows(spark, changed)
    got = [(r.old_revenue, r.new_revenue) for r in qa.collect() if r.company_id == 2]
    assert got == [(12500000, 12500000)]
    assert audit.revenue_equal_after_rounding(qa).count() == 1


def test_unreadable_master_revenue_is_unknown(spark):
    changed = [
        company(1, "a", "US", "whitelist", "A-US", 100, "n/a", "a.png", r[10]) if r[0] == 1 else r
        for r in GOLDEN_COMPANIES
    ]
    qa = _revenue_rows(spark, changed)
    assert not [r for r in qa.collect() if r.primary_domain == "a.example"]


def test_revenue_text_forms(spark):
    texts = ["12.5", "12.50", " 7.5 ", "1.2e3", "0", "0.0", "", "  ", "n/a", "1d", "0x1p3", "1e999", None, "-2.5"]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "company_id bigint, location_id bigint, actual_revenue string")
    got = {r.actual_revenue: r.revenue for r in audit.revenue_normalized(df).collect()}
    assert got["12.5"] == got["12.50"] == 12500000
    assert got[" 7.5 "] == 7500000 and got["1.2e3"] == 1200000000 and got["-2.5"] == -2500000
    assert all(got[t] is None for t in ["0", "0.0", "", "  ", "n/a", "1d", "0x1p3", "1e999", None])
    problems = {r.actual_revenue: r.problem for r in audit.revenue_parse_quarantine(df).collect()}
    assert problems == {"": "blank", "  ": "blank", "n/a": "unparsable", "1d": "unparsable",
                        "0x1p3": "unparsable", "1e999": "unparsable"}


def test_exclude_keys_null_aware_semantics(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    with_null = spark.createDataFrame([("x",), (None,)], "k string")
    plain = spark.createDataFrame([("x",)], "k string")
    assert election.exclude_keys(df, empty, "k", null_aware=True).count() == 3
    assert election.exclude_keys(df, with_null, "k", null_aware=True).count() == 0
    assert rows(election.exclude_keys(df, plain, "k", null_aware=True)) == [("y",)]
    assert rows(election.exclude_keys(df, with_null, "k")) == [("y",), (None,)]


def test_empty_inputs_give_empty_outputs_with_schema(spark):
    i = make_inputs(spark, companies=[], hv=[], mv=[], naics=[], relations=[])
    m = masters_of(i)
    lk = contacts.build_contact_lookup(i.companies, m, i.hv_contacts, i.mv_positions)
    assert m.count() == 0 and len(m.columns) == 13
    assert audit.row_count(lk).collect()[0].n_rows == 0
    qa = propagation.employee_count_qa(m, i.companies, lk)
    assert qa.count() == 0 and len(qa.columns) == 15
    assert contacts.contact_count_quantiles(lk).count() == 0
