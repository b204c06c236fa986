"""The hand-worked harmonization case: every stage's expected rows."""

import pytest

from concordia.operators import audit, contacts, election, propagation
from tests.conftest import rows


def d(x):
    return f"{x}.example"


@pytest.fixture(scope="module")
def masters(golden):
    return election.elect_masters(golden.companies, golden.hv_contacts, golden.mv_positions).cache()


@pytest.fixture(scope="module")
def lookup(golden, masters):
    return contacts.build_contact_lookup(golden.companies, masters, golden.hv_contacts, golden.mv_positions).cache()


def test_candidate_scores_rank_mvc_mgr_plus_before_mvc(golden):
    cands = election.rule3_candidates(golden.companies)
    scores = election.candidate_scores(cands, golden.hv_contacts, golden.mv_positions)
    assert rows(scores, "company_id", "hvc", "mvc", "hvc_mgr_plus", "mvc_mgr_plus") == [(8, 1, 2, 1, 0), (9, 1, 1, 1, 1)]
    assert rows(election.rule3_winners(scores)) == [(d("c"), 9)]


def test_masters_by_rule(masters):
    assert rows(masters, "rule_name", "company_id") == [
        ("Rule - 1", 1), ("Rule - 1", 1), ("Rule - 1", 15), ("Rule - 1", 16), ("Rule - 2", 6), ("Rule - 3", 9),
    ]


def test_lookup(lookup):
    expected = [(1, 1, 0), (2, 2, 1), (5, 1, 0), (8, 1, 2), (9, 1, 1)] + [
        (i, 0, 0) for i in (3, 6, 7, 10, 15, 16, 17)
    ]
    assert rows(lookup) == sorted(expected, key=lambda t: tuple((x is None, str(x)) for x in t))
    assert audit.row_count(lookup).collect()[0].n_rows == 12


def test_duplicate_master_audit_ignores_location_columns(masters):
    assert sorted(r.company_id for r in audit.duplicate_master_audit(masters).collect()) == [15, 16]


def test_sibling_pairs(golden, masters):
    pairs = propagation.sibling_pairs(masters, golden.companies)
    assert sorted((r.master_company_id, r.company_id) for r in pairs.collect()) == [
        (1, 2), (1, 3), (6, 7), (9, 8), (9, 10), (15, 17), (16, 17),
    ]


def test_employee_count_delivery_keeps_repeats(golden, masters, lookup):
    qa = propagation.employee_count_qa(masters, golden.companies, lookup)
    out = propagation.attribute_delivery(qa, propagation.EMPLOYEE_COUNT)
    assert rows(out, "domain", "countryCode", "employee_count") == [
        (d("a"), "DE", 100), (d("c"), "DE", 60), (d("c"), "FR", 60), (d("g"), "DE", 10), (d("g"), "DE", 10),
    ]
    totals = {r.company_id: (r.hv_count, r.mv_count, r.total_count) for r in qa.collect()}
    assert totals[2] == (2, 1, 3)


def test_revenue_delivery_in_whole_units(golden, masters, lookup):
    qa = propagation.revenue_qa(masters, golden.companies, lookup)
    out = propagation.attribute_delivery(qa, propagation.REVENUE)
    assert rows(out, "domain", "countryCode", "revenue") == [
        (d("a"), "GB", 12500000), (d("b"), "DE", 500000), (d("c"), "DE", 1234568), (d("c"), "FR", 1234568),
    ]


def test_logo_delivery_skips_placeholder_masters(golden, masters, lookup):
    qa = propagation.logo_qa(masters, golden.companies, lookup)
    out = propagation.attribute_delivery(qa, propagation.LOGO)
    assert rows(out, "domain", "countryCode", "logo") == [
        (d("a"), "DE", "a.png"), (d("c"), "DE", "c9.png"), (d("c"), "FR", "c9.png"),
    ]


def test_naics_backfill_keeps_blank_codes(golden, masters):
    filled = propagation.naics_backfill(masters, golden.company_naics)
    got = {r.company_id: r.naics for r in filled.collect()}
    assert got == {1: "5112|5415", 6: None, 9: "|3341", 15: None, 16: None}


def test_naics_delivery_both_blank_settings(golden, masters, lookup):
    for drop_blank, expected in [
        (False, [(d("a"), "GB", "5112|5415"), (d("c"), "DE", "|3341"), (d("c"), "FR", "|3341")]),
        (True, [(d("a"), "GB", "5112|5415"), (d("c"), "FR", "3341")]),
    ]:
        m = propagation.naics_backfill(masters, golden.company_naics, drop_blank=drop_blank)
        qa = propagation.naics_qa(m, golden.companies, lookup, golden.company_naics)
        out = propagation.attribute_delivery(qa, propagation.NAICS)
        assert rows(out, "domain", "countryCode", "naics") == expected


def test_unmastered_domains_reasons(golden, masters):
    got = {r.primary_domain: r.reason for r in election.unmastered_domains(golden.companies, masters).collect()}
    assert got == {d("d"): "foreign_whitelist", d("e"): "no_foreign_live", d("f"): "no_live_us_no_whitelist"}


def test_master_rule_summary(masters):
    got = {r.rule_name: tuple(r)[1:] for r in election.master_rule_summary(masters).collect()}
    assert got == {"Rule - 1": (4, 3, 2, 1), "Rule - 2": (1, 1, 1, 0), "Rule - 3": (1, 1, 1, 0)}
