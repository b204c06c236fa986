"""Properties of the election and the corrections on random small inputs."""

from hypothesis import HealthCheck, given, settings, strategies as st

from concordia.operators import contacts, election, propagation
from tests.conftest import make_inputs

DOMAINS = ["a.example", "b.example", "c.example", ""]
COUNTRIES = ["US", "DE", "GB", None, ""]
STATUSES = ["whitelist", "active", "inactive", "Active"]

record = st.tuples(
    st.sampled_from(DOMAINS), st.sampled_from(COUNTRIES), st.sampled_from(STATUSES),
    st.sampled_from([None, 0, 10, 20]), st.sampled_from([None, "0", "1.5", "1.50", "2", "n/a"]),
    st.sampled_from([None, "", "x.png", "y.png", "Static/z.png"]),
)
contact = st.tuples(st.integers(100, 112), st.sampled_from(DOMAINS), st.sampled_from(COUNTRIES),
                    st.sampled_from(["mgr", "staff", None]))


def _companies(records):
    # One domain per id: every row is its own company.
    return [(i + 1, d, c, s, f"N{i}", e, r, logo, None, None, 1, None) for i, (d, c, s, e, r, logo) in enumerate(records)]


def _hv(cs):
    return [(cid, d, c, None, lvl, "0", "0", None) for cid, d, c, lvl in cs]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(record, min_size=1, max_size=14), st.lists(contact, max_size=10))
def test_one_rule_per_domain_and_one_rule3_winner(spark, records, cs):
    i = make_inputs(spark, companies=_companies(records), hv=_hv(cs), mv=[], naics=[], relations=[])
    masters = election.elect_masters(i.companies, i.hv_contacts, i.mv_positions).collect()
    rules, rule3_ids = {}, {}
    for m in masters:
        if m.primary_domain is None:
            continue
        rules.setdefault(m.primary_domain, set()).add(m.rule_name)
        if m.rule_name == "Rule - 3":
            rule3_ids.setdefault(m.primary_domain, set()).add(m.company_id)
    assert all(len(r) == 1 for r in rules.values())
    assert all(len(ids) == 1 for ids in rule3_ids.values())


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(record, min_size=2, max_size=12))
def test_copying_master_values_leaves_nothing_to_correct(spark, records):
    rows = _companies(records)
    i = make_inputs(spark, companies=rows, hv=[], mv=[], naics=[], relations=[])
    masters = election.elect_masters(i.companies, i.hv_contacts, i.mv_positions)
    by_domain = {}
    for m in masters.collect():
        by_domain.setdefault(m.primary_domain, []).append(m)
    single = {d: ms[0] for d, ms in by_domain.items() if len(ms) == 1}
    lookup = contacts.build_contact_lookup(i.companies, masters, i.hv_contacts, i.mv_positions)
    fixed = {r[0]: list(r) for r in rows}
    for spec, column in [(propagation.EMPLOYEE_COUNT, 5), (propagation.REVENUE, 6), (propagation.LOGO, 7)]:
        for q in propagation.attribute_qa(masters, i.companies, lookup, spec).collect():
            if q.primary_domain in single:
                fixed[q.company_id][column] = rows[q.master_company_id - 1][column]
    j = make_inputs(spark, companies=[tuple(v) for v in fixed.values()], hv=[], mv=[], naics=[], relations=[])
    masters2 = election.elect_masters(j.companies, j.hv_contacts, j.mv_positions)
    lookup2 = contacts.build_contact_lookup(j.companies, masters2, j.hv_contacts, j.mv_positions)
    for spec in (propagation.EMPLOYEE_COUNT, propagation.REVENUE, propagation.LOGO):
        left = [q for q in propagation.attribute_qa(masters2, j.companies, lookup2, spec).collect()
                if q.primary_domain in single]
        assert left == []
