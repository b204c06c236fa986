"""Corporate families and ultimate parents against brute-force versions on small made-up graphs."""

import random

from hypothesis import given, settings, strategies as st

from concordia.operators import graph
from tests.conftest import COMPANY_SCHEMA, REL_SCHEMA


def _tables(spark, edges, labels=None):
    """One company per source domain, one relation row per edge."""
    domains = sorted({a for a, _ in edges})
    ids = {d: i + 1 for i, d in enumerate(domains)}
    companies = [(ids[d], d, "US", "active", d, None, None, None, None, None, 1, None) for d in domains]
    rels = [(ids[a], b, (labels or {}).get((a, b), "parent"), "US") for a, b in edges]
    return spark.createDataFrame(companies, COMPANY_SCHEMA), spark.createDataFrame(rels, REL_SCHEMA)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in members.values() for x in m}


edge_lists = st.lists(
    st.tuples(st.sampled_from([f"d{i:02d}" for i in range(14)]), st.sampled_from([f"d{i:02d}" for i in range(14)])),
    min_size=1, max_size=25,
)


@settings(max_examples=6, deadline=None)
@given(edge_lists)
def test_families_match_union_find(spark, edges):
    companies, relations = _tables(spark, edges)
    got = {r.domain: (r.family, r.family_size) for r in graph.corporate_families(companies, relations).collect()}
    assert got == _components(edges)


def test_long_chain_resolves(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    companies, relations = _tables(spark, list(reversed(chain)))
    got = {r.domain: (r.family, r.family_size) for r in graph.corporate_families(companies, relations).collect()}
    assert set(got.values()) == {("c000", 41)}


def _brute_parents(edges):
    """Follow each domain's chosen parent until a top or a repeat."""
    support = {}
    for a, b in edges:
        if a != b:
            support[(a, b)] = support.get((a, b), 0) + 1
    chosen = {}
    for (a, b), n in support.items():
        best = chosen.get(a)
        if best is None or (-n, b) < (-support[(a, best)], best):
            chosen[a] = b
    nodes = set(chosen) | set(chosen.values())
    out = {}
    for d in nodes:
        seen, cur, depth = {d}, d, 0
        while cur in chosen:
            cur = chosen[cur]
            depth += 1
            if cur in seen:
                out[d] = (None, None, "cycle")
                break
            seen.add(cur)
        else:
            out[d] = (cur, depth, "top" if d not in chosen else "resolved")
    return out


def test_ultimate_parents_match_brute_force(spark):
    rng = random.Random(11)
    # Made-up corporate trees: a chain, a fork, a cycle, a domain naming two parents twice and once.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "b"), ("y", "x"),
             ("p", "q"), ("q", "r"), ("r", "p"), ("s", "p"),
             ("m", "n1"), ("m", "n1"), ("m", "n2")]
    edges += [(f"t{i}", f"t{i + 1}") for i in range(20)]
    rng.shuffle(edges)
    companies, relations = _tables(spark, edges)
    got = {r.domain: (r.ultimate_parent, r.depth, r.status) for r in graph.ultimate_parents(companies, relations).collect()}
    assert got == _brute_parents(edges)
    assert got["a"] == ("d", 3, "resolved") and got["p"][2] == "cycle" and got["m"] == ("n1", 1, "resolved")


def test_labels_other_than_parent_are_not_followed(spark):
    edges = [("a", "b"), ("b", "c")]
    companies, relations = _tables(spark, edges, {("b", "c"): "subsidiary"})
    got = {r.domain: r.ultimate_parent for r in graph.ultimate_parents(companies, relations).collect()}
    assert got == {"a": "b", "b": "b"}


def test_dead_ends_are_dropped_before_the_search_for_circles(spark, monkeypatch):
    searched, search = [], graph._least_reached
    monkeypatch.setattr(graph, "_least_reached", lambda edges: searched.append(edges.count()) or search(edges))
    rows_in = [("a", "b"), ("b", "a"), *((f"in{i}", "a") for i in range(30)), *(("b", f"out{i}") for i in range(30)), ("far", "in1")]
    found = graph.circles(spark.createDataFrame(rows_in, "src string, dst string")).collect()
    assert sorted(r.node for r in found) == ["a", "b"] and len({r.circle for r in found}) == 1
    assert searched and max(searched) == 2
