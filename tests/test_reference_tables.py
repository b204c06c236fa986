"""Reference records, value distribution, added relationships, master history and circles of owners against brute-force versions."""

import random
from datetime import date

from concordia.operators import graph
from concordia.plans.history import MasterHistory
from concordia.session import fresh_location
from tests.conftest import REL_SCHEMA, company, make_inputs, rows

LIVE = ("whitelist", "active")


def made_up_tables(spark):
    """Made-up companies in few domains, so that masters disagree, ids repeat and values tie."""
    draw = random.Random(5)
    companies = [
        company(draw.randint(1, 50), draw.choice(["p", "q", "r", "s", "t", None]), draw.choice(["US", "DE", "FR", "GB", "", None]), draw.choice([*LIVE, "deleted"]),
                "N", draw.choice([None, 0, 1, 2, 3]), draw.choice(["1", "1.0", "2", "x", None]), draw.choice(["a", "b", "STATIC", "", None]))
        for _ in range(200)
    ]
    hv = [(n, f"{draw.choice('pqrst')}.example", draw.choice(["US", "DE", "FR", None]), None, draw.choice(["mgr", None]), "0", "0", None) for n in range(30)]
    mv = [(n, draw.randint(1, 50), draw.choice(["vp", "staff"]), "siq") for n in range(30)]
    naics = [(draw.randint(1, 50), draw.choice(["11", "22", "", None])) for _ in range(60)]
    relations = [(draw.randint(1, 55), draw.choice(["x", "y", None]), draw.choice(["parent", "affiliate", None]), draw.choice(["US", "DE", None])) for _ in range(80)]
    inputs = make_inputs(spark, companies, hv, mv, naics, relations)
    masters = inputs.companies.filter("company_status = 'whitelist' and company_id % 3 = 0").selectExpr("*", "'Rule - 1' as rule_name")
    return companies, [c for c in companies if c[3] == "whitelist" and c[0] % 3 == 0], naics, relations, inputs, masters


def codes_of(naics, company_id):
    return "|".join(sorted({c for i, c in naics if i == company_id and c})) or None


REVENUE = {"1": 10**6, "1.0": 10**6, "2": 2 * 10**6}
ordered = lambda found: sorted(found, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_history_closes_and_reopens_series_and_takes_runs_again(spark):
    days = [date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1), date(2025, 7, 1)]
    runs = [[("a", 1), ("a", 1), ("a", 2), (None, 3)], [("a", 1)], [], [("a", 1), ("b", 9)]]
    table = lambda run: spark.createDataFrame(run, "primary_domain string, company_id bigint")
    history = MasterHistory(spark, fresh_location(spark, "history"))
    for day, run in zip(days, runs):
        history.add(table(run), day)
    want = ordered([("a", 1, days[0], days[2]), ("a", 2, days[0], days[1]), ("a", 1, days[3], None), ("b", 9, days[3], None)])
    assert rows(history.read()) == want
    history.add(table(runs[1]), days[1])
    history.add(table(runs[2]), days[2])
    assert rows(history.read()) == want
    history.add(table([]), days[3])
    assert rows(history.read()) == ordered([("a", 1, days[0], days[2]), ("a", 2, days[0], days[1])])


def reached(links, start):
    found, open_ = {start}, [start]
    while open_:
        for b in links.get(open_.pop(), ()):
            if b not in found:
                found.add(b)
                open_.append(b)
    return found


def test_cross_holdings_equal_mutual_reachability(spark):
    draw, edges = random.Random(3), []
    for graph_no in range(30):
        n = draw.randint(2, 9)
        edges += [(f"g{graph_no}-{draw.randrange(n)}", f"g{graph_no}-{draw.randrange(n)}") for _ in range(draw.randint(1, 2 * n))]
    edges += [(f"ring-{i}", f"ring-{(i + 1) % 40}") for i in range(40)] + [(f"chain-{i}", f"chain-{i + 1}") for i in range(60)] + [("chain-60", "ring-7")]
    ids = {d: i for i, d in enumerate(sorted({a for a, _ in edges}))}
    companies = [(i, d, "US", "active", d, None, None, None, None, None, 1, None) for d, i in ids.items()]
    companies.append((1000, "ring-0", "DE", "active", "second", None, None, None, None, None, 1, None))
    named = [(ids[a], b, "parent", "US") for a, b in edges]
    ignored = [(ids["ring-3"], "chain-0", "Parent", None), (ids["ring-3"], "chain-0", "subsidiary", None), (ids["ring-3"], None, "parent", None), (ids["ring-3"], "", "parent", None)]
    filings = [(1000, "ring-1", "ultimate_parent", None), (ids["ring-0"], "ring-1", "ultimate_parent", None), *ignored]
    links = {}
    for a, b in edges:
        links.setdefault(a, set()).add(b)
    reach = {d: reached(links, d) for d in {x for e in edges for x in e}}
    group = {d: sorted(x for x in reach[d] if d in reach[x]) for d in reach}
    want = [(a, b, group[a][0], len(group[a]), 2 if (a, b) == ("ring-0", "ring-1") else 1) for a, b in set(edges) if a != b and b in group[a]]
    tables = make_inputs(spark, companies, relations=named)
    got = graph.cross_holdings(tables.companies, tables.company_relations, spark.createDataFrame(filings, REL_SCHEMA))
    assert rows(got) == ordered(want) and len(want) > 80


def test_no_circles_without_links(spark):
    tables = make_inputs(spark, relations=[])
    assert graph.cross_holdings(tables.companies, tables.company_relations).count() == 0
