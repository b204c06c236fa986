"""Corporate structure across domains: families (connected components), ultimate parents and circles of owners.

All are iterative DataFrame jobs. Each iteration is a few aggregates and joins; the loop on the
driver only decides whether to go on, from one count per iteration, and every iteration's result is
checkpointed to the shared folder so lineage stays short.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.session import checkpoint_round, cut_lineage


def domain_edges(companies: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct (src, dst) domain pairs joined by a relationship edge, any label.

    The source is the primary domain of every company record of the edge's company id; NULL and
    empty domains on either end are left out.
    """
    ids = (
        companies.filter(F.col("primary_domain").isNotNull() & (F.col("primary_domain") != F.lit("")))
        .select("company_id", F.col("primary_domain").alias("src"))
        .distinct()
    )
    targets = (
        relations.filter(F.col("relationship_company_domain").isNotNull()
                         & (F.col("relationship_company_domain") != F.lit("")))
        .select("company_id", F.col("relationship_company_domain").alias("dst"))
        .distinct()
    )
    return ids.join(targets, "company_id", "inner").select("src", "dst").distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self loops removed, each once."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    # Saved before it is joined, so that Spark can split the edges of a hub.
    m = checkpoint_round(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u", "inner")
    return _normalise(out.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = checkpoint_round(e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")))
    leaves = e.join(m.withColumnRenamed("u", "hi"), "hi", "inner").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(leaves.unionByName(centres))


def _same_edges(x: DataFrame, y: DataFrame) -> bool:
    return x.join(y, ["hi", "lo"], "left_anti").isEmpty() and y.join(x, ["hi", "lo"], "left_anti").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) with component the smallest node of its connected component.

    Alternating large-star and small-star (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until the edge set stops changing; it converges in O(log^2 n) rounds and every
    step is an aggregate plus a join, so a hub node is combined map-side rather than collected.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    e = checkpoint_round(_normalise(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    for _ in range(max_rounds):
        nxt = checkpoint_round(_small_star(_large_star(e)))
        if _same_edges(e, nxt):
            e = nxt
            break
        e = nxt
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every component is a star around its smallest node.
    pointer = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return nodes.join(pointer, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def corporate_families(companies: DataFrame, relations: DataFrame) -> DataFrame:
    """Every domain in an edge with its family (smallest domain of its component) and family size."""
    cc = connected_components(domain_edges(companies, relations))
    sizes = checkpoint_round(cc.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("family_size")))
    return cc.join(sizes, "component", "inner").select(
        F.col("node").alias("domain"), F.col("component").alias("family"), "family_size"
    )


OWNERSHIP_LABELS = ("parent", "ultimate_parent", "subsidiary")


def ownership_families(companies: DataFrame, relations: DataFrame) -> DataFrame:
    """`corporate_families` over ownership edges only: affiliates, joint ventures and labels spelled otherwise join nothing."""
    return corporate_families(companies, relations.filter(F.col("relationship").isin(*OWNERSHIP_LABELS)))


PARENT_LABELS = ("parent", "ultimate_parent")


def parent_edges(companies: DataFrame, relations: DataFrame) -> DataFrame:
    """(domain, parent, support): the parent domain each domain names, by the number of its company
    records naming it. Labels are read without regard to case or surrounding spaces."""
    label = F.lower(F.trim(F.col("relationship")))
    rel = relations.filter(
        label.isin(*PARENT_LABELS) & F.col("relationship_company_domain").isNotNull()
        & (F.col("relationship_company_domain") != F.lit(""))
    ).select("company_id", F.col("relationship_company_domain").alias("parent"))
    comp = companies.filter(F.col("primary_domain").isNotNull() & (F.col("primary_domain") != F.lit(""))).select(
        "company_id", F.col("primary_domain").alias("domain")
    )
    return (
        comp.join(rel, "company_id", "inner")
        .filter(F.col("domain") != F.col("parent"))
        .groupBy("domain", "parent")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def ultimate_parents(companies: DataFrame, relations: DataFrame) -> DataFrame:
    """Each domain of the parent graph with its top-most parent.

    A domain naming several parents follows the best supported one (ties: the smallest domain).
    Pointer jumping doubles the followed distance each round, so a chain of length L resolves in
    about log2(L) rounds. Domains that reach a cycle instead of a top get status 'cycle' and no
    ultimate parent. Columns: domain, parent, ultimate_parent, depth, status ('top', 'resolved', 'cycle').
    """
    edges = parent_edges(companies, relations)
    chosen = (
        edges.groupBy("domain")
        .agg(F.min(F.struct((-F.col("support")).alias("s"), F.col("parent").alias("p"))).alias("best"))
        .select("domain", F.col("best.p").alias("parent"))
    )
    nodes = chosen.select("domain").unionByName(chosen.select(F.col("parent").alias("domain"))).distinct()
    ptr = nodes.join(chosen, "domain", "left").select(
        "domain", "parent",
        F.coalesce(F.col("parent"), F.col("domain")).alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("depth"),
    )
    ptr = checkpoint_round(ptr)
    n = ptr.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = ptr.select(F.col("domain").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("depth").alias("depth2"))
        nxt = ptr.join(hop, "ptr", "left").select(
            "domain", "parent",
            F.coalesce(F.col("ptr2"), F.col("ptr")).alias("ptr"),
            (F.col("depth") + F.when(F.col("ptr2") == F.col("ptr"), F.lit(0)).otherwise(F.coalesce(F.col("depth2"), F.lit(0)))).alias("depth"),
            (F.col("ptr2") != F.col("ptr")).alias("_moved"),
        )
        nxt = checkpoint_round(nxt)
        moved = nxt.filter(F.col("_moved")).limit(1).count()
        ptr = nxt.drop("_moved")
        if moved == 0:
            break
    # A resolved domain points at a top, whose own pointer is itself.
    tops = ptr.filter(F.col("parent").isNull()).select(F.col("domain").alias("ptr"), F.lit(True).alias("_top"))
    out = ptr.join(tops, "ptr", "left")
    status = (
        F.when(F.col("parent").isNull(), F.lit("top"))
        .when(F.col("_top"), F.lit("resolved"))
        .otherwise(F.lit("cycle"))
    )
    return out.select(
        "domain", "parent",
        F.when(F.col("_top"), F.col("ptr")).alias("ultimate_parent"),
        F.when(F.col("_top"), F.col("depth")).cast("bigint").alias("depth"),
        status.alias("status"),
    )


def _least_reached(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest node that each node reaches along the edges (src, dst), itself included.

    Each round looks at the next nodes and at what the smallest node found so far has found itself. With nodes in random order
    the distance looked at grows by a factor per round, so a long chain takes few rounds.
    """
    found = cut_lineage(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("least", F.col("node")))
    while True:
        ahead = edges.join(found.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(F.min("least").alias("ahead"))
        beyond = found.select(F.col("node").alias("least"), F.col("least").alias("beyond"))
        least = F.least("beyond", "ahead")  # a missing one is passed over
        found = cut_lineage(found.join(beyond, "least").join(ahead, "node", "left").select("node", least.alias("least"), (least != F.col("least")).alias("moved")))
        if found.filter("moved").isEmpty():
            return found.select("node", "least")


def _without_ends(edges: DataFrame) -> DataFrame:
    """The edges (src, dst) without those that start where none ends or end where none starts, as no circle holds them.

    This is repeated as long as it takes away a fifth of the edges. The rest of a long chain is left to the caller.
    """
    size = edges.count()
    while size:
        sources, targets = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
        edges = cut_lineage(edges.join(targets, "src", "left_semi").join(sources, "dst", "left_semi").select("src", "dst"))
        before, size = size, edges.count()
        if size > 0.8 * before:
            break
    return edges


def circles(edges: DataFrame) -> DataFrame:
    """(node, circle) for the nodes of directed edges (src, dst) that lie on a circle; nodes that reach each other share one.

    Edges that lead into or out of a dead end are dropped first, which mostly leaves few for the many rounds after that.
    Nodes that reach the same smallest node form a class. Those that this node reaches within the class are its circle. The
    other nodes go on, with the edges that stay within one class in both directions, as no circle holds any other edge.
    """
    # A hash in front puts the nodes in random order.
    key = lambda c: F.concat(F.lpad(F.hex(F.xxhash64(c)), 16, "0"), F.col(c)).alias(c)
    edges, found = _without_ends(cut_lineage(edges.filter("src != dst").select(key("src"), key("dst")).distinct())), None
    while not edges.isEmpty():
        down = _least_reached(edges)
        ends = lambda of, end: of.withColumnsRenamed({"node": end, **{c: f"{end}_{c}" for c in of.columns if c != "node"}})
        inner = edges.join(ends(down, "src"), "src").join(ends(down, "dst"), "dst").filter("src_least = dst_least").select("src", "dst", F.col("src_least").alias("root"))
        inner = cut_lineage(inner)
        up = _least_reached(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        placed = cut_lineage(up.withColumnRenamed("least", "top").join(down, "node"))
        solved = placed.filter("top = least").select("node", F.col("least").alias("circle"))
        found = solved if found is None else found.unionByName(solved)
        rest = placed.filter("top != least").select("node", "top")
        edges = _without_ends(cut_lineage(inner.join(ends(rest, "src"), "src").join(ends(rest, "dst"), "dst").filter("src_top = dst_top").select("src", "dst")))
    if found is None:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("circle"))
    sizes = cut_lineage(found.groupBy("circle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("circle"))
    return found.join(sizes, "circle", "left_semi").select(F.substring("node", 17, 1 << 30).alias("node"), "circle")


def cross_holdings(companies: DataFrame, *relations: DataFrame) -> DataFrame:
    """The parent links between domains that own one another, directly or over others, with their group and its size.

    Labels and domains compare exactly. `n_companies` counts the companies that name a link in any of the `relations`.
    """
    own = companies.filter(F.col("primary_domain") != "").select("company_id", F.col("primary_domain").alias("domain")).distinct()
    named = reduce(DataFrame.unionByName, [
        r.filter(F.col("relationship").isin(*PARENT_LABELS) & (F.col("relationship_company_domain") != ""))
        .select("company_id", F.col("relationship_company_domain").alias("parent_domain"))
        for r in relations
    ])
    links = own.join(named.distinct(), "company_id").filter("domain != parent_domain").groupBy("domain", "parent_domain")
    links = cut_lineage(links.agg(F.count(F.lit(1)).alias("n_companies")))
    members = cut_lineage(circles(links.select(F.col("domain").alias("src"), F.col("parent_domain").alias("dst"))))
    groups = cut_lineage(members.groupBy("circle").agg(F.min("node").alias("holding_group"), F.count(F.lit(1)).alias("group_size")))
    end = lambda name, circle: members.select(F.col("node").alias(name), F.col("circle").alias(circle))
    inside = links.join(end("domain", "circle"), "domain").join(end("parent_domain", "other"), "parent_domain").filter("circle = other")
    return inside.join(groups, "circle").select("domain", "parent_domain", "holding_group", "group_size", "n_companies")
