"""Near-duplicate texts: SetSketch registers find candidates, full shingle sets confirm them.

Texts with the same shingle set are one class from the start. Each class has a sketch of 128 registers: truncated
minima of hash values on an exponential scale (Ertl, "SetSketch", 2021). Classes that agree on all registers of a
band meet in a bucket. A bucket is sorted by further registers, which brings the most alike together, and each
member is paired with the next few first. Pairs are estimated by maximum likelihood, and those that may reach the
limit are confirmed on their full sets: first one for each class, then the others that could still join two components.
Buckets with more members than that covers and several components are then compared with their most central
members, such as the original of many edited copies, and at last all their members that are still apart. These are
compared in blocks, whose tasks count common shingles themselves and report only the links that join components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import slices, small_batches, split_words, text_of
from concordia.operators.graph import connected_components
from concordia.session import cut_lineage

REGISTERS, BAND = 128, 4
REACH, BLOCK = 3, 256  # neighbours that a bucket's member is paired with first; members of a block
BLOCK_SHINGLES = 1 << 18  # of a block's members together, unless a single text has more
BASE = 1.001  # of the exponential scale; 2^16 steps reach from one shingle to more than any text holds
FACTORS = np.random.default_rng(7).integers(1, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, from the values of its bytes and their places; no word may be empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_buffer(), np.uint8)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(mixed(((place + 1) << 8 | data).astype(np.uint64)), starts))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct 64-bit hashes of `width` words in a row; a shorter text is one shingle."""
    words = split_words(texts)
    hashes = word_hashes(words.vocabulary)[words.codes]
    rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = rolled * MIX + hashes[i : i + len(rolled)]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        else:
            own = np.uint64(0)
            for h in hashes[a:b]:
                own = np.uint64((int(own) * int(MIX) + int(h)) % 2**64)
            out.append(mixed(np.array([own ^ np.uint64(b - a)])) if b > a else np.empty(0, np.uint64))
    return out


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set; none may be empty."""
    values = np.concatenate(sets)
    values = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    minima = np.empty((len(sets), REGISTERS), np.uint32)
    for i, factor in enumerate(FACTORS):
        minima[:, i] = np.minimum.reduceat(values * factor, starts)
    exponential = -np.log1p(-(minima + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets with known sizes, from how often the registers of a are equal to,
    above or below those of b. The likelihood's maximum is a root of a quadratic equation."""
    equal, above, below = (a == b).sum(1), (a > b).sum(1), (a < b).sum(1)
    u = sizes_a / (sizes_a + sizes_b)
    v = 1 - u
    middle = u**2 * (equal + below) + v**2 * (equal + above)
    root = np.sqrt(np.maximum(middle**2 - 4 * u**2 * v**2 * a.shape[1] * equal, 0))
    return (middle - root) / (2 * u * v * a.shape[1])


def sketches(docs: DataFrame, key: str, column: str, width: int) -> DataFrame:
    """(id, n, mark, registers) of every text; mark stands for the whole shingle set and is null without shingles."""

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch["text"], width)
            full = [s for s in sets if len(s)]
            rows = iter(sketch(full) if full else [])
            marks = [f"{int(np.bitwise_xor.reduce(mixed(s))):016x}{int(s.sum(dtype=np.uint64)):016x}" if len(s) else None for s in sets]
            registers = [next(rows).tobytes() if len(s) else None for s in sets]
            yield pa.record_batch([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.string()), pa.array(registers, pa.binary())], names=["id", "n", "mark", "registers"])

    return docs.select(F.col(key).cast("long").alias("id"), text_of(column).alias("text")).mapInArrow(run, "id long, n long, mark string, registers binary")


def in_buckets(classes: DataFrame) -> DataFrame:
    """(band, key, order, id, n): each class once for every band, `key` being the band's registers and `order` the next band's."""

    def bands(batches):
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["registers"].to_pylist()), "<i8").reshape(len(batch), -1)
            n = keys.shape[1]
            many = lambda c: pa.array(np.repeat(batch[c].to_numpy(), n))
            order = np.roll(keys, -1, axis=1)
            yield pa.record_batch([pa.array(np.tile(np.arange(n, dtype=np.int32), len(batch))), pa.array(keys.ravel()), pa.array(order.ravel()), many("id"), many("n")], names=["band", "key", "order", "id", "n"])

    return classes.select("id", "n", "registers").mapInArrow(bands, "band int, key long, order long, id long, n long")


def lowest_estimate(least: float) -> float:
    """The estimate from which a pair may have the similarity `least`: four standard errors below it."""
    return least - 4 * np.sqrt(least * (1 - least) / REGISTERS)


def likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """(a, b, estimate) of the pairs (a, b) that may have the similarity `least`."""

    @F.arrow_udf("double")
    def estimate(x: pa.Array, y: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        registers = [np.frombuffer(b"".join(s.to_pylist()), "<u2").reshape(len(s), REGISTERS) for s in (x, y)]
        return pa.array(similarity(*registers, n.to_numpy().astype(float), m.to_numpy().astype(float)))

    side = lambda end: classes.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"r_{end}"))
    told = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", estimate("r_a", "r_b", "n_a", "n_b").alias("estimate"))
    return told.filter(F.col("estimate") >= lowest_estimate(least))


def candidates(classes: DataFrame, least: float) -> DataFrame:
    """(a, b, estimate) with a > b: neighbours in a bucket that may have the similarity `least`."""

    def near(batches):
        held = None
        for batch in batches:
            new = [batch[c].to_numpy() for c in ("band", "key", "id", "n")]
            band, key, id_, n = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            fresh = len(id_) - len(batch)
            for step in range(1, REACH + 1):
                at = np.arange(max(step, fresh), len(id_))
                to = at - step
                small, large = np.minimum(n[at], n[to]), np.maximum(n[at], n[to])
                ok = (band[at] == band[to]) & (key[at] == key[to]) & (small >= least * large)
                x, y = id_[at[ok]], id_[to[ok]]
                yield pa.record_batch([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], names=["a", "b"])
            held = [x[-REACH:] for x in (band, key, id_, n)]

    ranged = in_buckets(classes).repartitionByRange("band", "key", "order").sortWithinPartitions("band", "key", "order", "id")
    return likely(ranged.mapInArrow(near, "a long, b long").filter("a > b").distinct(), classes, least)


def crowded(classes: DataFrame) -> DataFrame:
    """(band, key, id, central) of the buckets in which some members are no neighbours. `central` grows with the number
    of members that a class meets in all its buckets."""
    members = in_buckets(classes).select("band", "key", "id")
    sizes = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > REACH + 1)
    large = cut_lineage(members.join(sizes, ["band", "key"]))
    return cut_lineage(large.join(large.groupBy("id").agg(F.sum("size").alias("central")), "id").select("band", "key", "id", "central"))


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each set on the left and each on the right, the number of shingles in both."""
    total = np.zeros((len(left), len(right)), np.int64)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(both), 1 << 12):
        part = both[start : start + (1 << 12)]
        sides = []
        for sets in (left, right):
            held = np.zeros((len(sets), len(part)), np.float32)
            for row, own in zip(held, sets):
                at = np.searchsorted(own, part)
                row[at < len(own)] = own[at[at < len(own)]] == part[at < len(own)]
            sides.append(held)
        total += (sides[0] @ sides[1].T).astype(np.int64)
    return total


def joining(a: np.ndarray, b: np.ndarray) -> list[int]:
    """The places of those links between a and b that join what the links before them left apart."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (over := up.get(x, x)) != x:
            up[x] = x = up.get(over, over)
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if (x := top(x)) != (y := top(y)):
            up[x] = y
            kept.append(i)
    return kept


def across(members: DataFrame, classes: DataFrame, least: float, sets: DataFrame | None = None, percent: int = 80) -> DataFrame:
    """(a, b, estimate) with a > b: all pairs of a bucket's members (band, key, id, component) that are in different
    components and may have the similarity `least`.

    With `sets` (id, shingles) the pairs are confirmed at `percent`, and of each two blocks only as many links are
    returned as join their components.

    Members outside the bucket's largest component are dealt into blocks that meet each other and the blocks of that
    component, whose own members need no comparison.
    """
    bucket = ["band", "key"]
    known = classes.select("id", "n", "registers", F.lit(None).cast("binary").alias("shingles")) if sets is None else classes.select("id", "n", "registers").join(sets, "id")
    counted = members.join(classes.select("id", "n"), "id").groupBy(*bucket, "component").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"))
    largest = F.max(F.struct("size", "component", "n"))
    sizes = counted.groupBy(*bucket).agg(largest.alias("main"), F.sum("size").alias("size"), F.sum("n").alias("n"))
    blocks_of = lambda size, n: F.least(F.greatest(F.ceil(size / BLOCK), F.ceil(n / BLOCK_SHINGLES)), size).cast("int")
    inner, outer = blocks_of(F.col("main.size"), F.col("main.n")), blocks_of(F.col("size") - F.col("main.size"), F.col("n") - F.col("main.n"))
    sizes = cut_lineage(sizes.select(*bucket, F.col("main.component").alias("main"), inner.alias("inner"), outer.alias("outer")))
    outside = F.col("component") != F.col("main")
    dealt = members.join(sizes, bucket).select(*bucket, "id", "component", outside.alias("outside"), F.pmod(F.xxhash64("id"), F.when(outside, F.col("outer")).otherwise(F.col("inner"))).cast("int").alias("block"))
    row = F.struct("id", "n", "component", "registers", "shingles")
    blocks = cut_lineage(dealt.join(known, "id").groupBy(*bucket, "outside", "block").agg(F.collect_list(row).alias("rows")))
    met = sizes.select(*bucket, "inner", "outer", F.explode(F.sequence(F.lit(0), F.col("outer") - 1)).alias("first"))
    place = lambda side: lambda i: F.struct(F.lit(side).alias("outside"), i.alias("block"))
    others = F.concat(F.transform(F.sequence("first", F.col("outer") - 1), place(True)), F.transform(F.sequence(F.lit(0), F.col("inner") - 1), place(False)))
    met = met.select(*bucket, "first", F.explode(others).alias("other")).select(*bucket, "first", "other.*")
    left = blocks.filter("outside").select(*bucket, F.col("block").alias("first"), F.col("rows").alias("left"))
    pairs = met.join(left, [*bucket, "first"]).join(blocks, [*bucket, "outside", "block"])

    confirmed = sets is not None

    def compare(batches):
        for batch in batches:
            for left, right, same in zip(batch["left"], batch["rows"], batch["same"].to_pylist()):
                (x, n, c, r), (y, m, d, s) = (
                    [*(side.values.field(f).to_numpy() for f in ("id", "n", "component")), np.frombuffer(b"".join(side.values.field("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)]
                    for side in (left, right)
                )
                apart = (c[:, None] != d) & (np.minimum(n[:, None], m) >= least * np.maximum(n[:, None], m))
                i, j = np.nonzero(apart & (x[:, None] > y) if same else apart)
                told = np.empty(len(i))
                for start in range(0, len(i), 1 << 14):
                    part = slice(start, start + (1 << 14))
                    told[part] = similarity(r[i[part]], s[j[part]], n[i[part]].astype(float), m[j[part]].astype(float))
                ok = told >= lowest_estimate(least)
                i, j, told = i[ok], j[ok], told[ok]
                if confirmed and len(i):
                    (rows, p), (columns, q) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
                    of = lambda side, which: [np.frombuffer(side.values.field("shingles")[int(k)].as_buffer(), "<u8") for k in which]
                    shared = common_shingles(of(left, rows), of(right, columns))[p, q]
                    ok = np.flatnonzero(100 * shared >= percent * (n[i] + m[j] - shared))
                    ok = ok[joining(c[i[ok]], d[j[ok]])]
                    i, j, told = i[ok], j[ok], told[ok]
                a, b = x[i], y[j]
                yield pa.record_batch([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(told)], names=["a", "b", "estimate"])

    same = F.col("outside") & (F.col("first") == F.col("block"))
    return pairs.select("left", "rows", same.alias("same")).mapInArrow(compare, "a long, b long, estimate double").groupBy("a", "b").agg(F.max("estimate").alias("estimate"))


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union. texts: id, text."""

    def check(batches):
        for batch in batches:
            for part in slices([batch], "text_a", 1 << 20):
                sets = zip(shingle_sets(part["text_a"], width), shingle_sets(part["text_b"], width))
                shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
                yield part.select(["a", "b"]).filter(pa.array([100 * i >= percent * (n - i) for i, n in shared], pa.bool_()))

    side = lambda end: texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of texts (id, text): the sorted 64-bit hashes of each text's shingles."""

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            sets = [s.astype("<u8").tobytes() for s in shingle_sets(batch["text"], width)]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], names=["id", "shingles"])

    return texts.select("id", "text").mapInArrow(run, "id long, shingles binary")


def named(pairs: DataFrame) -> DataFrame:
    """(id) of the texts in pairs (a, b), twice at most. Each side is made distinct by itself, so no row is made for a pair."""
    side = lambda end: pairs.select(F.col(end).alias("id")).distinct()
    return side("a").unionByName(side("b"))


def roots(parents: DataFrame) -> DataFrame:
    """(id, root) for a forest (a, b) in which each a names one smaller b: every round doubles the distance followed."""
    tree = cut_lineage(parents.select(F.col("a").alias("id"), F.col("b").alias("root")))
    while True:
        up = tree.select(F.col("id").alias("root"), F.col("root").alias("next"))
        tree = cut_lineage(tree.join(up, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if tree.filter("moved").isEmpty():
            return tree.select("id", "root")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """groups (id, component) after joining the components that links (a, b) connect."""
    end = lambda e: groups.select(F.col("id").alias(e), F.col("component").alias(f"of_{e}"))
    links = cut_lineage(links.join(end("a"), "a").join(end("b"), "b").select(F.col("of_a").alias("src"), F.col("of_b").alias("dst")).distinct())
    if links.isEmpty():
        return groups
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return cut_lineage(groups.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component")))


def unite(groups: DataFrame, pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], width: int, percent: int) -> DataFrame:
    """groups (id, component) after joining those that a pair (a, b, estimate) links, the likeliest pair of each text first."""
    pairs = cut_lineage(pairs)
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    for chosen in (best, pairs.join(best, ["a", "b"], "left_anti")):
        end = lambda e, of=groups: of.select(F.col("id").alias(e), F.col("component").alias(f"of_{e}"))
        apart = cut_lineage(chosen.join(end("a"), "a").join(end("b"), "b").filter("of_a != of_b").select("a", "b"))
        if not apart.isEmpty():
            groups = joined(groups, confirm(apart, texts_of(named(apart)), width, percent))
    return groups


def complete(groups: DataFrame, classes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], width: int, percent: int) -> DataFrame:
    """groups (id, component) after comparing all members of each bucket that are in different components.

    As long as it halves what is open, each open bucket's most central member is compared with the others, which joins
    the copies of one original at a cost that grows with their number only. Then the rest is compared pair by pair.
    """
    members, tried, before = crowded(classes), None, None
    while True:
        placed = members.join(groups, "id")
        fresh = placed if tried is None else placed.join(tried, "id", "left_anti")
        several = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("band", "key")
        left = cut_lineage(placed.join(several, ["band", "key"]))
        size = left.count()
        if not size:
            return groups
        if before is not None and size > before / 2:
            sets = cut_lineage(full_sets(texts_of(left.select("id")), width))
            return joined(groups, across(left, classes, percent / 100, sets, percent))
        centres = cut_lineage(fresh.join(several, ["band", "key"], "left_semi").groupBy("band", "key").agg(F.max_by(F.struct("id", "component"), F.struct("central", "id")).alias("centre")))
        met = left.join(centres, ["band", "key"]).filter(F.col("component") != F.col("centre.component"))
        pairs = met.select(F.greatest("id", "centre.id").alias("a"), F.least("id", "centre.id").alias("b")).distinct()
        groups = unite(groups, likely(pairs, classes, percent / 100), texts_of, width, percent)
        used = centres.select("centre.id").distinct()
        tried, before = cut_lineage(used if tried is None else tried.unionByName(used)), size


def components(docs: DataFrame, key: str, column: str = "text", width: int = 4, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of docs.

    Texts are linked from `percent` per cent Jaccard similarity of their distinct `width`-word shingles. component_id is
    the smallest key that links reach, kept marks that text. A text without words is linked with nothing; a row
    without a key has no component and is kept. Repeated rows share a component. Keys are whole numbers.
    """
    small_batches(docs.sparkSession)
    own = cut_lineage(sketches(docs, key, column, width))
    classes = cut_lineage(own.filter("mark is not null and id is not null").groupBy("mark").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")))
    pairs = cut_lineage(candidates(classes, percent / 100))

    def texts_of(ids: DataFrame) -> DataFrame:
        ids = cut_lineage(ids.distinct())
        texts = docs.select(F.col(key).cast("long").alias("id"), text_of(column).alias("text"))
        return cut_lineage(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]))

    texts = texts_of(named(pairs))
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    first = roots(confirm(best, texts, width, percent))
    ends = lambda end: first.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
    placed = pairs.join(best, ["a", "b"], "left_anti").join(ends("a"), "a", "left").join(ends("b"), "b", "left")
    apart = placed.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    more = cut_lineage(confirm(apart, texts, width, percent))
    links = more.join(ends("a"), "a", "left").join(ends("b"), "b", "left").select(F.coalesce("root_a", "a").alias("src"), F.coalesce("root_b", "b").alias("dst"))
    merged = connected_components(links).select(F.col("node").alias("root"), "component")
    rooted = classes.select("id").join(first, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    groups = cut_lineage(rooted.join(merged, "root", "left").select("id", F.coalesce("component", "root").alias("component")))
    groups = complete(groups, classes, texts_of, width, percent)
    placed = cut_lineage(classes.select("mark", "id").join(groups, "id").select("mark", "component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return own.join(placed, "mark", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
