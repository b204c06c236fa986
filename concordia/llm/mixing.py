"""Scores texts with online logistic context mixing over binary decisions.

A text is a row of symbols: frequent words, or the UTF-8 bytes of rarer ones, and an end. Each symbol is a path of bits in
a Huffman tree. Four predictors guess every bit: from the place in the tree alone, and from it with the last very common
word, the last symbol or the last two or three symbols; these keep their counts in hashed tables of fixed size. Their guesses are mixed with weights that
depend on how much each table has seen, and the weights are refined along each text.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import count_words, frequent, slices, small_batches, split_words, text_of
from concordia.llm.tokenization import gather
from concordia.session import cut_lineage

TEXT_END, WORD_END = 0xFE, 0xFF  # bytes that UTF-8 never uses
GATES, STRETCH = 64, 512  # weight sets; symbols between two refinements of a text's weights
START = np.tile(np.array([0.2, 0.4, 0.3, 0.2, 0], np.float32), (GATES, 1))


@dataclass
class Code:
    """Frequent words and the tree: symbol s has the nodes and bits from starts[s], sizes[s] of them. Symbols are the 256 bytes, then words."""

    words: pa.Array
    nodes: np.ndarray
    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    table_bits: int

    @classmethod
    def build(cls, words: pa.Array, counts: np.ndarray, texts: int, rare: int, table_bits: int) -> Code:
        letters = np.bincount(np.frombuffer("".join(words.to_pylist()).encode(), np.uint8), minlength=256)[:256]
        byte = 1 + letters * (8.0 * rare / max(letters.sum(), 1))
        byte[TEXT_END], byte[WORD_END] = texts + 1, rare + 1
        weights = np.concatenate([byte, counts])
        heap = [(w, i) for i, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        up, node = {}, len(weights)
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            up[left], up[right] = (node, 0), (node, 1)
            heapq.heappush(heap, (a + b, node))
            node += 1
        paths = []
        for symbol in range(len(weights)):
            path, at = [], symbol
            while at in up:
                at, bit = up[at]
                path.append((at - len(weights), bit))
            paths.append(path[::-1])
        sizes = np.array([len(p) for p in paths])
        flat = np.array([x for p in paths for x in p]).reshape(-1, 2)
        return cls(words, flat[:, 0].astype(np.uint32), flat[:, 1].astype(np.uint8), np.cumsum(sizes) - sizes, sizes, table_bits)


class Decisions:
    """The binary decisions of a batch of texts, with their places in the count tables."""

    def __init__(self, texts: pa.Array, code: Code):
        words = split_words(texts)
        known = pc.fill_null(pc.index_in(words.vocabulary, code.words), -1).to_numpy(zero_copy_only=False)
        rare = np.flatnonzero(known < 0)
        spelled = pc.cast(words.vocabulary, pa.binary()).take(pa.array(rare))
        lengths = pc.binary_length(spelled).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        stream = np.frombuffer(b"\xff".join([*spelled.to_pylist(), b""]), np.uint8)
        size, start = np.ones(len(known) + 1, np.int64), np.arange(len(known) + 1)
        size[rare], start[rare] = lengths, len(known) + 1 + np.cumsum(lengths) - lengths
        flat = np.concatenate([known + 256, [TEXT_END], stream])
        codes = np.insert(words.codes.astype(np.int64), words.bounds[1:], len(known))
        ends = np.cumsum(size[codes])[words.bounds[1:] + np.arange(len(texts))]
        symbols = gather(flat, start[codes], size[codes])
        first = np.concatenate([[0], ends[:-1]])
        text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        place = np.arange(len(symbols)) - first[text]
        back = lambda n: np.where(place >= n, np.roll(symbols, n), -1).astype(np.int64) + 1
        last, second, third = back(1), back(2), back(3)
        # The last very common word tells the language; inside a spelled word its letters count instead.
        at = np.where((symbols >= 256) & (symbols < 512), np.arange(len(symbols)), first[text] - 1)
        at = np.maximum(np.concatenate([[-1], np.maximum.accumulate(at)[:-1]]), first[text] - 1)
        common = np.where(at >= first[text], symbols[at], 0)
        spelling = (last > 0) & (last <= TEXT_END)
        near = last + (second << 17)
        contexts = [common * 512 + last * spelling, np.where(spelling, near + (common << 34), last), near + np.where(spelling, third << 34, 0)]
        sizes = code.sizes[symbols]
        path = gather(np.arange(len(code.nodes)), code.starts[symbols], sizes)
        self.bit, node = code.bits[path], code.nodes[path]
        shift = np.uint32(32 - code.table_bits)

        def slots(number: int, context: np.ndarray) -> np.ndarray:
            mixed = ((context.astype(np.uint64) + np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
            return (((np.repeat(mixed, sizes) ^ node * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)) >> shift).astype(np.int32)

        self.slots = [node.astype(np.int32), *(slots(i, c) for i, c in enumerate(contexts))]
        self.text, self.stretch = np.repeat(text.astype(np.int32), sizes), np.repeat((place // STRETCH).astype(np.int32), sizes)


def count_contexts(texts: DataFrame, code: Code) -> list[np.ndarray]:
    """For each predictor, how often each slot saw bit 0 and bit 1, as 16-bit numbers that keep the ratio."""
    shared = texts.sparkSession.sparkContext.broadcast(code)
    tree = 1 << int(np.ceil(np.log2(len(code.sizes) + 1)))
    lengths = [2 * tree, *[2 << code.table_bits] * 3]
    block = 1 << 16

    def run(batches):
        flat = np.zeros(sum(lengths), np.int32)
        totals = np.split(flat, np.cumsum(lengths)[:-1])  # views
        for batch in slices(batches, "text", 1 << 20):
            seen = Decisions(batch["text"], shared.value)
            for total, slot in zip(totals, seen.slots):
                np.add.at(total, slot * 2 + seen.bit, np.int32(1))
        pack = zstandard.ZstdCompressor(1)
        for start in range(0, len(flat), block):
            if (part := flat[start : start + block]).any():
                planes = part.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.record_batch([pa.array([start], pa.int64()), pa.array([pack.compress(planes)], pa.binary())], names=["start", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total, unpack = 0, zstandard.ZstdDecompressor()
        for x in group["counts"]:
            planes = np.frombuffer(unpack.decompress(x.as_buffer()), np.uint8).reshape(4, -1)
            total = total + np.ascontiguousarray(planes.T).view(np.int32).ravel().astype(np.int64)
        pairs = total.reshape(-1, 2)
        scale = np.maximum(pairs.max(1) / 65000, 1)[:, None]
        return pa.table({"start": group["start"][:1], "counts": pa.array([np.ceil(pairs / scale).astype(np.uint16).tobytes()], pa.binary())})

    merged = np.zeros(sum(lengths), np.uint16)
    for row in texts.mapInArrow(run, "start long, counts binary").groupBy("start").applyInArrow(add, "start long, counts binary").collect():
        part = np.frombuffer(row["counts"], np.uint16)  # of tables whose size is fixed
        merged[row["start"] : row["start"] + len(part)] = part
    return [x.reshape(-1, 2) for x in np.split(merged, np.cumsum(lengths)[:-1])]


LOG = np.log(np.arange(65536) + 0.4).astype(np.float32)
SEEN = np.digitize(np.arange(65536), [2, 8, 64]).astype(np.int32)


def mix(seen: Decisions, tables: list[np.ndarray], weights: np.ndarray, texts: int, learned: bool = False, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each text, and the weights at each text's end.

    learned: the counts hold these texts, so each decision is guessed without its own count.
    """
    inputs, gate = np.empty((len(seen.bit), 5), np.float32), np.zeros(len(seen.bit), np.int32)
    inputs[:, 4] = 0.3
    for i, (table, slot) in enumerate(zip(tables, seen.slots)):
        zero, one = table[slot, 0].astype(np.int32), table[slot, 1].astype(np.int32)
        if learned:
            zero, one = np.maximum(zero - (1 - seen.bit), 0), np.maximum(one - seen.bit, 0)
        inputs[:, i] = LOG[one] - LOG[zero]
        if i:
            gate = gate * 4 + SEEN[np.minimum(zero + one, 65535)]
    own = np.repeat(weights[None], texts, 0).reshape(-1, 5)
    cell, total = seen.text * GATES + gate, np.zeros(texts)
    order = np.argsort(seen.stretch, kind="stable")
    cuts = np.searchsorted(seen.stretch[order], np.arange(int(seen.stretch.max(initial=-1)) + 2))
    for a, b in zip(cuts[:-1], cuts[1:]):
        now = order[a:b] if len(cuts) > 2 else slice(None)
        x, to, bit = inputs[now], cell[now], seen.bit[now]
        guess = 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", x, own[to]), -12, 12)))
        total += np.bincount(seen.text[now], np.log(np.where(bit, guess, 1 - guess)), texts)
        wrong, n = bit - guess, np.bincount(to, minlength=len(own))
        step = np.column_stack([np.bincount(to, wrong * x[:, i], len(own)) for i in range(5)])
        own = own + (rate * step / np.sqrt(n + 1)[:, None]).astype(np.float32)
    return total, own.reshape(texts, GATES, 5)


def fit_weights(texts: DataFrame, code, tables) -> np.ndarray:
    """Starting weights of the mixer, the mean over tasks that each learn online from all texts of their part."""

    def run(batches):
        weights, n = START, 0
        for batch in slices(batches, "text", 1 << 16):
            _, ends = mix(Decisions(batch["text"], code.value), tables.value, weights, len(batch), learned=True)
            weights, n = ends.mean(0), n + len(batch)
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([weights.ravel().tolist()], pa.list_(pa.float64()))], names=["n", "weights"])

    rows = texts.mapInArrow(run, "n long, weights array<double>").collect()  # one small row per task
    if not rows:
        return START
    return np.average([r["weights"] for r in rows], axis=0, weights=[r["n"] for r in rows]).reshape(GATES, 5).astype(np.float32)


def score(docs: DataFrame, key: str, learn: Column, column: str = "text", words: int = 1 << 16, table_bits: int = 21) -> DataFrame:
    """Score every whole text with a model learned from the rows where `learn` holds.

    Returns (key, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte). Tokens are words, A-Z in lower case, and an
    end. base_score is the log10 probability under single-token counts with one added; score that of the mixed model.
    All counts and the mixer's starting weights come from all learned texts.
    Null texts are empty and have the end only. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"), text_of(column).alias("text"))
    training = rows.filter("learned").select("text")
    counted = cut_lineage(count_words(training).select("word", "n"))
    n_texts = training.count()
    n_words, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = n_words + n_texts, distinct + (n_texts > 0)
    common = frequent(counted, words)
    listed = common.toArrow().sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()  # at most `words` rows
    names = listed["word"].combine_chunks() if len(listed) else pa.array([], pa.string())
    counts = np.array(listed["n"].to_pylist(), float)
    made = Code.build(names, counts, n_texts, int(n_words - counts.sum()), table_bits)
    code = spark.sparkContext.broadcast(made)
    tables = spark.sparkContext.broadcast(count_contexts(training, made))
    weights = fit_weights(training, code, tables)
    logs = np.log10(np.concatenate([counts, [n_texts]]) + 1)
    kind = rows.schema["key"].dataType.simpleString()
    fields = f"key {kind}, learned boolean, check long, copies long, n_tokens long, n_known long, known_log double, score double, bytes long"

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            texts = batch["text"]
            total, _ = mix(Decisions(texts, code.value), tables.value, weights, len(batch))
            split = split_words(texts)
            known = pc.fill_null(pc.index_in(split.vocabulary, code.value.words), -1).to_numpy(zero_copy_only=False)[split.codes]
            text = split.rows()[known >= 0]
            n_known = np.bincount(text, minlength=len(batch)) + (n_texts > 0)
            log = np.bincount(text, logs[known[known >= 0]], len(batch)) + logs[-1]
            yield pa.record_batch(
                [batch["key"], batch["learned"], batch["check"], pa.array(np.ones(len(batch), np.int64)), pa.array(np.diff(split.bounds) + 1), pa.array(n_known.astype(np.int64)),
                 pa.array(log), pa.array(total / np.log(10)), pc.binary_length(texts).cast(pa.int64())],
                names=[f.split()[0] for f in fields.split(", ")],
            )

    def others(batches):
        for batch in slices(batches, "text", 8 << 20):
            split = split_words(batch["text"])
            rare = pc.fill_null(pc.index_in(split.vocabulary, code.value.words), -1).to_numpy(zero_copy_only=False)[split.codes] < 0
            size = max(len(split.vocabulary), 1)
            pairs, n = np.unique(split.rows()[rare] * np.int64(size) + split.codes[rare], return_counts=True)
            taken = batch.select(["key", "learned", "check"]).take(pa.array(pairs // size))
            yield pa.record_batch([*taken.columns, split.vocabulary.take(pa.array(pairs % size)), pa.array(n)], names=["key", "learned", "check", "word", "times"])

    marked = rows.withColumn("check", F.xxhash64("text"))
    scored = marked.mapInArrow(run, fields)
    rare = marked.mapInArrow(others, f"key {kind}, learned boolean, check long, word string, times long").join(counted.join(common.select("word"), "word", "left_anti"), "word")
    zero = F.lit(0).cast("long")
    added = rare.select("key", "learned", "check", zero.alias("copies"), zero.alias("n_tokens"), F.col("times").alias("n_known"), (F.col("times") * F.log10(F.col("n") + 1)).alias("known_log"), F.lit(0.0).alias("score"), zero.alias("bytes"))
    sums = scored.unionByName(added).groupBy("key", "learned", "check").agg(*[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "known_log", "score", "bytes")])
    each = lambda c: F.col(c) / F.col("copies")
    whole = lambda c: each(c).cast("long").alias(c)
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        F.col("key").alias(key), "learned", whole("n_tokens"), whole("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (each("known_log") - each("n_tokens") * F.lit(float(np.log10(tokens + kinds + 1)))).alias("base_score"),
        each("score").alias("score"), (-each("score") * F.lit(float(np.log2(10))) / F.greatest(each("bytes"), F.lit(1.0))).alias("bits_per_byte"),
    )
