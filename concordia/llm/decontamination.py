"""Find texts that hold benchmark passages, also reworded ones, by latent semantic retrieval.

Texts are cut into overlapping passages of 64 words. A randomised singular value decomposition of their TF-IDF matrix,
with sums over all passages formed in the tasks, gives a latent space. Passages near a benchmark item in that space are
candidates; the longest common subsequence of words and a check of the item's answer decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import Words, slices, small_batches, split_words, text_of
from concordia.session import cut_lineage

PASSAGE, STEP = 64, 32


def common_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each word of a (Hyyro, 2004)."""
    places, full = {}, (1 << len(a)) - 1
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    free = full
    for word in b:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(a) - free.bit_count()


def half_sums(position: np.ndarray, text: np.ndarray, value: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Sum of the value rows for each stretch of STEP words; text i has the stretches spans[i] to spans[i + 1]."""
    out = np.zeros((int(spans[-1]) + 1, value.shape[1]), np.float32)  # the last stays empty
    if len(position):
        cell = spans[text] + position // STEP
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        out[cell[first]] = np.add.reduceat(value, first, axis=0)
    return out


class Hits:
    """Where benchmark terms stand in a batch of texts, and the passages around them."""

    def __init__(self, batch: pa.RecordBatch):
        self.term = batch["term"].flatten().to_numpy()
        self.position = batch["position"].flatten().to_numpy()
        sizes = pc.list_value_length(batch["term"]).to_numpy()
        self.text = np.repeat(np.arange(len(batch)), sizes)
        last = np.zeros(len(batch), np.int64)
        np.maximum.at(last, self.text, self.position)
        self.spans = np.concatenate([[0], np.cumsum(last // STEP + 2)])  # one empty stretch ends each text

    def passages(self, weights: np.ndarray) -> np.ndarray:
        """A row for each passage: the sum of its terms' rows in `weights`. Passage i is stretches i and i + 1."""
        halves = half_sums(self.position, self.text, weights[self.term], self.spans)
        return halves[:-1] + halves[1:]


def latent_space(hits: DataFrame, idf: np.ndarray, size: int, items: np.ndarray) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix A, a row for each term (Halko, Martinsson and Tropp, 2011).

    Each round multiplies a basis by A'A: tasks add up terms x size numbers, whatever the number of passages.
    items: TF-IDF rows that A has besides the passages, so that the space holds each item's own direction.
    """

    def multiply(basis: np.ndarray) -> np.ndarray:
        weights, width = (basis * idf[:, None]).astype(np.float32), 64 * basis.shape[1]

        def run(batches):
            total = np.zeros((-(-len(basis) // 64) * 64, basis.shape[1]), np.float32)
            for batch in batches:
                for start in range(0, len(batch), 64):
                    part = Hits(batch.slice(start, 64))
                    rows = part.passages(weights)
                    cell = part.spans[part.text] + part.position // STEP
                    both = rows.copy()  # a term counts in the passages that start at its stretch and at the one before
                    both[1:] += rows[:-1]
                    order = np.argsort(part.term, kind="stable")
                    terms, first = np.unique(part.term[order], return_index=True)
                    if len(terms):
                        total[terms] += np.add.reduceat(both[cell[order]], first, axis=0) * idf[terms, None]
            blocks = total.reshape(-1, width)
            yield pa.record_batch([pa.array(range(len(blocks))), pa.array([x.tobytes() for x in blocks], pa.binary())], names=["block", "sums"])

        def add(group: pa.Table) -> pa.Table:
            total = np.zeros(width)
            for x in group["sums"]:
                total += np.frombuffer(x.as_buffer(), np.float32)
            return pa.table({"block": group["block"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        parts = hits.mapInArrow(run, "block long, sums binary")
        out = np.zeros((-(-len(basis) // 64), width))
        for row in parts.groupBy("block").applyInArrow(add, "block long, sums binary").collect():  # terms x size numbers
            out[row["block"]] = np.frombuffer(row["sums"])
        return out.reshape(-1, basis.shape[1])[: len(basis)] + items.T @ (items @ basis)

    size = min(size, len(idf))
    basis = np.linalg.qr(multiply(np.random.default_rng(3).standard_normal((len(idf), size))))[0]
    image = multiply(basis)
    _, turn = np.linalg.eigh(basis.T @ image)
    return basis @ turn


def find_leaks(docs: DataFrame, items: DataFrame, key: str, item_key: str, column: str = "text", item_column: str = "text",
               answer: str | None = None, size: int = 256) -> DataFrame:
    """(key, item_key, cosine, overlap, answer_overlap): the items that each text holds, with the share of item words found.

    A text holds an item if 80 % of the item's words stand in one place in order, or 50 % and half of the answer's
    words. Without an answer column the last eight words of the item stand for it. A space of `size` dimensions tells
    that many items apart, so larger benchmarks take several blocks, and what the tasks hold is bounded. Texts and items
    that are null or empty are never matched.
    """
    listed = items.select(F.col(item_key).alias("item"), text_of(item_column).alias("text"), (text_of(answer) if answer else F.lit("")).alias("answer")).distinct()
    blocks = max(1, -(-listed.count() // size))
    found = None
    for block in range(blocks):
        part = listed.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        leaks = _find(docs, part, key, column, size)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"id": key, "item": item_key})


def _find(docs: DataFrame, items: pa.Table, key: str, column: str, size: int) -> DataFrame:
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(key).alias("id"), text_of(column).alias("text"))
    item_words = split_words(items["text"].combine_chunks() if len(items) else pa.array([], pa.string()))
    vocabulary = item_words.vocabulary
    told = split_words(items["answer"].combine_chunks() if len(items) else pa.array([], pa.string()))

    def frequency(batches):
        n, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in slices(batches, "text", 1 << 20):
            words = split_words(batch["text"])
            place = pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False)[words.codes]
            pairs = np.unique(words.rows()[place >= 0] * np.int64(max(len(vocabulary), 1)) + place[place >= 0])
            n += np.bincount(pairs % max(len(vocabulary), 1), minlength=len(vocabulary))
            total += len(batch)
        yield pa.record_batch([pa.array([*range(len(vocabulary)), -1]), pa.array([*n, total])], names=["term", "n"])

    counts = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(-1, 0)
    spread = np.array([counts.get(i, 0) for i in range(len(vocabulary))])
    telling = spread <= max(0.05 * total, 20)  # words in more than 5 % of the texts tell little
    for a, b in zip(item_words.bounds[:-1], item_words.bounds[1:]):  # but every item keeps its eight rarest
        own = np.unique(item_words.codes[a:b])
        telling[own[np.argsort(spread[own], kind="stable")[:8]]] = True
    rare = np.flatnonzero(telling)
    terms, idf = vocabulary.take(pa.array(rare)), np.log((total + 1) / (spread[rare] + 1)) + 1

    def places_of(words: Words) -> tuple[pa.ListArray, pa.ListArray]:
        """For each text, its terms and their positions."""
        place = pc.fill_null(pc.index_in(words.vocabulary, terms), -1).to_numpy(zero_copy_only=False)[words.codes]
        at = np.flatnonzero(place >= 0)
        cuts = np.searchsorted(at, words.bounds).astype(np.int32)
        position = (at - np.repeat(words.bounds[:-1], np.diff(cuts))).astype(np.int32)
        return tuple(pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (place[at].astype(np.int32), position))

    def locate(batches):
        for batch in slices(batches, "text", 1 << 20):
            rows = pa.record_batch([*places_of(split_words(batch["text"]))], names=["term", "position"])
            yield rows.filter(pc.greater(pc.list_value_length(rows["term"]), 0))

    kind = texts.schema["id"].dataType.simpleString()
    hits = cut_lineage(texts.mapInArrow(locate, "term array<int>, position array<int>"))
    # Items, cut like texts where they are longer than a passage.
    pieces, rows, number = [], [], {int(t): i for i, t in enumerate(rare)}
    for i, item in enumerate(items["item"].to_pylist()):
        words = item_words.codes[item_words.bounds[i] : item_words.bounds[i + 1]]
        reply = [told.vocabulary[int(c)].as_py() for c in told.codes[told.bounds[i] : told.bounds[i + 1]]]
        for start in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE):
            own = words[start : start + PASSAGE if len(words) > start + PASSAGE * 3 // 2 else None]
            known = [number[int(w)] for w in own if int(w) in number]
            if known:
                text = [vocabulary[int(w)].as_py() for w in own]
                pieces.append((item, text, reply or text[-8:]))
                rows.append(np.bincount(known, minlength=len(rare)) * idf)
    if not pieces:
        rows = np.zeros((0, len(rare)))
    rows = np.array(rows)
    # An item weighs as much as a twentieth of the texts, more than any single term's share of the passages.
    space = latent_space(hits, idf, size, rows * np.sqrt(total / 20)) if pieces else np.zeros((len(rare), 1))
    shared = spark.sparkContext.broadcast(((space * idf[:, None]).astype(np.float32), (rows @ space).astype(np.float32), pieces))

    def near(words: Words) -> dict[int, list[tuple[int, int, float]]]:
        """For each text with passages near an item's piece: piece, first word and cosine of each."""
        weights, queries, _ = shared.value
        lengths, found = (queries**2).sum(1), {}
        rows = pa.record_batch([*places_of(words)], names=["term", "position"])
        held = np.flatnonzero(pc.list_value_length(rows["term"]).to_numpy())
        for start in range(0, len(held), 64):
            own = held[start : start + 64]
            part = Hits(rows.take(pa.array(own)))
            passages = part.passages(weights)
            product = passages @ queries.T
            norm = np.sqrt((passages**2).sum(1))[:, None] * np.sqrt(lengths)
            at, piece = np.nonzero((product >= 0.4 * norm) & (product >= 0.3 * lengths) & (product > 0))
            text = np.searchsorted(part.spans, at, "right") - 1
            for row, p, first, cosine in zip(own[text].tolist(), piece.tolist(), ((at - part.spans[text]) * STEP).tolist(), (product[at, piece] / norm[at, piece]).tolist()):
                found.setdefault(row, []).append((p, first, cosine))
        return found

    def check(batches):
        pieces = shared.value[2]
        for batch in slices(batches, "text", 1 << 20):
            words = split_words(batch["text"])
            out = []
            for row, places in near(words).items():
                codes, best = words.codes[words.bounds[row] : words.bounds[row + 1]], {}
                for piece, start, cosine in places:
                    item, text, reply = pieces[piece]
                    around = codes[max(0, start - len(text)) : start + PASSAGE + len(text)]
                    around = [words.vocabulary[int(c)].as_py() for c in around]
                    overlap, answered = common_length(text, around) / len(text), common_length(reply, around) / len(reply)
                    if overlap >= 0.8 or overlap >= 0.5 and answered >= 0.5:
                        best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (overlap, answered, cosine))
                out += [(batch["id"][row].as_py(), item, c, o, a) for item, (o, a, c) in best.items()]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5, [batch["id"].type, items["item"].type, *[pa.float64()] * 3])], names=["id", "item", "cosine", "overlap", "answer_overlap"])

    item_kind = {"int64": "long", "int32": "int"}.get(str(items["item"].type), "string")
    schema = f"id {kind}, item {item_kind}, cosine double, overlap double, answer_overlap double"
    if not pieces:
        return spark.createDataFrame([], schema)
    return texts.filter("id is not null").mapInArrow(check, schema)
