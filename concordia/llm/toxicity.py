"""Toxicity by the nearest labelled examples: exact TF-IDF cosine search, weighted votes, calibrated scores.

Terms are words and word beginnings that labelled examples tie to the label. Every text is compared with the examples
through an inverted index in blocks: the largest weight of each term in each block bounds what a block can reach,
so blocks are opened from the highest bound down until no other can change the nearest examples. An example with the same
words as the text has the cosine 1 whatever its terms, and decides alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import slices, small_batches, split_words, text_of
from concordia.llm.tokenization import gather

NEAREST, BLOCK = 15, 64
BEGINNINGS = (4, 5, 6)
EMPTY = hashlib.md5(b"").digest()
SIGNS = ".,;:!?\"'()[]{}<>|*#%&$-_"


def features(vocabulary: pa.Array) -> list[pa.Array]:
    """The terms of each word: itself without signs around it, and its beginnings, marked by a star; null where none."""
    word = pc.utf8_trim(vocabulary, SIGNS)
    filled = pc.if_else(pc.not_equal(word, ""), word, None)
    longer = lambda n: pc.if_else(pc.greater(pc.utf8_length(word), n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(word, 0, n), "*", ""), None)
    return [filled, *map(longer, BEGINNINGS)]


def term_counts(texts: pa.Array, terms: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(text, term, count, terms): how often each term is in each text. terms: the ones to count, or else all."""
    words = split_words(texts)
    kinds = pa.chunked_array(features(words.vocabulary))
    if terms is None:
        coded = kinds.combine_chunks().dictionary_encode()
        numbers, terms = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False), coded.dictionary
    else:
        numbers = pc.fill_null(pc.index_in(kinds.combine_chunks(), terms), -1).to_numpy(zero_copy_only=False)
    rows, size, pairs = words.rows(), max(len(terms), 1), []
    for of_word in numbers.reshape(len(kinds.chunks), -1):
        found = of_word[words.codes]
        pairs.append((rows[found >= 0] * np.int64(size) + found[found >= 0]))
    pair, count = np.unique(np.concatenate(pairs), return_counts=True)
    return pair // size, pair % size, count, terms


@dataclass
class Model:
    """Marking terms with their weights, and the examples as an inverted index in blocks of 64."""

    terms: pa.Array
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray  # of the postings of each term and block
    examples: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray  # largest weight of each term in each block
    slope: float = 1.0
    offset: float = -4.0  # without examples nothing is taken for the label
    copies: dict[bytes, tuple[str, int, float]] = field(default_factory=dict)  # by content: an example, its label and the score

    @classmethod
    def build(cls, terms, idf, ids, labels, row, term, count):
        weight = vector(row, idf[term] * (1 + np.log(count)), len(ids))
        blocks = max(1, -(-len(ids) // BLOCK))
        order = np.lexsort((row, term))
        cell = (term * blocks + row // BLOCK)[order]
        starts = np.searchsorted(cell, np.arange(len(terms) * blocks + 1))
        bounds = np.zeros(len(terms) * blocks)
        np.maximum.at(bounds, cell, weight[order])
        return cls(terms, idf, ids, labels, starts, row[order], weight[order], bounds.reshape(len(terms), blocks))

    def nearest(self, term: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nearest examples with a term in common. but: an example to leave out."""
        reach = weight @ self.bounds[term]
        order = np.argsort(-reach, kind="stable")
        order, at, width = order[reach[order] > 0], 0, 4
        found, cosine = np.empty(0, np.int64), np.empty(0)
        while at < len(order) and (len(found) < NEAREST or reach[order[at]] > cosine[-1]):
            cells = (term[:, None] * self.bounds.shape[1] + order[None, at : at + width]).ravel()
            sizes = self.starts[cells + 1] - self.starts[cells]
            places = np.repeat(self.starts[cells], sizes) + gather(np.arange(sizes.max(initial=0)), np.zeros(len(sizes), np.int64), sizes)
            factor = np.repeat(np.repeat(weight, len(cells) // len(term)), sizes)
            own, back = np.unique(self.examples[places], return_inverse=True)
            score = np.bincount(back, factor * self.weights[places], len(own))
            found, cosine = np.concatenate([found, own[own != but]]), np.concatenate([cosine, score[own != but]])
            best = np.lexsort((found, -cosine))[:NEAREST]
            found, cosine, at, width = found[best], cosine[best], at + width, width * 2
        return found, cosine

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Share of the label among the nearest, by squared cosine; weak likeness leaves the share near 0."""
        return float((cosine**2 * self.labels[found]).sum() / ((cosine**2).sum() + 0.5))

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * votes + self.offset)))


def content(text: pa.StringScalar) -> bytes:
    """A digest of the text's words in order, whatever their case and spacing."""
    return hashlib.md5(" ".join((text.as_py() or "").lower().split()).encode()).digest()


def vector(row: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The weights divided by the length of their row's vector."""
    return weight / np.sqrt(np.bincount(row, weight**2, n))[row]


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to the label's chance, slightly smoothed (Platt, 1999)."""
    x, theta = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * theta)
    return float(theta[0]), float(theta[1])


def fit(docs: DataFrame, labels: DataFrame, key: str, label: str, column: str = "text", most: int = 20_000, terms: int = 4096) -> Model:
    """Learn from at most `most` labelled texts, those with the lowest hash of the key; document frequencies come from
    all docs. Labels are 0 and 1; null labels and keys are left out. Without examples every score is near 0."""
    small_batches(docs.sparkSession)
    chosen = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.select(F.col(key).alias("id"), text_of(column).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id")

    def tally(batches):
        for batch in slices(batches, "text", 1 << 20):
            row, term, _, names = term_counts(batch["text"])
            marked = batch["label"].to_numpy()[row]
            yield pa.record_batch([names, pa.array(np.bincount(term, minlength=len(names))), pa.array(np.bincount(term, marked, len(names)).astype(np.int64))], names=["term", "n", "marked"])

    total, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (positive + 1) / (total + 2)
    counts = sample.mapInArrow(tally, "term string, n long, marked long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
    excess = (F.col("marked") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    picked = counts.filter((F.col("marked") >= 3) & (excess >= 5)).orderBy(excess.desc(), "term").limit(terms).select("term").collect()
    names = pa.array(sorted(r["term"] for r in picked), pa.string())

    def frequency(batches):
        n, total = np.zeros(len(names), np.int64), 0
        for batch in slices(batches, "text", 1 << 20):
            n += np.bincount(term_counts(batch["text"], names)[1], minlength=len(names))
            total += len(batch)
        yield pa.record_batch([pa.array([*range(len(names)), -1]), pa.array([*n, total])], names=["term", "n"])

    spread = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([np.log((spread[-1] + 1) / (spread[i] + 1)) + 1 for i in range(len(names))])

    def vectors(batches):
        for batch in slices(batches, "text", 1 << 20):
            row, term, count, _ = term_counts(batch["text"], names)
            cuts = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (term, count)]
            marks = pa.array([content(t) for t in batch["text"]], pa.binary())
            yield pa.record_batch([batch["id"].cast(pa.string()), batch["label"], *lists, marks], names=["id", "label", "term", "count", "content"])

    examples = sample.mapInArrow(vectors, "id string, label int, term array<long>, count array<long>, content binary").toArrow().sort_by([("id", "ascending")]).combine_chunks()
    sizes = pc.list_value_length(examples["term"]).to_numpy()
    flat = lambda c: examples[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(examples) else np.empty(0, np.int64)
    row = np.repeat(np.arange(len(examples)), sizes)
    model = Model.build(names, idf, examples["id"].to_numpy(), examples["label"].to_numpy().astype(float), row, flat("term"), flat("count"))
    if len(examples):
        weight, cuts = vector(row, idf[flat("term")] * (1 + np.log(flat("count"))), len(examples)), np.concatenate([[0], np.cumsum(sizes)])
        own = lambda i: slice(cuts[i], cuts[i + 1])
        votes = np.array([model.vote(*model.nearest(flat_terms[own(i)], weight[own(i)], i)) if sizes[i] else 0.0 for flat_terms in [flat("term")] for i in range(len(examples))])
        model.slope, model.offset = calibrate(votes, model.labels)
        alike = {}
        for id_, label, mark in zip(examples["id"].to_pylist(), examples["label"].to_pylist(), examples["content"].to_pylist()):
            if mark != EMPTY:
                alike.setdefault(mark, []).append((label, id_))
        # Examples of the very same text decide alone, with one more that has the label as often as all examples have.
        model.copies = {m: (max(e)[1], max(e)[0], (sum(label for label, _ in e) + share) / (len(e) + 1)) for m, e in alike.items()}
    return model


def judge(texts: pa.Array, model: Model) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and nearest examples of each text."""
    row, term, count, _ = term_counts(texts, model.terms)
    weight = vector(row, model.idf[term] * (1 + np.log(count)), len(texts))
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    votes, evidence = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for i in np.flatnonzero(np.diff(cuts)):
        found, cosine = model.nearest(term[cuts[i] : cuts[i + 1]], weight[cuts[i] : cuts[i + 1]])
        votes[i] = model.vote(found, cosine)
        evidence[i] = [{"id": model.ids[j], "label": int(model.labels[j]), "cosine": float(c)} for j, c in zip(found, cosine)]
    scores = model.score(votes)
    for i, text in enumerate(texts if model.copies else []):
        if same := model.copies.get(content(text)):
            scores[i] = same[2]
            evidence[i] = [{"id": same[0], "label": same[1], "cosine": 1.0}, *(e for e in evidence[i] if e["id"] != same[0])][:NEAREST]
    return scores, evidence


def score(docs: DataFrame, model: Model, key: str, column: str = "text") -> DataFrame:
    """(key, score, evidence) for every row: the label's chance, and the nearest examples with label and cosine.

    Depends on the text alone. Null and empty texts, and those without a marking term, get the score of no likeness.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), text_of(column).alias("text"))
    near = pa.list_(pa.struct({"id": pa.string(), "label": pa.int32(), "cosine": pa.float64()}))

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            scores, evidence = judge(batch["text"], shared.value)
            yield pa.record_batch([batch["key"], pa.array(scores), pa.array(evidence, near)], names=["key", "score", "evidence"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double, evidence array<struct<id:string,label:int,cosine:double>>").withColumnRenamed("key", key)


def below(docs: DataFrame, model: Model, limit: float = 0.5, column: str = "text") -> DataFrame:
    """The rows of docs, unchanged, whose text scores below the limit."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, column, 1 << 20):
            yield batch.filter(pa.array(judge(batch[column], shared.value)[0] < limit))

    return docs.mapInArrow(run, docs.schema)
