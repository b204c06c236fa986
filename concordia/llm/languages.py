"""Language of whole texts by a small convolutional network over their bytes, trained in numpy on labelled texts.

Texts are cut into windows of equal length. Filters of two, three and four bytes slide over a window, each filter keeps its
highest response, and a softmax layer turns these into one probability per language. A text's probabilities are the mean
over its windows, by length. The network learns from a bounded sample of windows and is applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import slices

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
PLACES = WINDOW - max(WIDTHS) + 1  # where all filters fit
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z count as a-z
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (place in the filter, byte, filter)
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all texts, padded with zeros; the number of the first of each text; and the bytes in each window."""
    data = [np.frombuffer(t.as_buffer(), np.uint8) if t.is_valid else np.empty(0, np.uint8) for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    counts = np.maximum(1, -(-sizes // WINDOW))
    starts = np.cumsum(counts) - counts
    flat = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for start, text in zip(starts * WINDOW, data):
        flat[start : start + len(text)] = text
    within = np.arange(len(flat) // WINDOW) - np.repeat(starts, counts)
    return LOWER[flat].reshape(-1, WINDOW), starts, np.clip(np.repeat(sizes, counts) - within * WINDOW, 0, WINDOW)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(x: np.ndarray, labels: list[str], rounds: int = 2, rate: float = 0.01, batch: int = 128) -> Network:
    """Fit the network to windows and their languages by Adam (Kingma and Ba, 2015)."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    draw = np.random.default_rng(1)
    weights = [draw.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS]
    weights += [np.zeros(len(WIDTHS) * FILTERS), draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        order = draw.permutation(len(x))
        for start in range(0, len(x), batch):
            chosen = order[start : start + batch]
            part, size = np.ascontiguousarray(x[chosen].T.astype(np.int64)), len(chosen)
            places, tops = [], []
            for filters in weights[: len(WIDTHS)]:
                response = filters[0].take(part[:PLACES], axis=0, mode="clip")
                for k in range(1, len(filters)):
                    response += filters[k].take(part[k : k + PLACES], axis=0, mode="clip")
                tops.append(response.max(axis=0))
                places.append((response == tops[-1]).argmax(axis=0))
            bias, output, offset = weights[len(WIDTHS) :]
            hidden = np.maximum(np.concatenate(tops, axis=1) + bias, 0)
            error = softmax(hidden @ output + offset)
            error[np.arange(size), y[chosen]] -= 1
            error /= size
            back = error @ output.T * (hidden > 0)
            slopes = []
            for i, (filters, place) in enumerate(zip(weights, places)):
                slope = np.zeros_like(filters)
                for k in range(len(filters)):  # only the bytes below each filter's highest response count
                    np.add.at(slope[k], (part[place + k, np.arange(size)[:, None]], np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, s, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, weights[: len(WIDTHS)], *weights[len(WIDTHS) :])


class Scorer:
    """The network with the responses to all pairs of bytes worked out, so that a place needs three look-ups."""

    def __init__(self, network: Network):
        pair = lambda f: (f[0][:, None] + f[1]).reshape(1 << 16, FILTERS)
        two, three, four = network.filters
        self.network = network
        self.first, self.third, self.last = np.concatenate([pair(two), pair(three), pair(four)], axis=1), three[2], pair(four[2:])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        found = []
        for start in range(0, len(x), 32):  # small enough to stay in the processor's cache
            part = np.ascontiguousarray(x[start : start + 32].T.astype(np.int64))
            pairs = part[:-1] * 256 + part[1:]
            response = self.first.take(pairs[:PLACES], axis=0, mode="clip")
            response[..., FILTERS : 2 * FILTERS] += self.third.take(part[2 : 2 + PLACES], axis=0, mode="clip")
            response[..., 2 * FILTERS :] += self.last.take(pairs[2 : 2 + PLACES], axis=0, mode="clip")
            found.append(response.max(axis=0))
        hidden = np.maximum(np.concatenate(found) + self.network.bias, 0)
        return softmax(hidden @ self.network.output + self.network.offset)


def has_letter(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string").rlike(r"\p{L}"), F.lit(False))


def fit(texts: DataFrame, text: str, language: str, sample: int = 16384, per_text: int = 4, most: int = 256) -> Network | None:
    """Learn from rows with a language and a text that has letters; None if there are none.

    The sample holds about `sample` windows, as many of each language as it has and at most `per_text` of one text, spread over
    the whole text. The `most` commonest languages are learned.
    """
    known = texts.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    known = known.filter(F.col("language").isNotNull() & has_letter("text"))
    counts = known.groupBy("language").count().orderBy(F.col("count").desc(), "language").limit(most).collect()
    if not counts:
        return None
    share = sample / per_text / len(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch]), "text"):
                x, starts, sizes = windows(part["text"])
                counts = np.diff(np.append(starts, len(x)))
                rows = np.repeat(np.arange(len(part)), per_text)
                chosen = starts[rows] + np.tile(np.arange(per_text), len(part)) * counts[rows] // per_text
                chosen, first = np.unique(chosen, return_index=True)
                yield pa.record_batch([pa.array([w.tobytes() for w in x[chosen]], pa.binary()), part["language"].take(pa.array(rows[first]))], names=["window", "language"])

    drawn = known.sampleBy("language", {r["language"]: min(1.0, share / r["count"]) for r in counts}, seed=1)
    table = drawn.mapInArrow(cut, "window binary, language string").toPandas().sort_values(["language", "window"])
    if table.empty:
        return None
    return train(np.frombuffer(b"".join(table["window"]), np.uint8).reshape(-1, WINDOW), table["language"].tolist())


def predict(texts: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """The rows with `lang_pred` and `score`, its probability; columns of these names are replaced.

    A text that is null or has no letter is 'und' with the score 0, as is every text if nothing was learned. Ties go to the
    alphabetically first language. An empty table gives no rows.
    """
    found = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if network:
        shared = texts.sparkSession.sparkContext.broadcast(network)

        @F.pandas_udf("language string, score double")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            scorer = Scorer(shared.value)
            names = np.array(shared.value.languages, object)
            for batch in batches:
                best = []
                for part in slices(iter([pa.record_batch([pa.array(batch, pa.string())], names=["text"])]), "text", 1 << 20):
                    x, starts, sizes = windows(part["text"])
                    chances = np.add.reduceat(scorer(x) * np.maximum(sizes, 1)[:, None], starts)
                    best.append(chances / np.add.reduceat(np.maximum(sizes, 1), starts)[:, None])
                chances = np.concatenate(best) if best else np.empty((0, len(names)))
                yield pd.DataFrame({"language": names[chances.argmax(axis=1)], "score": np.clip(chances.max(axis=1), 0, 1).astype(float)})

        found = F.when(has_letter(text), classify(F.col(text).cast("string"))).otherwise(found)
    rows = texts.withColumn("_found", found)
    return rows.withColumns({"lang_pred": F.col("_found.language"), "score": F.col("_found.score")}).drop("_found")
