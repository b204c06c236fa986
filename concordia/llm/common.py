"""What several text operators share: word splitting in Arrow batches, bounded word tables, files written by tasks."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_of(column: str) -> Column:
    """The column as text, null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def trim_memory() -> None:
    """Give freed memory that the C library has kept back to the system, where it can."""
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about `limit` bytes of `column`; a longer text stays whole, alone.

    Memory that Arrow has freed but kept goes back to the system after each part, and other memory after the last, as
    several workers share an executor.
    """
    free = pa.default_memory_pool().release_unused
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes):
            if total + size > limit and row > start:
                yield batch.slice(start, row - start)
                free()
                start, total = row, 0
            total += int(size)
        if len(sizes) > start:
            yield batch.slice(start)
            free()
    trim_memory()


class Words(NamedTuple):
    """Words of several texts: `codes` index `vocabulary`; text i has the codes from bounds[i] to bounds[i + 1]."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of each text with A-Z in lower case; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, parents = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(flat, "")
    coded = flat.filter(filled).dictionary_encode()
    counts = np.bincount(parents.filter(filled).to_numpy(zero_copy_only=False), minlength=len(texts))
    return Words(coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)]), coded.dictionary)


def count_words(docs: DataFrame, column: str = "text") -> DataFrame:
    """(word, n, n_docs) over whole texts, counted in each task before the shuffle."""

    def count(batches):
        for batch in slices(batches, column, 32 << 20):
            words = split_words(batch.column(0))
            size = len(words.vocabulary)
            pairs = np.unique(words.rows() * np.int64(size) + words.codes)
            yield pa.record_batch(
                [words.vocabulary, pa.array(np.bincount(words.codes, minlength=size)),
                 pa.array(np.bincount(pairs % max(size, 1), minlength=size))],
                names=["word", "n", "n_docs"],
            )

    parts = docs.select(text_of(column).alias(column)).mapInArrow(count, "word string, n long, n_docs long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def frequent(words: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most `most` words exceed: a table of proven size, found without sorting."""
    step = F.floor(8 * F.log2(F.col("n"))).cast("int")
    steps = sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True)  # a few hundred rows
    least, total = None, 0
    for row in steps:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    return words.filter(step >= least) if least is not None else words.limit(0)


def small_batches(spark: SparkSession, rows: int = 2000, size: str = "8m") -> None:
    """Bound the rows and bytes that Spark hands to Python at once, as texts may be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it (`file:/x`, `hdfs://host/x`, `/x`)."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task or attempt uses. A file counts only once its task's row names it, so what a
    lost or repeated attempt leaves is never read."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
