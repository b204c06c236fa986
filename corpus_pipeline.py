"""Cleans a text corpus and encodes it: toxic texts, near-duplicates and benchmark passages go, the rest becomes tokens.

Every stage takes the documents that the one before it kept, reads them all, and writes Parquet for the next. Null and empty
texts are never toxic, copies or leaks, and become empty lists of tokens. Rows without an id are kept; repeated rows stay
together or go together. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm import decontamination, near_duplicates, tokenization, toxicity
from concordia.llm.jobs import table, tokenizer_path, toxicity_examples
from concordia.session import cut_lineage, fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = toxicity.fit(docs, toxicity_examples(spark, sf_dir), "doc_id", "toxic")
    return toxicity.below(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, alike in their passages of five words, and all others."""
    copies = cut_lineage(near_duplicates.components(docs, "doc_id", width=5).filter("not kept").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"), "doc_id", "item_id")
    return docs.join(cut_lineage(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, their number, and the text decoded from them."""
    # Saved, as a task would else hold the memory of one Python worker for each of the two steps.
    encoded = cut_lineage(tokenization.encode(docs, "doc_id", tokenizer_path()))
    return tokenization.decode(encoded, tokenizer_path()).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's table."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
