"""One function (spark, source_dir) -> DataFrame per job over the text tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm import decontamination, extraction, languages, mixing, near_duplicates, search, sharding, token_files, tokenization, toxicity, warc


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards by document id, with the shard each would have among 41."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, source_dir, "documents").select("doc_id", (F.octet_length(raw) + F.lit(16)).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 40).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encoded = tokenization.encode(table(spark, source_dir, "documents"), "doc_id", tokenizer_path())
    definition = tokenization.read_definition(tokenizer_path())

    def digest(batches):
        decimal = pa.array(map(str, range(1 << 17)))
        sha = lambda values: pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in values], pa.string())
        for batch in tokenization.decode_batches(batches, definition):  # in the same worker, to spare memory
            sizes = pc.divide(pc.binary_length(batch["ids"]), 4)
            ids = decimal.take(pa.array(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4")))
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes.to_numpy())]), pa.int32())
            joined = pc.binary_join(pa.ListArray.from_arrays(bounds, ids), ",")
            yield pa.record_batch([batch["doc_id"], sizes.cast(pa.int64()), sha(joined), sha(batch["text"])], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens written to token files in id order and read back: place, length and checksum."""
    manifest = token_files.write_tokens(table(spark, source_dir, "documents"), "doc_id", tokenizer_path(), end_id=0)

    def check(batches):
        for batch in batches:
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch["ids"]], pa.int64())
            sizes = pc.divide(pc.binary_length(batch["ids"]), 4).cast(pa.int64())
            yield pa.record_batch([batch["key"], batch["start"], sizes, sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(manifest).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives and read back: type, payload length and digest of each record."""
    folder = warc.write_archives(table(spark, source_dir, "pages"), "page_id", "url", "html")
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its near-duplicate component and whether it is the one that stays."""
    return near_duplicates.components(table(spark, source_dir, "documents"), "doc_id")


def held_out(parts: int, part: int) -> Column:
    """Whether the checksum of the document id leaves the remainder `part`; such documents are kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels that toxicity is learned from: four fifths of them."""
    return table(spark, source_dir, "labels").filter(~held_out(5, 0))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = table(spark, source_dir, "documents")
    model = toxicity.fit(docs, toxicity_examples(spark, source_dir), "doc_id", "toxic")
    scored = toxicity.score(docs, model, "doc_id")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, each with the item and how much of it was found."""
    return decontamination.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), "doc_id", "item_id")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extraction.extract(pages, "html").withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = table(spark, source_dir, "embeddings")
    found = search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), "vec_id", "embedding", 5)
    return found.withColumnRenamed("id", "vec_id")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of the ids."""
    scored = mixing.score(table(spark, source_dir, "documents"), "doc_id", ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the languages given for two thirds of the ids."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    network = languages.fit(docs.filter(~held_out(3, 1)), "text", "lang")
    return languages.predict(docs.select("doc_id", "text"), network).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
