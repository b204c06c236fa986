"""Text operators on odd rows: nulls, repeated rows, clashing column names and empty tables; and against brute force. All texts are made up."""

import collections
import hashlib
import math
import time
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concordia.llm import decontamination, extraction, mixing, near_duplicates, search, sharding, token_files, tokenization, toxicity, warc
from tests.llm.test_texts import prose, rich_prose, tokenizer

CLASHING = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, _start long, _row long, _bucket long, row string, component string, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", 1, "k", "i", 7, 7, 7, "r", "c", 0.5) for i, t in rows], CLASHING)


def toxic_scores(docs, labels=None):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic") if labels is None else labels
    return toxicity.score(docs, toxicity.fit(docs, labels, "doc_id", "toxic"), "doc_id")


OPERATORS = {
    "shards": lambda d: sharding.assign_shards(d, "doc_id", 5),
    "archives": lambda d: warc.read_archives(d.sparkSession, warc.write_archives(d, "doc_id", "source", "text")),
    "mixing": lambda d: mixing.score(d, "doc_id", F.col("doc_id") % 3 > 0),
    "extraction": lambda d: extraction.extract(d, "text"),
    "leaks": lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id as item_id", "text"), "doc_id", "item_id").select("doc_id").distinct(),
    "toxicity": toxic_scores,
    "copies": lambda d: near_duplicates.components(d, "doc_id"),
    "coding": lambda d: tokenization.decode(tokenization.encode(d, "doc_id", tokenizer()), tokenizer()),
    "token files": lambda d: token_files.read_tokens(token_files.write_tokens(d, "doc_id", tokenizer(), end_id=0)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    texts = [prose(1, 80), prose(1, 80), prose(2, 80), None, "", " \n", "x"]
    docs = table(spark, [*enumerate(texts), (2, texts[2])])
    want = 4 if name == "leaks" else 8  # every text with words holds itself
    assert OPERATORS[name](docs).count() == want
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_shards_and_archives_equal_brute_force(spark):
    docs = table(spark, [(i, prose(i % 40, 210)) for i in range(120)])
    got = sharding.assign_shards(docs, "doc_id", 6).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert (r["_start"], r["row"], r.grown_shard in (r.shard, 6)) == (7, "r", True)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 120
    records = {int(r.record_id[9:]): r for r in OPERATORS["archives"](docs).collect()}
    for i, r in records.items():
        payload = prose(i % 40, 210).encode()
        first = i % 40 + 80
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", f"urn:page:{first}"))
        assert (r.payload_bytes, r.digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_base_scores_equal_brute_force(spark):
    texts = ["a b a", "b c", "A d\td", "z a", None]
    got = {r.doc_id: r for r in mixing.score(table(spark, enumerate(texts)), "doc_id", F.col("doc_id") < 3).collect()}
    tokens = [(t or "").lower().split() + ["<end>"] for t in texts]
    counts = collections.Counter(t for ts in tokens[:3] for t in ts)
    n = sum(counts.values())
    for i, own in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own))


def test_copies_of_labelled_texts_are_found_and_nothing_is_toxic_without_labels(spark):
    docs = table(spark, [(i, rich_prose(i, 50)) for i in range(40)] + [(50, rich_prose(3, 50).upper() + "\n"), (51, rich_prose(4, 50))])
    labels = docs.filter("doc_id < 40").selectExpr("doc_id", "cast(doc_id = 3 as int) as toxic")
    assert {r.doc_id for r in toxic_scores(docs, labels).collect() if r.score >= 0.5} == {3, 50}
    assert toxic_scores(docs, labels.limit(0)).filter("score >= 0.5").count() == 0
    model = toxicity.fit(docs, labels.limit(0), "doc_id", "toxic")
    assert toxicity.below(docs, model).count() == 42


def test_article_text_survives_compound_names_and_unclosed_tags():
    page = "<article><h1>T</h1><div class='search-results-explained'><p>Kept, all of it.</p></div><ul class='comment-list'><li>No</ul></article>"
    assert extraction.main_text(page) == "T\n\nKept, all of it."
    start = time.time()
    for bad in ("<a " * 300_000 + '"', "<b>" * 300_000 + "x", "<i>x</b>" * 100_000, "<li><b>" * 100_000):
        extraction.main_text(bad)
    assert time.time() - start < 60


def test_corpus_stages_keep_clean_documents(spark, tmp_path):
    item = rich_prose(900, 40)
    rows = [(i, rich_prose(i, 120)) for i in range(60)] + [(60, rich_prose(5, 120)), (61, f"{rich_prose(800, 60)} {item} {rich_prose(801, 60)}"), (62, None), (63, "")]
    rows += [(i, f"{rich_prose(i, 60)} grumblor snarkvel {rich_prose(i + 500, 60)}") for i in range(70, 100)]
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(i, 1, int(i >= 70)) for i, _ in rows if i not in (62, 63)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(60), 62, 63}
    assert kept[7].text == rows[7][1] and kept[62].text == "" and kept[62].n_tokens == 0
    assert zlib.crc32(kept[7].ids) and len(kept[7].ids) == 4 * kept[7].n_tokens
