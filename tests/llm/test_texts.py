"""Text operators against brute force, round trips and odd rows. All texts and pages are made up for the tests."""

import io
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concordia.llm import decontamination, extraction, mixing, near_duplicates, search, sharding, token_files, tokenization, toxicity, warc
from concordia.llm.common import slices

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ba", "do", "fe", "gi", "ha", "ju")]
TEXTS = "id long, text string"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rich_prose(seed: int, n: int) -> str:
    return " ".join(map("".join, zip(prose(seed, n).split(), prose(seed + 1000, n).split())))


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_growing_by_a_shard_moves_rows_only_into_it(spark):
    rows = spark.createDataFrame([(i % 190,) for i in range(200)] + [(None,)], "id long")
    got = sharding.assign_shards(rows, "id", 7).collect()
    assert all(r.grown_shard in (r.shard, 7) for r in got) and any(r.grown_shard == 7 for r in got)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archives_return_every_page_at_any_range(spark):
    page = "<p>" + prose(1, 300) + "</p>"
    rows = [(1, "http://a.example/é", page), (2, None, page), (3, "x", None), (4, "y", "short"), (5, "z", "short")]
    folder = warc.write_archives(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html")
    for size in (97, 1 << 20):
        got = {r.record_id[9:]: r for r in warc.read_archives(spark, folder, size).collect()}
        assert {k: r.record_type for k, r in got.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"}
        assert got["1"].refers_to == "urn:page:2" and got["1"].payload_bytes == len(page)
        assert bytes(got["2"].payload).decode() == page and got["3"].payload_bytes == 0


def test_coding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "  two  spaces\n\n end ", "it's 42, né <|endoftext|> x", "日本   語", "a" * 5000, prose(2), prose(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    model = Tokenizer.from_file(tokenizer())
    want = {i: model.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for most in (1 << 18, 4):  # nearly all words frequent, nearly all rare
        got = tokenization.decode(tokenization.encode(docs, "id", tokenizer(), most=most), tokenizer()).collect()
        assert {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want
        assert {r.id: r.text for r in got} == {i: t or "" for i, t in enumerate(texts)}
    files = token_files.read_tokens(token_files.write_tokens(docs, "id", tokenizer(), end_id=0)).orderBy("key").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in files] == [want[i] + [0] for i in range(len(texts))]
    assert [r.start for r in files] == [0, *itertools.accumulate(len(want[i]) + 1 for i in range(len(texts) - 1))]


def test_coding_moves_no_text_between_tasks(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)], TEXTS)
    plan = tokenization.encode(docs, "id", tokenizer(), most=4)._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
@pytest.mark.parametrize("bits", [False, True])
def test_planes_give_the_ids_back(n, bits):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), n) == ids).all()


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for seed in range(12):
        words = prose(seed, 80).split()
        for copy in range(4):
            own = list(words)
            own[10 * copy + 3] = "changed"
            texts.append(" ".join(own if copy else words))
    texts += ["", None, "one", "ONE", "one two three"]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.components(spark.createDataFrame(list(enumerate(texts)), TEXTS), "id").collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_copies_edited_apart_join_their_original(spark):
    original = rich_prose(7, 300).split()
    texts = [" ".join(original)]
    for copy in range(2000):
        own = list(original)
        for at in random.Random(copy).sample(range(5, 295, 10), 7):
            own[at] = f"edit{copy}x{at}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], TEXTS)
    got = near_duplicates.components(docs, "id").collect()
    assert len(got) == 2001 and {r.component_id for r in got} == {1} and [r.id for r in got if r.kept] == [1]


def test_corpus_keeps_texts_alike_in_four_words_but_not_in_five(spark):
    words = rich_prose(3, 80).split()
    edited, copy = list(words), list(words)
    edited[20] = edited[50] = copy[40] = "changed"  # 0.81 alike in four words, 0.77 in five; the copy 0.90 and 0.88
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, edited, copy))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 1}


def test_corpus_tokens_need_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    encoded = corpus_pipeline.encode_tokens(spark, docs, "")
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {(r.doc_id, r.n_tokens > 0, r.text) for r in encoded.collect()} == {(1, True, "Two words"), (2, False, "")}


@pytest.mark.parametrize("main", [0, 30])
def test_all_members_of_a_bucket_in_different_components_are_compared(spark, main):
    sets = [np.random.default_rng(i // 2).integers(0, 1 << 63, 400, dtype=np.uint64) for i in range(600)]
    shared = np.random.default_rng(9999).integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.concatenate([s, shared]) for s in sets]
    rows = [(i, len(s), r.tobytes()) for i, (s, r) in enumerate(zip(sets, near_duplicates.sketch(sets)))]
    classes = spark.createDataFrame(rows, "id long, n long, registers binary")
    members = spark.createDataFrame([(0, 0, i, 0 if i < main else i) for i in range(600)], "band int, key long, id long, component long")
    got = {(r.a, r.b) for r in near_duplicates.across(members, classes, 0.8).collect()}
    assert got == {(i + 1, i) for i in range(main, 600, 2)}


def test_blocks_report_few_links_of_many_texts_alike(spark):
    shared = np.random.default_rng(1).integers(0, 1 << 63, 180, dtype=np.uint64)
    sets = [np.unique(np.concatenate([shared, np.random.default_rng(i).integers(0, 1 << 63, 60 if i % 3 == 2 else 10, dtype=np.uint64)])) for i in range(600)]
    rows = [(i, len(s), r.tobytes(), s.tobytes()) for i, (s, r) in enumerate(zip(sets, near_duplicates.sketch(sets)))]
    known = spark.createDataFrame(rows, "id long, n long, registers binary, shingles binary")
    members = spark.createDataFrame([(0, 0, i, i) for i in range(600)], "band int, key long, id long, component long")
    links = near_duplicates.across(members, known.drop("shingles"), 0.8, known.select("id", "shingles"), 80).collect()
    assert len(links) < 10 * 600  # of 79,800 linked pairs
    assert all(5 * len(np.intersect1d(sets[r.a], sets[r.b])) >= 4 * len(np.union1d(sets[r.a], sets[r.b])) for r in links)
    pairs = near_duplicates.joining(np.array([r.a for r in links]), np.array([r.b for r in links]))
    assert len(pairs) == 399 and not any(i % 3 == 2 for r in links for i in (r.a, r.b))


def test_pairs_of_one_group_name_each_text_twice_at_most(spark):
    pairs = spark.createDataFrame(list(itertools.combinations(range(40, 0, -1), 2)), "a long, b long")
    ids = [r.id for r in near_duplicates.named(pairs).collect()]
    assert set(ids) == set(range(1, 41)) and max(map(ids.count, ids)) <= 2


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 12)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[7].tolist()), (301, None), (302, [1.0, None]), (303, [float("nan")])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    got = search.top_k(table, table.filter("id % 50 = 0"), "id", "v", 5).collect()
    whole = np.floor(np.vstack([vectors, vectors[7]]) * 256)
    want = set()
    for q in range(0, 301, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(301), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, got)) == want


def test_search_counts_repeated_rows_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(10)]
    table = spark.createDataFrame(rows + [rows[9]] * 7, "id long, v array<double>")
    got = search.top_k(table, spark.createDataFrame([rows[1]] * 2, table.schema), "id", "v", 5).collect()
    assert sorted((r.rank, r.id) for r in got) == [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5)]


def test_search_copies_neither_shards_nor_queries(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "id long, v array<double>")
    found = search.top_k(table, table.filter("id % 50 = 0"), "id", "v", 5)
    plan = found._jdf.queryExecution().toString()
    assert "Join" not in plan and "Broadcast" not in plan and "Generate" not in plan
    assert found.count() == 10


def test_main_text_keeps_headings_and_paragraphs_beside_the_container():
    body = "".join(f"<p>{prose(i, 40)}, and so on, as told.</p>" for i in range(4))
    lead, last = prose(8, 30), "That was all."
    around = "<p><a href=x>All our other stories and offers of this week, in one long list that nobody reads to its end</a></p><p>Page 3</p>"
    page = f"<body><div><h1>Title</h1><p>{lead}</p><div>{body}</div><p>{last}</p>{around}</div></body>"
    got = extraction.main_text(page).split("\n\n")
    assert got[:2] == ["Title", lead] and got[-1] == last and len(got) == 7


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<title>t</title><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies, yes</div><article><h1>A &amp; B</h1>"
        "<p>First,\n text <b>bold</b><p>Second<br>line</p><script>'</p>'</script></article><div id=comments><p>Nice, very nice, indeed</p></div><footer>f</footer"
    )
    assert extraction.main_text(page) == "A & B\n\nFirst, text bold\n\nSecond line"
    assert extraction.main_text("") == extraction.main_text("<nav>x</nav>") == ""


def test_leaks_are_found_also_when_reworded(spark):
    items = [(i, rich_prose(100 + i, 30)) for i in range(5)] + [(5, None), (6, "")]
    reworded = items[1][1].split()
    reworded[4] = reworded[15] = "otherwise"
    docs = [(i, rich_prose(i, 200)) for i in range(30)] + [(i, "the of and") for i in range(60, 90)] + [(90, f"{rich_prose(50, 40)} {items[0][1]} {rich_prose(51, 40)}"), (91, f"{rich_prose(52, 40)} {' '.join(reworded)}"), (92, None), (93, f"{rich_prose(53, 9)} the of and to in is {rich_prose(54, 9)}")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item long, text string"), "id", "item")
    assert {(90, 0), (91, 1)} == {(r.id, r.item) for r in got.collect()}


def test_leaks_are_checked_where_the_texts_are(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)], TEXTS)
    found = decontamination.find_leaks(docs, docs.filter("id = 3").withColumnRenamed("id", "item"), "id", "item")
    plan = found._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert [(r.id, r.item) for r in found.collect()] == [(3, 3)]


def test_toxicity_on_held_out_texts(spark):
    rude = ["grumblor", "snarkvel", "blightom"]
    docs = [(i, prose(i) + (f" {rude[i % 3]} {rude[i % 2]}" if i % 4 == 0 else "")) for i in range(160)] + [(160, ""), (161, None)]
    table = spark.createDataFrame(docs, TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "id long, toxic int")
    got = {r.id: r.score >= 0.5 for r in toxicity.score(table, toxicity.fit(table, labels, "id", "toxic"), "id").collect()}
    assert got == {i: i % 4 == 0 and i < 160 for i in range(162)}


def test_scores_prefer_familiar_texts(spark):
    docs = [(i, prose(i)) for i in range(80)] + [(80, "zq xv " * 30), (81, None)]
    scored = mixing.score(spark.createDataFrame(docs, TEXTS), "id", F.col("id") < 70).collect()
    rate = {r.id: r.score / r.n_tokens for r in scored}
    assert len(rate) == 82 and min(rate[i] for i in range(70, 80)) > rate[80]
    assert all(r.score < 0 for r in scored) and {r.n_tokens for r in scored if r.id == 81} == {1}


def test_mixing_weights_are_learned_from_every_text(spark):
    # Made-up texts, more than 2,000 of them, in one partition.
    texts = [f"w{i % 7} w{i % 11} w{i % 5}" for i in range(2500)]
    words = pa.array([f"w{i}" for i in range(11)])
    code = mixing.Code.build(words, np.full(11, 100.0), len(texts), 0, 10)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    tables = mixing.count_contexts(docs, code)
    shared = spark.sparkContext.broadcast(code), spark.sparkContext.broadcast(tables)
    weights, n = mixing.START, 0
    for batch in slices(docs.toArrow().to_batches(), "text", 1 << 16):
        weights = mixing.mix(mixing.Decisions(batch["text"], code), tables, weights, len(batch), learned=True)[1].mean(0)
        n += len(batch)
    assert n == 2500
    assert np.allclose(mixing.fit_weights(docs, *shared), weights, atol=1e-4)
