"""Conversation repair, hard negatives and languages against brute force and held-out texts. All of it is made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from concordia.llm import conversations, hard_negatives, languages

ORDER = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow the last one
MESSAGES = "conv_id long, turn long, role string, text string, lang string"


def cheapest(rows):
    """(cost, edits) over all ways to edit the rows (initial, fault): a search that only leaves out what costs too much."""
    best = (10**9, "")
    limit = 2 * len(rows)  # deleting all

    def go(at, last, cost, edits):
        nonlocal best
        if cost > min(limit, best[0]):
            return
        if at == len(rows) and last in ("", "a"):
            best = min(best, (cost, edits))
        go(at, "a" if last == "u" else "u", cost + 5, edits + "I")
        if at < len(rows):
            initial, fault = rows[at]
            go(at + 1, last, cost + 2, edits + "D")
            if fault in (None, "truncated"):
                stay = cost + (5 if fault else 0)
                if initial and initial in ORDER[last]:
                    go(at + 1, initial, stay, edits + "K")
                go(at + 1, "a" if last == "u" else "u", stay + 1, edits + "R")

    go(0, "", 0, "")
    return best


def faults(messages):
    seen, out = set(), []
    for _, role, text in messages:
        end = text.strip(" \t\n\v\f\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def made_up_conversations(n):
    draw = random.Random(5)
    for key in range(n):
        for _ in range(draw.randint(1, 7)):
            turn = draw.choice([None, 0, 1, 2, 3, 4, 9])
            yield key, turn, draw.choice(["user", "user", "assistant", "system", "tool", "", None]), draw.choice(["Yes.", "No!", "And", "Why? ", "", " \n", None, "So.", "Go on."])


def test_repairs_are_the_cheapest_and_alphabetically_first(spark):
    rows = list(made_up_conversations(300))
    got = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame([(*r, "x") for r in rows], MESSAGES)).collect()}
    assert len(got) == 300
    for key, group in itertools.groupby(rows, key=lambda r: r[0]):
        known = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x in group]
        known.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        found = faults(known)
        cost, edits = cheapest([(m[1][:1], f) for m, f in zip(known, found)])
        turns = {m[0] for m in known if m[0] is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(known))
        row = got[key]
        assert (row.cost, row.audit) == (cost, edits), known
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert (row.gaps, row.illegal) == (max(turns) - min(turns) + 1 - len(turns) if turns else 0, illegal)


def test_repaired_messages_are_returned_in_order(spark):
    rows = [(1, 5, "user", "Oh"), (1, 1, "system", "Be kind."), (1, 2, "user", "Who are you?"), (1, 3, "user", "Nobody."), (1, 4, "assistant", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], MESSAGES)
    got = [(r.edit, r.old_role, r.role, r.text, r.fault) for r in conversations.repair(table).collect()]
    assert got == [
        ("K", "system", "system", "Be kind.", None), ("K", "user", "user", "Who are you?", None), ("R", "user", "assistant", "Nobody.", None),
        ("D", "assistant", "assistant", "", "blank"), ("D", "user", "user", "Oh", "truncated"),
    ]
    report = conversations.repair_report(table).first()
    assert report.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Who are you?\nassistant:Nobody.").hexdigest()
    assert conversations.repair(table.limit(0)).count() == conversations.repair_report(table.limit(0)).count() == 0


def test_decided_edits_leave_the_search_early():
    search, most, given = conversations.Repair(), 0, 0
    for at in range(5000):
        given += len(search.add((at, "user", "x", None), "ua"[at % 2], None if at % 7 else "truncated"))
        most = max(most, at + 1 - given)
    assert most < 50 and given + len(search.end()) >= 5000


def whole(x):
    return np.floor(np.array(x, float) * 256).astype(int)


def brute_negatives(rows):
    rows = sorted({(i, tuple(v), label) for i, v, label in rows if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)})
    for i, v, label in rows:
        if i % 10:
            continue
        ranked = sorted((-int(whole(v) @ whole(w)), j, other) for j, w, other in rows if j != i)
        for score, j, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            for rank, (negative, n, _) in enumerate(fit, 1):
                yield i, j, rank, n, -score, -negative


@pytest.mark.parametrize("width", [5, 16])
def test_hard_negatives_equal_brute_force(spark, width):
    draw = np.random.default_rng(width)
    vectors = (draw.normal(size=(300, width)) + 0.6).round(1)
    rows = [(i, v.tolist(), int(i % 7 % 3)) for i, v in enumerate(vectors)]
    rows += [rows[3], rows[20], (300, None, 1), (310, vectors[0].tolist(), None), (320, [float("nan")] * width, 1), (330, [None] * width, 1), (340, vectors[20].tolist(), 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, v array<double>, kind int, score string")
    got = hard_negatives.mine(table, F.col("id") % 10 == 0, "id", "v", "kind", shard=64)
    want = set(brute_negatives(rows))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0, "id", "v", "kind").count() == 0


def test_scores_by_subset_sums_are_inner_products():
    draw = np.random.default_rng(1)
    for most in (1, 100, 1 << 19):
        rows, anchors = draw.integers(-most, most, (1100, 24)), draw.integers(-most, most, (9, 24))
        assert (hard_negatives.scores(hard_negatives.to_planes(rows), anchors) == anchors @ rows.T).all()


def test_languages_of_held_out_texts(spark):
    parts = {"xa": "kor lem vit sun".split(), "yb": "öla rüs ñem tié".split(), "zc": "это дом мир кот".split()}
    draw = random.Random(3)
    text = lambda l, n: " ".join("".join(draw.choices(parts[l], k=2)) for _ in range(n))
    known = [(text(l, draw.choice([5, 40, 400])), l, 0.5) for l in parts for _ in range(60)] + [("?!", "xa", 0.5), (None, "yb", 0.5), ("kor", None, 0.5)]
    network = languages.fit(spark.createDataFrame(known, "text string, lang string, score double"), "text", "lang")
    asked = [(text(l, n), l, 0.5) for l in parts for n in (6, 60, 3000)] + [(None, "und", 0.5), ("", "und", 0.5), ("12 - 3?", "und", 0.5)]
    table = spark.createDataFrame(asked, "text string, lang string, score double")
    got = languages.predict(table, network).collect()
    assert len(got) == 12 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in languages.predict(table, languages.fit(table.limit(0), "text", "lang")).collect()} == {"und"}
    assert languages.predict(table.limit(0), network).count() == 0
