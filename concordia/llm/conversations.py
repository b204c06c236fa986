"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong order of roles.

A conversation in order is empty, or one optional system message and then pairs of a user's and an assistant's
message. Every message is kept, given another role or deleted, and empty messages are inserted, at the least total cost.

The edits are found by a Viterbi search over four states, one for each kind of message a repaired conversation may end
with so far. The cheapest way to each state survives. Survivors share a tree of back pointers; what no survivor needs is
dropped, and once all survivors share an ancestor, everything up to it is decided and leaves the task. So a task holds the
undecided end of one conversation only. Where whole stretches cost the same in two ways, as in a run of messages that are
all the user's, they stay undecided up to the first message that tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import slices
from concordia.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # cost of a truncated message that stays

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what an inserted or renamed message makes of each state
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
# IMITATE[p][q]: the most it costs a survivor in state p more than one in q to go on like it to any end.
# A survivor dearer than another by more than that can never win.
IMITATE = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))


class Node:
    """Edits that one survivor added: inserted messages, if any, and the edit of one row."""

    __slots__ = ("parent", "children", "edits", "state", "row")

    def __init__(self, parent, edits, state, row):
        self.parent, self.children, self.edits, self.state, self.row = parent, [], edits, state, row


class Repair:
    """The search over one conversation, row by row. `add` and `end` return the nodes decided by then, in order."""

    def __init__(self):
        self.root = Node(None, "", START, None)
        self.survivors = [(START, 0, self.root)]  # (state, cost, leaf), least text of edits first

    def add(self, row: tuple, initial: str, fault: str | None) -> list[Node]:
        """Extend all survivors by a row. No survivor's edits begin another's, so ties go by the order of survivors."""
        best = {}
        stay = CUT_OFF if fault == "truncated" else 0
        for rank, (state, cost, leaf) in enumerate(self.survivors):
            for inserted in range(3):
                options = [(DELETE, state, 0)]
                if fault in (None, "truncated"):
                    options.append((REROLE, NEXT[state], stay))
                    if (state, initial) in KEPT:
                        options.append((KEEP, KEPT[state, initial], stay))
                for edit, reached, extra in options:
                    found = (cost + COST[edit] + extra, rank, INSERT * inserted + edit, leaf)
                    if reached not in best or found[:3] < best[reached][:3]:
                        best[reached] = found
                state, cost = NEXT[state], cost + COST[INSERT]
        alive = [(f, q) for q, f in best.items() if all(f[0] <= g[0] + IMITATE[p][q] for p, g in best.items())]
        old, self.survivors = self.survivors, []
        for (cost, _, edits, leaf), state in sorted(alive, key=lambda a: a[0][1:3]):
            node = Node(leaf, edits, state, row)
            leaf.children.append(node)
            self.survivors.append((state, cost, node))
        for _, _, leaf in old:
            while not leaf.children and leaf.parent:
                leaf.parent.children.remove(leaf)
                leaf = leaf.parent
        decided = []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            decided.append(self.root)
        return decided

    def end(self) -> list[Node]:
        """The edits still undecided, on the cheapest way to a complete conversation."""
        ends = []
        for rank, (state, cost, leaf) in enumerate(self.survivors):
            inserted = 0
            while state not in COMPLETE:
                state, inserted = NEXT[state], inserted + 1
            ends.append((cost + inserted * COST[INSERT], rank, inserted, leaf))
        _, _, inserted, leaf = min(ends, key=lambda e: e[:3])
        state, way = leaf.state, []
        while leaf is not self.root:
            way.append(leaf)
            leaf = leaf.parent
        return way[::-1] + ([Node(None, INSERT * inserted, state, None)] if inserted else [])


EDITS = "edit string, turn long, old_role string, role string, text string, fault string"


def edit_batches(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Edits of the rows (id, turn, role, text, fault), which come conversation by conversation in order."""
    out, held = [], 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out))
        types = [kind, pa.string(), pa.int64(), *[pa.string()] * 4]
        names = ["id", "edit", "turn", "old_role", "role", "text", "fault"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def write(nodes: list[Node], state: int) -> int:
        nonlocal held
        for node in nodes:
            for edit in node.edits:
                if edit == INSERT:
                    state = NEXT[state]
                    out.append((current, edit, None, None, ROLE[state], "", None))
                    continue
                turn, role, text, fault = node.row
                state = node.state
                out.append((current, edit, turn, role, ROLE[state] if edit == REROLE else role, text, fault))
                held += len(text)
        return state

    search, current, state, last = None, None, START, None
    for batch in batches:
        kind = batch.schema.field("id").type
        for part in slices(iter([batch]), "text"):
            for key, turn, role, text, fault in zip(*(part[c].to_pylist() for c in ("id", "turn", "role", "text", "fault"))):
                if search is None or key != current:
                    if search:
                        write(search.end(), state)
                    search, current, state, last = Repair(), key, START, None
                if fault != "blank" and (turn, role, text) == last:
                    fault = "duplicate"
                last = (turn, role, text)
                state = write(search.add((turn, role, text, fault), role[:1], fault), state)
                if held > size or len(out) > 50_000:
                    yield flush()
                    out, held = [], 0
    if search:
        write(search.end(), state)
    if out:
        yield flush()


def ordered_messages(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(id, turn, role, text, fault): each conversation's messages in one partition, in order, with the first fault of each.

    Messages repeated in one turn follow one another; only the first is without the fault here, the rest show in order.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    messages = rows.select(F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"), known(role).alias("role"), known(text).alias("text"))
    messages = messages.withColumn("content", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    # Contents said more than once in a conversation, with their first turn; saved, so that Spark can split the join.
    said = messages.groupBy("id", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
    said = cut_lineage(said.filter("n > 1").select(F.col("id").alias("said_id"), F.col("content").alias("said"), "first"))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    joined = messages.join(said, F.col("id").eqNullSafe(F.col("said_id")) & (F.col("content") == F.col("said")), "left")
    return joined.select("id", "turn", "role", "text", fault.alias("fault")).repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def repair(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(id, edit, turn, old_role, role, text, fault): every message of each conversation, in order, with its edit.

    Edits are K (kept), R (given the role shown), D (deleted) and I (inserted, without text). Faults are blank, duplicate
    (role and text seen earlier) and truncated (no final mark at the end); the first that applies counts. Blank and duplicate
    messages are always deleted. Of edits that cost the same, the alphabetically first are taken. Messages go by turn,
    null first, then by role and text. A null role or text counts as one space; a null key is a conversation of its own.
    An empty table gives no rows; other columns are left out.
    """
    return ordered_messages(rows, key, turn, role, text).mapInArrow(edit_batches, f"id {_type(rows, key)}, {EDITS}")


def _type(rows: DataFrame, key: str) -> str:
    return rows.schema[key].dataType.simpleString()


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of the edits, which come in order."""

    class Report:
        def __init__(self, key):
            self.key, self.turns, self.first, self.last = key, 0, None, None
            self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            self.illegal, self.cost, self.audit, self.role = 0, 0, [], None
            self.digest, self.empty = hashlib.sha256(), True

        def add(self, edit, turn, old_role, role, text, fault):
            self.audit.append(edit)
            self.cost += COST[edit] + (CUT_OFF if fault == "truncated" and edit != DELETE else 0)
            if edit != INSERT:
                if turn is not None and turn != self.last:
                    self.first = turn if self.first is None else self.first
                    self.turns, self.last = self.turns + 1, turn
                if fault:
                    self.faults[fault] += 1
                self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
                self.role = old_role[:1]
            if edit != DELETE:
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False

        def row(self):
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

    def flush(done):
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["id", *(c.split()[0] for c in REPORT.split(", "))]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    report, done = None, []
    for batch in batches:
        kind = batch.schema.field("id").type
        for key, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or key != report.key:
                if report:
                    done.append(report.row())
                report = Report(key)
            report.add(*edit)
        if len(done) > 10_000:
            yield flush(done)
            done = []
    if report:
        yield flush([*done, report.row()])


def repair_report(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits, and a digest of the repaired messages.

    `gaps` counts the turns missing between the first and the last, `illegal` the neighbours whose roles cannot follow each
    other. The digest is of `role:text`, one message a line. Everything else is as in `repair`.
    """
    found = ordered_messages(rows, key, turn, role, text).mapInArrow(lambda b: report_batches(edit_batches(b)), f"id {_type(rows, key)}, {REPORT}")
    return found.withColumnRenamed("id", key)
