"""Byte-level BPE over a table: frequent words are encoded once for all texts, the others where they stand.

Every text is split at spaces where the tokenizer splits too. The distinct words are counted over all texts. The frequent
ones, a table of bounded size, are encoded once and reach the tasks by broadcast. A task encodes the other words of its
texts itself, so no text or word travels a second time. Ids turn back into text through a table from id to piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from concordia.llm.common import Words, frequent, slices, small_batches, text_of
from concordia.session import cut_lineage

# The pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `flat` that begin at `starts` and have `sizes` items, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Splits texts into words that can be encoded alone, and gives the ids of words, under a tokenizer's JSON definition.

    Runs on tiktoken, which gives the same ids as the tokenizers library when ids follow the order of merges, in a third
    of the time.
    """

    def __init__(self, definition: str):
        import tiktoken

        special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        taken = set(special.values())
        pieces = piece_bytes(definition)
        self.lengths = np.array([len(p) for p in pieces])
        ranks = {piece: i for i, piece in enumerate(pieces) if piece and i not in taken}
        self.model = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        names = "".join(f"|{re.escape(x)}" for x in special)
        # Words that are encoded one by one, as the word before them could change their ids: those without a space and a sign after it.
        self.lone = rf"^[^ ]|^ ?$|^ [^\p{{L}}\p{{N}}\p{{P}}\p{{S}}]{names}"
        # A space starts no word if white space, a special token or the text's end follows.
        self.inner = rf"^([\s\x0b\x{{85}}\p{{Z}}]{names}|$)"
        self.doubtful = np.zeros(256, bool)
        self.doubtful[[*range(9, 14), 0xC2, 0xE1, 0xE2, 0xE3, *(x.encode()[0] for x in special)]] = True

    def split(self, texts: pa.Array) -> Words:
        """Words with the space before them. Joined they give the text again, and so do their ids for the text's ids."""
        lists = pc.split_pattern(texts, " ")
        parts, first = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        sizes, data = pc.binary_length(parts).to_numpy(), np.frombuffer(parts.buffers()[2] or b"", np.uint8)
        at = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts)]
        starts = sizes > 0
        starts[starts] = ~self.doubtful[data[at[starts]]]
        unsure = np.flatnonzero(~starts)
        starts[unsure] = ~pc.match_substring_regex(parts.take(pa.array(unsure)), self.inner).to_numpy(zero_copy_only=False)
        starts[first[:-1]] = True
        begin = np.flatnonzero(starts)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begin, len(parts)), pa.int32()), parts), " ")
        bounds = np.searchsorted(begin, first)
        spaces = np.ones(len(begin), np.int8)
        spaces[bounds[:-1]] = 0
        coded = pc.binary_join_element_wise(pa.array(["", " "]).take(pa.array(spaces)), joined, "").dictionary_encode()
        # A sign at a word's end is a word of its own, which keeps the distinct words few.
        whole, codes = coded.dictionary, coded.indices.to_numpy()
        signed = pc.match_substring_regex(whole, r"\p{L}[.,;:!?]$")
        heads = pc.if_else(signed, pc.utf8_slice_codeunits(whole, 0, -1), whole)
        signs = pc.utf8_slice_codeunits(whole.filter(signed), -1)
        coded, signed = pa.concat_arrays([heads, signs]).dictionary_encode(), signed.to_numpy(zero_copy_only=False)
        sizes = 1 + signed.astype(np.int64)
        at, numbers = np.cumsum(sizes) - sizes, np.empty(int(sizes.sum()), np.int64)
        numbers[at], numbers[at[signed] + 1] = np.split(coded.indices.to_numpy(), [len(whole)])
        return Words(gather(numbers, at[codes], sizes[codes]), np.concatenate([[0], np.cumsum(sizes[codes])])[bounds], coded.dictionary)

    def encode(self, words: pa.Array) -> pa.Array:
        """Each word's ids as little-endian unsigned 32-bit numbers. Most words are encoded in one go and their ids told apart by length."""
        lone = pc.match_substring_regex(words, self.lone).to_numpy(zero_copy_only=False)
        order = np.argsort(lone, kind="stable")
        chained, rest = (words.take(pa.array(part)) for part in np.split(order, [len(words) - int(lone.sum())]))
        ids = np.array(self.model.encode_ordinary("".join(chained.to_pylist())), "<u4")
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(pc.binary_length(chained).to_numpy()), "right")
        own = [self.model.encode(w, allowed_special="all") for w in rest.to_pylist()]
        flat = np.concatenate([ids, *(np.array(x, "<u4") for x in own)]).astype("<u4")
        ends = np.concatenate([[0], cuts, len(ids) + np.cumsum([len(x) for x in own], dtype=np.int64)]) * 4
        coded = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
        return coded.take(pa.array(np.argsort(order)))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts and where each text's ids end; each distinct word is encoded once."""
        words = self.split(texts)
        table = IdTable(self.encode(words.vocabulary))
        return table.of(words.codes), np.concatenate([[0], np.cumsum(table.sizes[words.codes])])[words.bounds]


def read_definition(path: str) -> str:
    """The JSON text at `path`, if words can be encoded alone under it: byte-level BPE with its usual pattern."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    plain = not any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    pairs = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
    ids = [parts["model"]["vocab"][a + b] for a, b in pairs]
    if ids != sorted(ids) or parts["model"]["type"] != "BPE" or parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class IdTable:
    """Ids of numbered words, held as one array."""

    def __init__(self, ids: pa.Array):
        self.sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // 4
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(ids.to_pylist()), "<u4")

    def of(self, words: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[words], self.sizes[words])


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary rows of little-endian unsigned 32-bit ids: row i from ends[i] to ends[i + 1]."""
    return pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def word_table(docs: DataFrame, definition: str, column: str = "text") -> DataFrame:
    """(word, n): every distinct word of the texts and its count."""

    def count(batches):
        encoder, held = Encoder(definition), []
        merged = lambda: pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).combine_chunks().to_batches()
        for batch in slices(batches, "text", 1 << 20):
            words = encoder.split(batch["text"])
            held.append(pa.table({"word": words.vocabulary, "n": np.bincount(words.codes, minlength=len(words.vocabulary))}))
            if len(held) == 8:
                yield from merged()
                held = []
        if held:
            yield from merged()

    words = docs.select(text_of(column).alias("text")).mapInArrow(count, "word string, n long")
    return cut_lineage(words.groupBy("word").agg(F.sum("n").alias("n")))


def encode(docs: DataFrame, key: str, path: str, column: str = "text", most: int = 1 << 18) -> DataFrame:
    """(key, ids): the ids of each whole text as little-endian unsigned 32-bit numbers, one row for each row of docs.

    Equals the tokenizers library without added special tokens. A null text is read as empty and has no ids.
    `most` bounds the frequent words that are broadcast.
    """
    definition = read_definition(path)
    small_batches(docs.sparkSession)

    def encode_words(batches):
        encoder = Encoder(definition)
        for batch in batches:
            yield pa.record_batch([batch["word"], encoder.encode(batch["word"])], names=["word", "ids"])

    common = frequent(word_table(docs, definition, column), most).select("word").mapInArrow(encode_words, "word string, ids binary")
    known = docs.sparkSession.sparkContext.broadcast(common.toArrow().combine_chunks())

    def run(batches):
        encoder = Encoder(definition)
        shared, ids = (known.value[c].combine_chunks() for c in ("word", "ids"))
        for batch in slices(batches, "text", 1 << 20):
            words = encoder.split(batch["text"])
            place = pc.fill_null(pc.index_in(words.vocabulary, shared), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            rare = np.flatnonzero(place < 0)
            place[rare] = len(shared) + np.arange(len(rare))
            own = encoder.encode(words.vocabulary.take(pa.array(rare)))
            table = IdTable(pa.concat_arrays([ids, own]).take(pa.array(place)))
            ends = np.concatenate([[0], np.cumsum(table.sizes[words.codes])])[words.bounds]
            yield pa.record_batch([batch["key"], id_lists(table.of(words.codes), ends)], names=["key", "ids"])

    texts = docs.select(F.col(key).alias("key"), text_of(column).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def piece_bytes(definition: str) -> list[bytes]:
    """The bytes of each id's piece, by id. Byte-level pieces write a byte that is no visible Latin-1 character as
    the next free character from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parts = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in word) for word, i in parts["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode_batches(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut smaller, with `text`, the text that their `ids` stand for."""
    pieces = pa.array([*piece_bytes(definition), b""], pa.binary())
    for batch in slices(batches, "ids", 4 << 20):
        lists = [np.frombuffer(x.as_py() or b"", "<u4") for x in batch["ids"]]
        ids = np.minimum(np.concatenate(lists), len(pieces) - 1)
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pieces.take(pa.array(ids))), b"")
        texts = [x.as_py().decode("utf-8", "replace") if i.is_valid else None for x, i in zip(joined, batch["ids"])]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of `encoded` with `text`, the text that their `ids` stand for. Ids outside the vocabulary give nothing;
    null ids give a null text. The id-to-piece table has the tokenizer's fixed size, so every task holds it."""
    definition, rows = read_definition(path), encoded.drop("text")
    return rows.mapInArrow(lambda b: decode_batches(b, definition), StructType([*rows.schema.fields, StructField("text", StringType())]))
