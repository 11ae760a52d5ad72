"""Conversations formatted for training as prefix trees.

Conversations that begin with the same turns share them. Sorted by their
turns, conversations follow each other as the leaves of their prefix tree do,
so walking down the sorted rows visits the tree depth first and each turn is
written once. A tree is cut into sequences of bounded length; a sequence
repeats the turns above its first leaf. Every turn, a node, says where it
begins, at which position its tokens count on from the turn before it, and
which intervals of the sequence it attends to: its ancestors'.

The template marks a turn as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. The marks are tokens of their own. Inside texts, control
strings of this and other common templates get a backslash after their first
character, and one more if they have some, which can be undone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
ESCAPE, UNESCAPE = re.compile(CONTROL), re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))
# How the vocabulary cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 8192
# Conversations taken from a batch at a time.
READ_CHUNK = 50
# Tokens or characters in a batch of results, from which on it is handed over.
WRITE_CHUNK = 200_000
SCHEMA = (
    "tokens array<int>, positions array<int>, "
    "nodes array<struct<begin: int, end: int, text_begin: int, text_end: int, parent: int, loss: boolean, "
    "attends: array<struct<begin: int, end: int>>>>, "
    "leaves array<struct<conv_id: long, node: int>>"
)
INTERVAL = {"begin": pa.int32(), "end": pa.int32()}
NODE = INTERVAL | {
    "text_begin": pa.int32(), "text_end": pa.int32(), "parent": pa.int32(), "loss": pa.bool_(), "attends": pa.list_(pa.struct(INTERVAL)),
}
SEQUENCE = pa.schema({
    "tokens": pa.list_(pa.int32()), "positions": pa.list_(pa.int32()), "nodes": pa.list_(pa.struct(NODE)),
    "leaves": pa.list_(pa.struct({"conv_id": pa.int64(), "node": pa.int32()})),
})
TURN = {"role": pa.string(), "text": pa.string(), "loss": pa.bool_(), "formatted_chars": pa.int64()}
CONVERSATION = pa.schema({"conv_id": pa.int64(), "turns": pa.list_(pa.struct(TURN))})


def escape(text: str) -> str:
    """The text with its control strings defused."""
    return ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return UNESCAPE.sub(r"\1\2\3", text)


@lru_cache(maxsize=2)
def chat_encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file's text, with the two marks as further tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    size = max(merges.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={START: size, END: size + 1})


def _written(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of the rows, which come with their sizes, so that a task holds few of its results at a time."""
    some, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*some, strict=True), schema, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in columns], schema=schema)

    for n, row in rows:
        some.append(row)
        size += n
        if size >= WRITE_CHUNK:
            yield batch()
            some, size = [], 0
    if some:
        yield batch()


class _Sequence:
    """One sequence as it grows, leaf by leaf."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.start, self.end = encoding, *([encoding.encode_single_token(x)] for x in (START, END))
        self.tokens, self.positions, self.size = [], [], 0
        # The turns down to the last one, each with its node and the position that follows it.
        self.nodes, self.leaves, self.path = [], [], []

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            _, parent, position = self.path[-1] if self.path else (None, -1, 0)
            head = self.encode(role.replace("\\", r"\\").replace("\n", r"\n") + "\n")
            body = self.encode(escape(text))
            begin, text_begin = self.size, self.size + 1 + len(head)
            text_end = text_begin + len(body)
            attends: list[dict] = []
            if parent >= 0:
                above = self.nodes[parent]
                attends = [dict(x) for x in above["attends"]]
                if attends and attends[-1]["end"] == above["begin"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"begin": above["begin"], "end": above["end"]})
            self.size = text_end + 1
            after = position + self.size - begin
            self.tokens += [self.start, head, body, self.end]
            self.positions.append(np.arange(position, after, dtype=np.int32))
            self.path.append(((role, text), len(self.nodes), after))
            self.nodes.append({
                "begin": begin, "end": self.size, "text_begin": text_begin, "text_end": text_end,
                "parent": parent, "loss": role == "assistant", "attends": attends,
            })
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def row(self) -> tuple[int, tuple]:
        tokens = np.concatenate(self.tokens, dtype=np.int32, casting="unsafe")
        return self.size, (tokens, np.concatenate(self.positions), self.nodes, self.leaves)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, READ_CHUNK):
            ids, talks = (batch.column(c).slice(start, READ_CHUNK).to_pylist() for c in ("conv_id", "turns"))
            for conv_id, turns in zip(ids, talks, strict=True):
                yield None if conv_id is None else int(conv_id), [(t["role"], t["text"]) for t in turns]


def _sequences(batches: Iterator[pa.RecordBatch], ranks: str, most: int) -> Iterator[tuple[int, tuple]]:
    encoding, current = chat_encoding(ranks), None
    for conv_id, turns in _conversations(batches):
        if current and (current.size >= most or current.path[0][0] != turns[0]):
            yield current.row()
            current = None
        current = current or _Sequence(encoding)
        current.add(conv_id, turns)
    if current:
        yield current.row()


def write_sequences(batches: Iterator[pa.RecordBatch], ranks: str, most: int) -> Iterator[pa.RecordBatch]:
    """The sequences of conversations that come sorted by their turns."""
    return _written(_sequences(batches, ranks, most), SEQUENCE)


def format_conversations(turns: DataFrame, ranks: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token sequences of all conversations in ``turns`` (conv_id, turn, role, text).

    ``ranks`` is the text of a rank file. Rows are ordered by turn, then role and
    text; repeated rows stay. A null role or text is an empty one. Rows without
    conv_id are one conversation. A sequence takes no new conversation once it
    has ``most`` tokens. Loss is on what assistants say, once per shared turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    return talks.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: write_sequences(batches, ranks, most), SCHEMA
    )


def _said(encoding: tiktoken.Encoding, tokens: np.ndarray, cuts: tuple[int, ...], loss: bool) -> dict:
    """A turn from its tokens, cut where it and its text begin and end."""
    head, text, end = (encoding.decode(tokens[a:b].tolist()) for a, b in pairwise(cuts))
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head.removeprefix(START).removesuffix("\n"))
    return {"role": role, "text": unescape(text), "loss": loss, "formatted_chars": len(head) + len(text) + len(end)}


def _leaves(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[tuple[int, tuple]]:
    encoding = chat_encoding(ranks)
    for batch in batches:
        for row in range(batch.num_rows):
            tokens, nodes, leaves = (batch.column(c)[row].values for c in ("tokens", "nodes", "leaves"))
            tokens = tokens.to_numpy()
            *cuts, parents, loss = (nodes.field(c).to_pylist() for c in ("begin", "text_begin", "text_end", "end", "parent", "loss"))
            said = [_said(encoding, tokens, *x) for x in zip(zip(*cuts, strict=True), loss, strict=True)]
            for leaf in leaves.to_pylist():
                path, node = [], leaf["node"]
                while node >= 0:
                    path.append(said[node])
                    node = parents[node]
                yield sum(turn["formatted_chars"] for turn in path), (leaf["conv_id"], path[::-1])


def read_sequences(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """The conversations in formatted sequences, one for each leaf."""
    return _written(_leaves(batches, ranks), CONVERSATION)


def read_conversations(sequences: DataFrame, ranks: str) -> DataFrame:
    """The conversations in formatted sequences: conv_id and turns as role, text, loss and formatted_chars."""
    turns = "turns array<struct<role: string, text: string, loss: boolean, formatted_chars: long>>"
    return sequences.select("tokens", "nodes", "leaves").mapInArrow(
        lambda batches: read_sequences(batches, ranks), f"conv_id long, {turns}"
    )
