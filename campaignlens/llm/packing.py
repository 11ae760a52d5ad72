"""Packing tokenized documents into training sequences with hardly any padding.

Documents are dealt to groups at random, and each group is packed by itself.
Whole sequences are cut off long documents first. What is left is packed by
first-fit decreasing: a tournament tree over the free room of the bins finds
the first bin that a piece fits in. Bins that stay partly empty then give
their pieces to the gaps of fuller ones, cut where a gap ends; the rest of
the last bin is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.word_bpe import shared_encoder

CAPACITY = 4096
GROUP_DOCUMENTS, GROUP_BYTES = 2048, 16 << 20
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class RoomTree:
    """Tournament tree of free room; finds the first of ``bins`` bins with enough."""

    def __init__(self, bins: int, capacity: int):
        self.size = 1 << max(0, (bins - 1).bit_length())
        self.most = [capacity] * (2 * self.size)

    def place(self, length: int) -> int:
        """Put a piece into the first bin with room for it; returns the bin."""
        most, at = self.most, 1
        while at < self.size:
            at *= 2
            if most[at] < length:
                at += 1
        most[at] -= length
        found = at - self.size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every token of every item once."""
    full, rest = [], []
    for item, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(item, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rest.append((item, whole, n - whole))
    rest.sort(key=lambda p: (-p[2], p[0]))
    tree, bins = RoomTree(max(1, len(rest)), capacity), []
    for piece in rest:
        at = tree.place(piece[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    load = [sum(p[2] for p in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: (-load[b], b))
    while len(order) > 1:
        room = capacity - load[order[0]]
        donor = bins[order[-1]]
        if not room:
            full.append(bins[order.pop(0)])
            continue
        item, start, n = donor.pop()
        taken = min(n, room)
        bins[order[0]].append((item, start, taken))
        if taken < n:
            donor.append((item, start + taken, n - taken))
        load[order[0]] += taken
        load[order[-1]] -= taken
        if not donor:
            order.pop()
    return full + [s for b in order for s in _powers_of_two(bins[b], capacity)]


def _powers_of_two(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Cut a part-filled bin into sequences whose lengths are falling powers of two."""
    left, out = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while left:
        want = min(capacity, 1 << (left.bit_length() - 1))
        left -= want
        sequence = []
        while want:
            item, start, n = pieces.pop()
            taken = min(n, want)
            sequence.append((item, start, taken))
            if taken < n:
                pieces.append((item, start + taken, n - taken))
            want -= taken
        out.append(sequence)
    return out


def _pack_group(vocabulary: str, end_id: int, capacity: int, with_ids: bool) -> Callable:
    def packed(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        encode = shared_encoder(vocabulary).encode
        docs = docs.sort_values("doc_id", kind="stable", na_position="last")
        ids = [np.append(encode(t), np.uint32(end_id)).astype("<u4") for t in docs["text"]]
        names = docs["doc_id"].tolist()
        rows = []
        for number, sequence in enumerate(pack([len(x) for x in ids], capacity)):
            offset = 0
            for item, start, n in sequence:
                piece = ids[item][start : start + n].tobytes()
                rows.append((
                    names[item], start, n, zlib.crc32(piece), len(ids[item]), (key[0] << 32) + number, offset,
                    piece if with_ids else None,
                ))
                offset += n
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return out.astype({"doc_id": "Int64"})

    return packed


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 2,
    capacity: int = CAPACITY,
    with_ids: bool = True,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """One row per piece of a document: where it begins, its sequence and its place there.

    ``vocabulary`` is the text of a tokenizers file. Each document is its ids
    followed by ``end_id``, so a null or empty text is one token. ``ids`` holds
    a piece's ids as little-endian unsigned 32-bit numbers, or null without
    ``with_ids``. Rows with a repeated or null doc_id are packed each by
    themselves; an empty table gives no rows. Other columns are not read.
    A group has about ``group_bytes`` of text at most, so where texts are long
    it has fewer documents; all of one text is in the same group.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_DOCUMENTS), -(-size // group_bytes))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)))
    return dealt.groupBy("bucket").applyInPandas(_pack_group(vocabulary, end_id, capacity, with_ids), PIECES)
