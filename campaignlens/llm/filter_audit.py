"""How document filters interact: what each removes alone, after others, and in every order.

Every text is read once. Four filters look at a text by itself; the fifth
removes texts that a smaller doc_id has too. To find those, every task counts
its texts in a counting Bloom filter, and the filters are added up. A text
with a slot that was counted once is unique. Only the others, true repeats and
a few per cent of the rest, are grouped by their full text's SHA-256.

The failed filters of a document are a bit mask. Documents are then counted by
mask, and as counts add up, every order of the filters follows from at most
128 numbers per part of the corpus.

A null text is an empty one and a null ``lang`` is the part "". Rows with equal
doc_id and text count each, and none of them repeats the other. Rows without
doc_id are counted but neither repeat nor are repeated. Labels are
joined by doc_id; where it has several, one that says 1 is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import permutations
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.plans.storage import new_output_dir, stored_steps

FILTERS = {name: 1 << i for i, name in enumerate("ABCDE")}
MARKS = b"#$%&*|"
# Each block of the Bloom filter has a slot for every value of 16 bits; a text has three slots in one block.
SLOTS = 1 << 16
SHIFTS = (0, 16, 32)
SLOTS_PER_TEXT = 8
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: str) -> int:
    """The mask of the filters A to D that a text fails."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * int(counts[65:91].sum()) > 3 * len(text),
        "D": bool(counts[list(MARKS)].any()),
    }
    return sum(FILTERS[name] for name, failed in fails.items() if failed)


def _examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        texts = [t or "" for t in docs["text"]]
        digests = [hashlib.sha256(t.encode("utf-8", "replace")).digest() for t in texts]
        keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)
        yield pd.DataFrame({
            "doc_id": docs["doc_id"].astype("Int64"),
            "part": docs["lang"].fillna(""),
            "mask": [failed_filters(t) for t in texts],
            "digest": digests,
            "block": keys[:, 0] & (2**62 - 1),
            "slots": keys[:, 1] & (2**62 - 1),
        })


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block, the slots that one text of a batch has and those that several have."""
    for keys in batches:
        slots = np.stack([keys["slots"].to_numpy() >> shift & (SLOTS - 1) for shift in SHIFTS])
        found, times = np.unique(keys["block"].to_numpy() * SLOTS + slots, return_counts=True)
        blocks, begins = np.unique(found // SLOTS, return_index=True)
        rows = []
        for block, part, n in zip(blocks.tolist(), np.split(found % SLOTS, begins[1:]), np.split(times, begins[1:])):
            rows.append((block, part[n == 1].astype(np.uint16).tobytes(), part[n > 1].astype(np.uint16).tobytes()))
        yield pd.DataFrame(rows, columns=["block", "once", "often"])


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the counts of rows sorted by block; gives a bit per slot that was counted more than once."""
    current, counts = None, np.zeros(SLOTS, np.uint8)

    def full() -> pd.DataFrame:
        bits = np.packbits(counts > 1, bitorder="little").view("<i8")
        return pd.DataFrame({"block": [current], "bits": [bits]})

    for parts in batches:
        for block, once, often in parts[["block", "once", "often"]].itertuples(index=False):
            if block != current:
                if current is not None:
                    yield full()
                current, counts = block, np.zeros(SLOTS, np.uint8)
            slots = np.frombuffer(once, np.uint16)
            counts[slots] = np.minimum(counts[slots] + 1, 2)
            counts[np.frombuffer(often, np.uint16)] = 2
    if current is not None:
        yield full()


def repeated_slots(keys: DataFrame) -> DataFrame:
    """block and bits: the merged filter over rows with ``block`` and ``slots``."""
    partial = keys.select("block", "slots").mapInPandas(_count_slots, "block long, once binary, often binary")
    return partial.repartition("block").sortWithinPartitions("block").mapInPandas(_add_up, "block long, bits array<long>")


def _all_repeated(slots: Column, bits: Column) -> Column:
    tests = []
    for shift in SHIFTS:
        slot = F.shiftright(slots, shift).bitwiseAND(F.lit(SLOTS - 1))
        word = F.get(bits, F.shiftright(slot, 6).cast("int"))
        tests.append(F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return reduce(Column.__and__, tests)


def document_failures(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """doc_id, part and mask of failed filters for every row of ``docs`` (doc_id, lang, text).

    ``keep`` stores a DataFrame and returns it read back.
    """
    seen = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").mapInPandas(
        _examine, "doc_id long, part string, mask int, digest binary, block long, slots long"
    ))
    # As many blocks as keep the filter a third full at any number of documents.
    blocks = 1 << max(0, ceil(log2(max(1, seen.count()) * SLOTS_PER_TEXT / SLOTS)))
    seen = seen.withColumn("block", F.col("block").bitwiseAND(F.lit(blocks - 1)))
    merged = keep(repeated_slots(seen))
    # Stored sizes let Spark broadcast a small filter, and split a hot block of a large one.
    tested = keep(seen.join(merged, "block").select("doc_id", "part", "mask", "digest", _all_repeated(F.col("slots"), F.col("bits")).alias("possible")))
    possible = tested.where("possible")
    firsts = keep(possible.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    mask = F.col("mask") + F.when(later, FILTERS["E"]).otherwise(0)
    known = possible.join(firsts, "digest", "left").select("doc_id", "part", mask.alias("mask"))
    return tested.where("not possible").select("doc_id", "part", "mask").union(known)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """Every order and step for one part, from its documents counted by mask, good and toxic."""
    mask, n = counts["mask"].to_numpy(), counts["n"].to_numpy()
    good, toxic = n * counts["good"].to_numpy(), n * counts["toxic"].to_numpy()
    failed = np.array([int(m).bit_count() for m in mask])
    orders = list(permutations(FILTERS))
    rows = []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            own = FILTERS[name]
            fails, left = mask & own > 0, mask & before == 0
            removed = fails & left
            # Of all orders, an equal share has this filter before the others that a document fails.
            shares = len(orders) // failed[fails]
            rows.append((
                counts["part"].iloc[0], "".join(order), step, n[left & ~fails].sum(), n[removed].sum(), n[fails & ~left].sum(),
                n[mask == own].sum(), good[removed].sum(), toxic[removed].sum(), (n[fails] * shares).sum(),
            ))
            before |= own
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove, in each of their 120 orders, per part of the corpus.

    ``labels`` has doc_id, quality and toxic (0 or 1). Intermediate tables go
    to the shared folder of the session. An empty corpus has no parts.
    """
    keep = stored_steps(new_output_dir(docs.sparkSession, "filter-audit"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    found = document_failures(docs, keep).join(marks, "doc_id", "left")
    said = [F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")]
    counts = found.select("part", "mask", *said).groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT)
