"""Quality rules kept as a ledger of failure bits, with policies applied afterwards.

Every text is measured once and every rule is evaluated once; a failed rule
sets its bit. What to reject is a separate, versioned choice: a policy is a
set of rules whose failure rejects a document. Changing a policy, or asking
what one rule costs, works on the stored bits and never reads a text again.

Words are runs of characters other than space and the controls U+0009 to
U+000D. A null or empty text has no words and counts as zero throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_upper long, n_lines long, n_dup_lines long, n_repeat_words long"
)


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` gives a boolean column."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules whose failure rejects a document."""

    version: str
    rejects_on: tuple[str, ...]

    def mask(self, rules: Sequence[Rule]) -> int:
        unknown = set(self.rejects_on) - {r.name for r in rules}
        if unknown:
            raise ValueError(f"policy {self.version} names unknown rules: {sorted(unknown)}")
        return sum(1 << r.bit for r in rules if r.name in self.rejects_on)


RULES = (
    Rule(0, "too_short", lambda m: m["n_words"] < 20),
    Rule(1, "repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule(2, "symbols", lambda m: 100 * m["n_symbols"] > 3 * m["word_chars"]),
    Rule(3, "repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(4, "upper_case", lambda m: 100 * m["n_upper"] > 40 * m["word_chars"]),
    Rule(5, "long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
)
BASE_POLICY = Policy("base-1", ("too_short", "repeated_windows"))
CORPUS_POLICY = Policy("corpus-1", tuple(r.name for r in RULES))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of 8 words that occur twice or more, the first occurrence included."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    key = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    step, factor = 1, np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        while step < window:
            key = key[:-step] + key[step:] * factor
            step, factor = 2 * step, factor * factor
    ordered = np.sort(key)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # Equal windows give equal sums; numbering the distinct windows themselves rules out the reverse.
    _, number = np.unique(np.array(words, object), return_inverse=True)
    step = 1
    while step < window:
        _, number = np.unique(number[:-step] * (len(words) + 1) + number[step:], return_inverse=True)
        step *= 2
    twice = np.bincount(number)[number] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:starts] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of `MEASURES`."""
    if not text:
        return (0,) * 7
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text) - int(counts[9:14].sum() + counts[32]),
        int(counts[list(SYMBOLS)].sum()),
        int(counts[65:91].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measure_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=names)


def measurements(text: Column) -> Column:
    """Struct column with every measurement of a text column."""
    return F.pandas_udf(_measure_batches, MEASURES)(text)


def failure_bits(m: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One bigint with the bit of every failed rule set."""
    return reduce(
        Column.bitwiseOR,
        (F.when(r.fails(m), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("bigint") for r in rules),
    )


def rejected(bits: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether ``policy`` rejects a document with these failure bits."""
    return bits.bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) != 0


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id, every measurement and ``failures``, one row per row of ``docs``.

    Only ``doc_id`` and ``text`` are read; other columns, whatever their names, play no part.
    """
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", failure_bits(F.col("m"), rules).alias("failures"))


def ablations(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by its distinct bit patterns, so policies are compared on a few rows.
    """
    patterns = ledger.groupBy("failures").count()
    spark = ledger.sparkSession
    cases = spark.createDataFrame(
        [(p.version, r.name, 1 << r.bit, p.mask(rules)) for p in policies for r in rules if r.name in p.rejects_on],
        "policy string, rule string, bit long, mask long",
    )
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return (
        patterns.join(F.broadcast(cases), hit)
        .groupBy("policy", "rule")
        .agg(F.sum("count").alias("failed"), F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("only_this_rule"))
    )


def keep_by_rules(docs: DataFrame, policy: Policy = CORPUS_POLICY) -> DataFrame:
    """The rows of ``docs`` that ``policy`` accepts, with their columns unchanged."""
    return docs.where(~rejected(failure_bits(measurements(F.col("text"))), policy))
