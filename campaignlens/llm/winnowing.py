"""Document fingerprints by winnowing, in Spark's own functions throughout.

A text is cut into pieces of at most four characters that never span white
space, so pieces fall into step again at the next word. In scripts without
spaces, such as Chinese, Japanese and Thai, a piece starts at every character
and holds the four after it as well, so a gram there is eight characters that
may start anywhere. Every four pieces in
a row are a gram, hashed by joining hashes of half the length. Of each eight
grams in a row the smallest hash is kept, the rightmost of equal ones, with
its position. So any passage of eleven pieces that two texts share leaves a
common hash in both fingerprints; without spaces, that is fifteen characters.

A null, empty or blank text has an empty fingerprint; one shorter than a gram
is a single gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thai to Myanmar, Khmer, Chinese characters, kana and bopomofo.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u2FDF\u3005-\u3007\u3040-\u312F\u31A0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
# The first group is the piece; the match ends where the next one starts.
PIECE = rf"(?=([^\s{UNSPACED}]{{1,4}}|[{UNSPACED}]{{1,5}}))(?:[^\s{UNSPACED}]{{1,4}}|[{UNSPACED}])"
GRAM, WINDOW = 4, 8  # powers of two, as both are built by doubling
# A kept gram is one number: 39 bits of hash above 24 bits that count positions down.
POSITION_BITS = 24
LAST_POSITION = (1 << POSITION_BITS) - 1


def _joined(name: str, step: int, join) -> Column:
    """Each element joined with the one ``step`` further on; those near the end stay as they are."""
    return F.zip_with(name, F.slice(name, step + 1, F.greatest(F.size(name), F.lit(1))), join)


def _whole(name: str, width: int) -> Column:
    """Without the elements that cover fewer than ``width`` of the originals, but for the first."""
    return F.slice(name, 1, F.greatest(F.size(name) - (width - 1), F.lit(1)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with a column ``name``: the kept grams of ``text`` in order, as an array of numbers.

    Each step is a projection of its own, so that an array is made once however often the next one reads it.
    """
    df = df.withColumn(name, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1)))
    df = df.withColumn(name, F.transform(name, lambda x: F.xxhash64(x)))
    step = 1
    while step < GRAM:
        df = df.withColumn(name, _joined(name, step, lambda a, b: F.xxhash64(a, b)))
        step *= 2
    df = df.withColumn(name, _whole(name, GRAM))
    ranked = F.transform(
        name,
        lambda x, i: F.shiftleft(F.shiftrightunsigned(x, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(
            (F.lit(LAST_POSITION) - i % (LAST_POSITION + 1)).cast("bigint")
        ),
    )
    df = df.withColumn(name, ranked)
    step = 1
    while step < WINDOW:
        df = df.withColumn(name, _joined(name, step, lambda a, b: F.least(a, b)))
        step *= 2
    return df.withColumn(name, F.array_distinct(_whole(name, WINDOW)))


def gram_hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint, without positions."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS))


def gram_positions(fingerprint: Column) -> Column:
    """The positions, in pieces from 0, of a fingerprint's grams."""
    return F.transform(fingerprint, lambda x: F.lit(LAST_POSITION) - x.bitwiseAND(F.lit(LAST_POSITION)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: the hexadecimal numbers of its grams, in order."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), " ")


def likeness(one: Column, other: Column) -> Column:
    """Common hashes among all hashes of two fingerprints, from 0 to 1; two empty ones are alike."""
    a, b = gram_hashes(one), gram_hashes(other)
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(every, F.lit(1)))
