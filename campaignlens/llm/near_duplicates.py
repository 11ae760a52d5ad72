"""Near-duplicate documents by SuperMinHash, banding, full comparison and union-find.

A document is the set of its runs of two words, lower-cased in A-Z. Two
documents are linked when 100 * common >= 80 * all over these sets, and a
component is whatever links connect.

1. Every text becomes its set's size, a key of the whole set, and a
   SuperMinHash signature cut into bands. Documents with equal sets are one
   from here on.
2. Documents that share a band are candidates. Bands never list their pairs.
   Each document is compared with the most widely shared document of each of its
   bands, the pivot; links merge components.
3. What is known about two documents and their pivot bounds what they can have in
   common. Only pairs in different components that the bound allows are compared.
   So every candidate pair is compared, already connected or proved unlike.

With 36 bands of 5 values, a pair at the threshold shares no band with a
probability below 1e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.components import connected_components
from campaignlens.plans.storage import new_output_dir

BANDS, ROWS = 36, 5
SLOTS = 181  # a prime above BANDS * ROWS, so that every affine map is a permutation of the slots
LEAST_PERCENT = 80
CHUNK = 400


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of two words; one for a single word; none without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(h) == 1:
        return _mix(h + np.uint64(1))
    return np.unique(_mix(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + _mix(h[1:])))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per non-empty set.

    In step j each element offers a value between j and j + 1 to the slot that
    its own permutation of the slots has at j. A set is finished as soon as no
    slot can improve, for long sets after a few steps.
    """
    size = np.array([len(s) for s in sets])
    element = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    lowest = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    slots = np.uint64(SLOTS)
    stride = _mix(element ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(SLOTS - 1) + np.uint64(1)
    at = _mix(element ^ np.uint64(0x14057B7EF767814F)) % slots
    for j in range(SLOTS):
        value = np.uint64(j << 48) | (_mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))) >> np.uint64(16))
        np.minimum.at(lowest.reshape(-1), owner * SLOTS + at.astype(np.int64), value)
        open_sets = np.zeros(len(sets), bool)
        live = np.unique(owner)
        open_sets[live] = lowest[live].max(axis=1) >= np.uint64((j + 1) << 48)
        more = open_sets[owner]
        if not more.any():
            break
        element, owner, stride, at = element[more], owner[more], stride[more], at[more]
        at = (at + stride) % slots
    return lowest


def _band_keys(lowest: np.ndarray) -> np.ndarray:
    values = lowest[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, row])
    return key.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        for first in range(0, len(docs), CHUNK):
            part = docs.iloc[first : first + CHUNK]
            sets = [shingle_set(t) for t in part["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                with np.errstate(over="ignore"):
                    for i, row in zip(full, _band_keys(signatures([sets[i] for i in full])), strict=True):
                        bands[i] = row
            yield pd.DataFrame({
                "id": part["doc_id"].astype("Int64").to_numpy(object, na_value=None),
                "version": part["version"],
                "n": [len(s) for s in sets],
                "key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": bands,
            })


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        for first in range(0, len(docs), CHUNK):
            part = docs.iloc[first : first + CHUNK]
            yield pd.DataFrame({"id": part["doc_id"], "set": [shingle_set(t).view(np.int64) for t in part["text"]]})


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (id, pivot) with the full sets of both, as ``own`` and ``other``.

    A pivot may have a large share of all pairs. They are dealt to as many
    blocks as there are shuffle partitions, each with a copy of the pivot's set.
    """
    blocks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    own = sets.select("id", F.col("set").alias("own"))
    other = sets.select(F.col("id").alias("pivot"), F.col("set").alias("other"))
    copies = dealt.select("pivot", "block").distinct().join(other, "pivot")
    return dealt.join(own, "id").join(copies, ["pivot", "block"]).drop("block")


def _linked(common: Column, n: Column, m: Column) -> Column:
    """Whether sets of n and m shingles, ``common`` of them shared, are alike enough."""
    return 100 * common >= LEAST_PERCENT * (n + m - common)


def _needed(n: Column, m: Column) -> Column:
    """The fewest common shingles that link sets of n and m."""
    return F.ceil(LEAST_PERCENT * (n + m) / F.lit(100 + LEAST_PERCENT))


def _possible_pairs(rest: DataFrame, sets: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs (id, pivot) of one group's documents that may be linked though their components differ.

    ``rest`` has pivot, id, n, common (shingles shared with the pivot), component
    and apart (not in the pivot's component). Two documents share at most the
    lesser of their ``common`` within the pivot. What they need beyond that
    they must share outside it, so they meet at one of their rarest shingles there.
    """
    x, y = F.col("x"), F.col("y")
    within = F.least(x["common"], y["common"])
    differ = (x["component"] != y["component"]) & x["apart"] & (~y["apart"] | (x["id"] < y["id"]))
    missing = _needed(x["n"], y["n"]) - within
    pair = [x["id"].alias("id"), y["id"].alias("pivot")]

    doc = F.struct("id", "n", "common", "component", "apart")
    # Only documents that lie nearly whole in the pivot can do without shingles outside it.
    inner = rest.where(100 * F.col("common") >= LEAST_PERCENT * F.col("n")).select("pivot", doc.alias("x"))
    alike_within = inner.join(inner.withColumnRenamed("x", "y"), "pivot").where(differ & (missing <= 0)).select(*pair)

    outside = _measured(rest, sets).select("pivot", doc.alias("x"), F.explode(F.array_except("own", "other")).alias("shingle"))
    outside = keep(outside)
    frequent = outside.groupBy("pivot", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    shared = outside.join(frequent, ["pivot", "shingle"]).groupBy("pivot", "x").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("shared")
    )
    least = F.greatest(F.lit(1), F.ceil(LEAST_PERCENT * x["n"] / F.lit(100)) - x["common"])
    rarest = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - least + 1).cast("int"))
    met = keep(
        shared.select("pivot", "x", F.size("shared").alias("size"), F.posexplode(rarest).alias("place", "one"))
        .select("pivot", "x", F.col("one.shingle").alias("shingle"), (F.col("size") - F.col("place")).alias("left_x"))
    )
    others = met.withColumnsRenamed({"x": "y", "left_x": "left_y"})
    # At the first shingle that a pair shares, what is left of both lists bounds all that they share.
    alike_outside = met.join(others, ["pivot", "shingle"]).where(differ & (missing <= F.least("left_x", "left_y"))).select(*pair)
    return alike_within.union(alike_outside).distinct()


def _merge_bands(members: DataFrame, sets: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components over all candidate pairs; ``members`` has band, id, n and reach, how widely an id shares bands."""
    rank = F.struct("reach", F.xxhash64("id").alias("tie"), "id", "n")
    first = members.groupBy("band").agg(F.max(rank).alias("top"))
    met = members.join(first, "band").where(F.col("id") != F.col("top.id"))
    met = met.select("id", "n", F.col("top.id").alias("pivot"), F.col("top.n").alias("pivot_n")).distinct()
    near = keep(
        _measured(met, sets).select("id", "n", "pivot", "pivot_n", F.size(F.array_intersect("own", "other")).alias("common"))
    )
    pair = [F.col("id").alias("a"), F.col("pivot").alias("b")]
    links = near.where(_linked(F.col("common"), F.col("n"), F.col("pivot_n"))).select(*pair)
    merged = connected_components(links, keep)

    homes = merged.select(F.col("id").alias("pivot"), F.col("component").alias("home"))
    placed = near.join(merged, "id", "left").join(homes, "pivot", "left").select(
        "pivot", "id", "n", "common", F.coalesce("component", "id").alias("component"),
        (F.coalesce("component", "id") != F.coalesce("home", "pivot")).alias("apart"),
    )
    mixed = placed.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = keep(placed.join(mixed.select("pivot"), "pivot", "left_semi"))
    common = F.size(F.array_intersect("own", "other"))
    alike = _linked(common, F.size("own"), F.size("other"))
    more = keep(_measured(_possible_pairs(rest, sets, keep), sets).where(alike).select(*pair))
    return merged if more.isEmpty() else connected_components(links.union(more), keep)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and version, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id of the component and ``kept`` marks
    that document. Null and blank texts have no shingles and are linked with
    nothing. A row without doc_id is kept, in no component. Ids should be unique:
    of rows that share one, each text is judged by itself, and ``version``, a hash
    of the text, tells them apart; equal rows are one document. Only ``doc_id``
    and ``text`` are read. Intermediate tables go to the shared folder of the session.
    """
    folder, count = new_output_dir(docs.sparkSession, "near-duplicates"), iter(range(10**9))

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(count)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    sketches = keep(rows.mapInPandas(_sketch, "id long, version long, n long, key binary, bands array<long>"))
    usable = sketches.where("id is not null and key is not null")
    unique = usable.groupBy("key").agg(F.min(F.struct("id", "n", "bands")).alias("one"))
    spread = unique.select("one.id", "one.n", F.explode("one.bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("id").alias("size")).where("size > 1")
    members = keep(spread.join(shared, "band"))
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    texts = rows.join(reach.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = keep(texts.mapInPandas(_full_sets, "id long, set array<long>"))
    merged = _merge_bands(keep(members.drop("size").join(reach, "id")), sets, keep)

    # Stored, so that the join with all copies shuffles both sides and Spark can split a text with very many copies.
    classes = keep(
        unique.select("key", F.col("one.id").alias("first")).join(merged.withColumnRenamed("id", "first"), "first", "left")
    )
    component = F.coalesce("component", "first", "id")
    return sketches.join(classes, "key", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        "version",
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one document of each component, columns unchanged.

    Of two texts with one doc_id, only the one that has a copy elsewhere goes.
    """
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("version").alias("dropped_version")).distinct()
    same = (docs["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_version"])
    return docs.join(dropped, same, "left_anti")
