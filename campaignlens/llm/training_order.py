"""Token ids written to disk in the shuffled order in which training reads them.

Documents are tokenized and cut into sequences of equal length. A keyed
Feistel network with cycle-walking maps each sequence's number to a slot, a
permutation of all sequences that needs no table and can be inverted. Every
task writes one range of slots as one file of fixed-stride records, so slot s
lies at byte (s - first slot) * stride, and a stopped run resumes anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from campaignlens.llm.stores import create, locate
from campaignlens.llm.word_bpe import shared_encoder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 16_384
INDEX = "slot long, sequence long, shard long, byte_offset long, n_tokens long, ids_crc32 long, path string"
FEISTEL_ROUNDS = 6


def _round(half: np.ndarray, key: int, number: int, bits: int) -> np.ndarray:
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + number * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) & np.uint64((1 << bits) - 1)


def permute(numbers: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """Map numbers below ``n`` one to one onto slots below ``n``, or slots back to numbers."""
    bits = max(1, -(-(n - 1).bit_length() // 2))
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    out = np.asarray(numbers, np.uint64).copy()
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> shift, out[outside] & mask
        for r in reversed(range(FEISTEL_ROUNDS)) if inverse else range(FEISTEL_ROUNDS):
            if inverse:
                left, right = right ^ _round(left, key, r, bits), left
            else:
                left, right = right, left ^ _round(right, key, r, bits)
        out[outside] = left << shift | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def _cut(vocabulary: str, end_id: int, length: int, dtype: str) -> Callable:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pack = shared_encoder(vocabulary).encode, ZstdCompressor(level=3).compress
        part, done = TaskContext.get().partitionId(), 0
        rest = np.zeros(0, np.uint32)

        def frame(tokens: np.ndarray) -> pd.DataFrame:
            nonlocal done
            rows = tokens.astype(dtype).reshape(-1, length)
            numbers = range(done, done := done + len(rows))
            return pd.DataFrame({"part": part, "number": numbers, "packed": [pack(r.tobytes()) for r in rows]})

        for docs in batches:
            for first in range(0, len(docs), 500):
                parts = [rest]
                for text in docs["text"].iloc[first : first + 500]:
                    parts += [encode(text), np.array([end_id], np.uint32)]
                tokens = np.concatenate(parts)
                whole = len(tokens) // length * length
                rest = tokens[whole:]
                yield frame(tokens[:whole])
        if len(rest):
            yield frame(np.append(rest, np.full(length - len(rest), end_id, np.uint32)))

    return cut


def _write(folder: str, shard_sequences: int, width: int) -> Callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = out = path = None
        unpack = ZstdDecompressor().decompress
        for rows in batches:
            found = []
            for slot, sequence, packed in rows[["slot", "sequence", "packed"]].itertuples(index=False):
                tokens = unpack(packed)
                if slot // shard_sequences != shard:
                    if out is not None:
                        out.close()
                    shard = slot // shard_sequences
                    store, inside, path = create(folder, f"shard-{shard:08d}", ".bin")
                    out = store.open_output_stream(inside, compression=None)
                out.write(tokens)
                at = slot % shard_sequences * len(tokens)
                found.append((slot, sequence, shard, at, len(tokens) // width, zlib.crc32(tokens), path))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    return write


def write_training_order(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, vocabulary_size: int, key: int = 1,
    length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write all texts of ``docs`` as shuffled token shards; returns the index, one row per sequence.

    Each document is followed by ``end_id``; a null or empty text is that id
    alone. The last sequence of each input partition is filled up with it. Ids
    take two bytes if the vocabulary allows, else four, little-endian. The index
    is lazy: store it before use, since running it again writes new shards. An
    empty table gives no sequence. Only the column text is read.
    """
    dtype = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    # Stored once, compressed, so that no text is tokenized again after the sequences are counted.
    cut = docs.select("text").mapInPandas(_cut(vocabulary, end_id, length, dtype), "part int, number long, packed binary")
    cut.write.option("compression", "none").parquet(f"{folder}/cut")
    cut = docs.sparkSession.read.schema(cut.schema).parquet(f"{folder}/cut")
    counts = {r["part"]: r["count"] for r in cut.groupBy("part").count().orderBy("part").collect()}
    total, starts = sum(counts.values()), dict(zip(counts, accumulate(counts.values(), initial=0)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence = rows["part"].map(starts).to_numpy(np.int64) + rows["number"].to_numpy(np.int64)
            yield pd.DataFrame({"slot": permute(sequence, total, key), "sequence": sequence, "packed": rows["packed"]})

    placed = cut.mapInPandas(place, "slot long, sequence long, packed binary")
    shards = max(1, -(-total // shard_sequences))
    ranged = placed.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
    return ranged.sortWithinPartitions("slot").mapInPandas(_write(folder, shard_sequences, int(dtype[-1])), INDEX)


def read_sequences(path: str, first: int, count: int, length: int = SEQUENCE_TOKENS, dtype: str = "<u2") -> np.ndarray:
    """``count`` sequences of one shard from its ``first`` on, in one sequential read."""
    store, inside = locate(path)
    stride = length * np.dtype(dtype).itemsize
    with store.open_input_file(inside) as file:
        return np.frombuffer(file.read_at(count * stride, first * stride), dtype).reshape(-1, length)
