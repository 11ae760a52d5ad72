"""The N best segmentations of texts into the pieces of a SentencePiece model.

All pieces that fit somewhere in a word form a lattice. A forward Viterbi pass
gives the best score up to each character; searching backward from the end,
that score is the exact rest cost, so A* meets complete segmentations in
order of their score and expands nothing else. A segmentation's score is the
sum of its pieces' scores.

A text is cut between all characters that stand next to each other in no piece,
as no piece can lie across: at the start of a word, before a comma, within
unusual words. Its best segmentation joins the best ones of these chunks, and each distinct chunk
is searched once. The next best texts differ from it in the chunks where a
second choice costs least.
"""

from __future__ import annotations

import sys
from bisect import insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from campaignlens.llm.word_table import WordTable

SPACE = "▁"
TABLE_BYTES = 240_000_000  # per worker; a chunk that is forgotten is searched again
SCHEMA = (
    "doc_id long, n_pieces long, score double, ids array<int>, "
    "others array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, "
    "decodes boolean"
)


def piece_values(sp: SentencePieceProcessor) -> list[bytes]:
    """What every piece of a model stands for in a text."""
    values = []
    for i in range(sp.get_piece_size()):
        if sp.is_byte(i):
            values.append(bytes([int(sp.id_to_piece(i)[3:5], 16)]))
        elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
            values.append(b"")
        else:
            values.append(sp.id_to_piece(i).replace(SPACE, " ").encode())
    return values


def joined_text(values: list[bytes]) -> str:
    """The text that pieces with these values make, without the space put before it."""
    return b"".join(values).decode("utf-8", "replace")[1:]


class PieceLattice:
    """N-best segmentation and decoding with one model."""

    def __init__(self, model: bytes, best: int):
        sp = SentencePieceProcessor(model_proto=model)
        self.best = best
        self.pieces, self.bytes, self.value = ahocorasick.Automaton(), {}, piece_values(sp)
        lowest = 0.0
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                if "\n" in piece or SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} spans words")
                self.pieces.add_word(piece, (len(piece), sp.get_score(i), (i,)))
                lowest = min(lowest, sp.get_score(i))
        self.pieces.make_automaton()
        pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        paired = {c: i for i, c in enumerate(sorted({c for pair in pairs for c in pair}), 1)}
        self.paired, self.adjoin = np.zeros(sys.maxunicode + 1, np.uint16), np.zeros((len(paired) + 1,) * 2, bool)
        # A space mark that the text itself contains is in no piece.
        self.paired[[ord(c.replace(SPACE, " ")) for c in paired]] = list(paired.values())
        for one, other in pairs:
            self.adjoin[paired[one], paired[other]] = True
        self.single = {piece for piece in self.pieces if len(piece) == 1}
        self.byte_score = lowest - 10
        self.table = WordTable(self.search, best, TABLE_BYTES)

    def chunks(self, text: str | None) -> list[str]:
        """A text, with a space before it, cut wherever no piece can lie across."""
        if not text:
            return []
        spaced = f" {text}"
        kinds = self.paired[np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32)]
        cuts = (np.flatnonzero(~self.adjoin[kinds[:-1], kinds[1:]]) + 1).tolist()
        return [spaced[a:b] for a, b in zip([0, *cuts], [*cuts, None], strict=True)]

    def search(self, word: str) -> list[tuple[float, list[int]]]:
        """Score and ids of the best segmentations of one word, best first."""
        shown = word.replace(" ", SPACE)
        hits = self.pieces.iter(shown)
        if SPACE in word or not self.single.issuperset(shown):
            hits = self._with_bytes(word, hits)
        forward = [0.0] + [-np.inf] * len(word)
        ends: list[list[tuple]] = [[] for _ in forward]
        for last, (n, score, piece) in hits:
            start = last + 1 - n
            through = forward[start] + score
            if through > forward[last + 1]:
                forward[last + 1] = through
            ends[last + 1].append((through, start, score, piece))

        # Each hypothesis leads to a segmentation of its own, so only as many are held as are still wanted.
        found, order, wanted = [], 0, self.best
        agenda = [(forward[-1], 0, len(word), 0.0, None)]
        while agenda:
            _, _, at, behind, path = agenda.pop()
            if at == 0:
                ids: list[int] = []
                while path:
                    piece, path = path
                    ids += piece
                found.append((behind, ids))
                wanted -= 1
                continue
            for through, start, score, piece in ends[at]:
                whole = through + behind
                if len(agenda) >= wanted:
                    if whole <= agenda[0][0]:
                        continue
                    del agenda[0]
                order += 1  # of equal hypotheses the newest goes on, so ties are not searched breadth-first
                insort(agenda, (whole, order, start, score + behind, (piece, path)))
        return found

    def _with_bytes(self, word: str, hits: Iterator[tuple]) -> list[tuple]:
        """The pieces found in a word, in order of their ends, with byte pieces for characters that have none.

        A space mark that the text itself contains is such a character, as the model's own marks stand for spaces.
        """
        marks = {i for i, c in enumerate(word) if c == SPACE}
        kept = [(last, hit) for last, hit in hits if marks.isdisjoint(range(last + 1 - hit[0], last + 1))]
        for i, c in enumerate(word):
            if i in marks or (c != " " and c not in self.single):
                raw = c.encode("utf-8", "replace")
                kept.append((i, (1, self.byte_score * len(raw), tuple(self.bytes[b] for b in raw))))
        return sorted(kept, key=lambda hit: hit[0])

    def segment(self, text: str | None) -> tuple[float, np.ndarray, list[tuple[float, list[tuple[int, int, list[int]]]]]]:
        """Score and ids of the best segmentation, and the next best as edits (start, length, ids) of it."""
        table = self.table
        at = table.numbers(self.chunks(text))
        scores = table.score[at]
        score = float(scores[:, 0].sum())
        losses = scores[:, 0] - scores[:, 1] if self.best > 1 else np.zeros(0)
        # Any other choice outside the best - 1 words of least loss has as many better texts before it.
        near = np.argpartition(losses, self.best - 2)[: self.best - 1] if len(losses) >= self.best else np.arange(len(losses))
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for w in sorted(near.tolist()):
            costs = (scores[w, 0] - scores[w]).tolist()
            more = [(lost + c, (*edits, (w, k))) for lost, edits in ways for k, c in enumerate(costs) if k and c < np.inf]
            ways = sorted(ways + more)[: self.best]
        others = []
        if len(ways) > 1:
            lengths = table.length[at, 0]
            starts = np.cumsum(lengths) - lengths
            for lost, edits in ways[1:]:
                changed = [(int(starts[w]), int(lengths[w]), table.choice(at[w], k).tolist()) for w, k in edits]
                others.append((score - lost, changed))
        return score, table.joined(at), others

    def decode(self, ids: Iterator[int]) -> str:
        """The text of a segmentation, exactly as it was."""
        return joined_text([self.value[i] for i in ids])

    def decodes(self, text: str | None, ids: np.ndarray, others: list) -> bool:
        """Whether a segmentation and all edits of it, as `segment` gives them, stand for the text."""
        best = [self.value[i] for i in ids.tolist()]
        same = (b"".join(best[at : at + n]) == b"".join([self.value[i] for i in new]) for _, edits in others for at, n, new in edits)
        return joined_text(best) == (text or "").encode("utf-8", "replace").decode() and all(same)


@lru_cache(maxsize=2)
def shared_lattice(model: bytes, best: int) -> PieceLattice:
    """One lattice per Python worker, model and N, kept from task to task."""
    return PieceLattice(model, best)


def _segment(model: bytes, best: int) -> Callable:
    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = shared_lattice(model, best)
        for docs in batches:
            for first in range(0, len(docs), 1000):
                rows = []
                for doc_id, text in docs.iloc[first : first + 1000][["doc_id", "text"]].itertuples(index=False):
                    score, ids, others = lattice.segment(text)
                    edited = [{"score": s, "edits": [{"start": a, "length": n, "ids": i} for a, n, i in e]} for s, e in others]
                    rows.append((doc_id, len(ids), score, ids.astype(np.int32), edited, lattice.decodes(text, ids, others)))
                out = pd.DataFrame(rows, columns=["doc_id", "n_pieces", "score", "ids", "others", "decodes"])
                yield out.astype({"doc_id": "Int64"})

    return segment


def segment_documents(docs: DataFrame, model: bytes, best: int = 3) -> DataFrame:
    """The ``best`` segmentations of every text: the first in full, the others as edits of it.

    ``decodes`` tells whether all of them, decoded again, give the text. A null or empty text has no pieces,
    score 0 and no others. Only ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInPandas(_segment(model, best), SCHEMA)


@lru_cache(maxsize=2)
def shared_values(model: bytes) -> list[bytes]:
    """One list of piece values per Python worker and model."""
    return piece_values(SentencePieceProcessor(model_proto=model))


def _decode(model: bytes) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = shared_values(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = []
                for ids, others in zip(part.column("ids"), part.column("others").to_pylist(), strict=True):
                    best = [values[i] for i in ids.values.to_numpy().tolist()]
                    edited = [[(e["start"], e["length"], [values[i] for i in e["ids"]]) for e in o["edits"]] for o in others]
                    texts.append([joined_text(best), *(joined_text(apply_edits(best, edits)) for edits in edited)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.list_(pa.string()))], [*part.schema.names, "texts"])

    return decode


def decode_segmentations(segmented: DataFrame, model: bytes) -> DataFrame:
    """``segmented``, as `segment_documents` makes it, with ``texts``: what each segmentation decodes to, the best one first."""
    schema = StructType([*segmented.schema.fields]).add("texts", ArrayType(StringType()))
    return segmented.mapInArrow(_decode(model), schema)


def apply_edits(ids: list, edits: list[tuple[int, int, list]]) -> list:
    """The ids of another segmentation, from the best one's and its edits; or what the ids stand for, likewise."""
    out, at = [], 0
    for start, length, new in edits:
        out += [*ids[at:start], *new]
        at = start + length
    return [*out, *ids[at:]]
