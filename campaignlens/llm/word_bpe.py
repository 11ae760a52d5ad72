"""Token ids of a word-level byte-pair vocabulary, with every distinct word encoded once.

The vocabulary file is a ``tokenizers`` JSON whose pre-tokenizer never lets a
token cross white space, so the ids of a text are the ids of its words, one
after another, and a table of words seen before gives nearly all of them.

New words are encoded by ``tiktoken`` over the same merges: the end-of-word
mark of the vocabulary is written as a line feed, which no word contains.
Words that hold an added token of the vocabulary, or characters beyond the
Latin blocks, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from campaignlens.llm.word_table import WordTable

END_OF_WORD = "</w>"
# str.split() also splits at these four control characters, which are no white space to a vocabulary.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WORDS = regex.compile(r"[^\p{White_Space}]+")


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """Encodes texts to arrays of token ids, exactly as the vocabulary file says."""

    def __init__(self, vocabulary: str):
        self._exact = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        byte = _byte_of_symbol()
        ranks = {}
        added = {t["content"] for t in spec["added_tokens"]}
        for token, rank in spec["model"]["vocab"].items():
            if token not in added:
                core, end = (token[: -len(END_OF_WORD)], b"\n") if token.endswith(END_OF_WORD) else (token, b"")
                ranks[bytes(byte[c] for c in core) + end] = rank
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self._split = regex.compile(pattern)
        self._odd = regex.compile("|".join([r"[^\x00-\u024f\u2010-\u2027]", *map(regex.escape, sorted(added))]))
        self._table = WordTable(lambda word: [(0.0, self._encode_word(word))])

    def _encode_word(self, word: str) -> list[int]:
        if not self._odd.search(word):
            parts = self._split.findall(unicodedata.normalize("NFC", word).lower())
            return self._fast.encode_ordinary("\n".join(parts) + "\n") if parts else []
        return self._exact.encode(word, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for a null or blank one."""
        words = (WORDS.findall(text) if SEPARATORS.search(text) else text.split()) if text else []
        return self._table.joined(self._table.numbers(words))


@lru_cache(maxsize=2)
def shared_encoder(vocabulary: str) -> WordBpe:
    """One encoder per Python worker and vocabulary, kept from task to task."""
    return WordBpe(vocabulary)
