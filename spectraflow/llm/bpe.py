"""Byte-pair encoding and decoding of whole texts.

A word is held as a contiguous array of parts with the rank of each adjacent
pair beside it.  The lowest rank is found by a scan, its boundary is deleted
and the ranks of both neighbours are refreshed, until no pair has a rank.
Scanning a few numbers beats any cleverer structure on words of ordinary
length; a heap takes over for very long ones, where scans would grow with the
square of the length.  Results are remembered per chunk of text.

Vocabularies are JSON files of the ``tokenizers`` library, whose ids and
decoded texts this module reproduces for byte-level models with or without an
end-of-word suffix.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .encoding import CHUNKS

# The split pattern of byte-level vocabularies that name none.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 62
LONG_WORD = 200


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


class PairEncoder:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str, max_chunks: int = 400_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self._letters = spec["model"], byte_letters()
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ids: dict[str, int] = model["vocab"]
        self._tokens = {i: t for t, i in self._ids.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens |= {i: t for t, i in special.items()}
        self._special = special
        self._find_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        # A pair of ids maps to its rank and, in the low bits, to the merged id.
        self._pairs: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._pairs[self._ids[left], self._ids[right]] = rank << 20 | self._ids[left + right]
        self._steps = json.dumps(spec.get("normalizer") or {})
        splits = [s for s in (spec["pre_tokenizer"].get("pretokenizers") or []) if s["type"] == "Split"]
        pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_SPLIT
        # The library's \s is Unicode white space; \S is only used outside of sets.
        self._split = regex.compile(pattern.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self._byte_decoder = bool(spec.get("decoder"))
        self._bytes = {letter: b for b, letter in enumerate(self._letters)}
        self._known: dict[str, tuple[str, int, bytes]] = {}
        self._max = max_chunks

    def _normalise(self, text: str) -> str:
        if '"NFC"' in self._steps:
            text = unicodedata.normalize("NFC", text)
        if '"Lowercase"' in self._steps:
            text = text.replace("Σ", "σ").lower()  # capital sigma is lowered without regard to its place
        return text

    def word(self, word: str) -> list[int]:
        """Ids of one word that the split pattern yields."""
        letters = [self._letters[b] for b in word.encode("utf-8", "replace")]
        letters[-1] += self._suffix
        parts = [self._ids[x] for x in letters]
        if len(parts) > LONG_WORD:
            return self._long_word(parts)
        rank_of = self._pairs.get
        ranks = [rank_of(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            parts[i] = lowest & 0xFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def _long_word(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the pairs in a heap."""
        n, rank_of = len(parts), self._pairs.get
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i) for i in range(n - 1) if (r := rank_of((parts[i], parts[i + 1]), NO_RANK)) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank_of((parts[i], parts[j]), NO_RANK) != rank:
                continue
            parts[i], parts[j] = rank & 0xFFFFF, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank_of((parts[a], parts[b]), NO_RANK)) < NO_RANK:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the names of special tokens in it become their ids."""
        ids, at = [], 0
        for match in self._find_special.finditer(text):
            ids += self._plain(text[at:match.start()])
            ids.append(self._special[match[0]])
            at = match.end()
        return ids + self._plain(text[at:])

    def _plain(self, text: str) -> list[int]:
        return [i for word in self._split.findall(self._normalise(text)) for i in self.word(word)]

    def _part(self, token_id: int) -> bytes:
        token = self._tokens[token_id]
        if self._byte_decoder and token not in self._special:
            return bytes(self._bytes[x] for x in token)
        return token.encode()

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids`` with special tokens; a vocabulary without decoder joins its tokens by spaces."""
        return (b"" if self._byte_decoder else b" ").join(map(self._part, ids)).decode("utf-8", "replace")

    def encode_and_decode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as decimal text joined by spaces, and the decoded text."""
        known, parts = self._known, []
        gap = b"" if self._byte_decoder else b" "
        for chunk in CHUNKS.findall(text):
            part = known.get(chunk)
            if part is None:
                if len(known) >= self._max:
                    known.clear()
                ids = self.encode(chunk)
                part = known[chunk] = " ".join(map(str, ids)), len(ids), gap.join(map(self._part, ids))
            if part[1]:
                parts.append(part)
        return (sum(p[1] for p in parts), " ".join([p[0] for p in parts]),
                gap.join([p[2] for p in parts]).decode("utf-8", "replace"))


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    """One encoder per worker process and vocabulary."""
    return PairEncoder(path)


def round_trip_digests(text: Column, vocabulary: str) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for whole texts; null counts as empty."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec, rows = pair_encoder(vocabulary), []
        for text in texts:
            n, ids, decoded = codec.encode_and_decode(text or "")
            rows.append((n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
