"""Whole-text encoding with a ``tokenizers`` vocabulary and a chunk cache.

Byte-pair vocabularies never merge across the border between a visible
character and the white space after it.  A text is therefore cut there, and
each chunk (white space, then visible characters) is encoded by the library
once and remembered; joining the chunks' ids gives exactly the ids of the
whole text at a fraction of the time.  Normalising and splitting a single word
costs the library far more than its merges, so words of plain letters, which
both leave whole, go straight to its model.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

from .worker_cache import cached

# White space as the vocabularies' split patterns see it: Python's \s without
# the four information separators.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Letters or digits followed by common punctuation, which no vocabulary merges
# either.  Only letters that normalisation leaves as single letters are meant.
PUNCTUATED = re.compile(r"([^\S\x1c-\x1f]*[0-9A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)")
# A word that normalisation and splitting leave whole, but for its case and the space before it.
LETTERS = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")

# Characters whose lower case depends on their place or changes their kind, and
# all beyond the Latin letters: texts with them are left to the library as they are.
NOT_PLAIN = re.compile("[^\\x00-\\x1b\\x20-\u024f]|\u0130|<\\|")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Values made when they are first looked up; of ``most`` values, those unused for longest are made again."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self._make, self._half, self._older = make, max(1, most // 2), {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._half:
            self._older = self.copy()
            self.clear()
        self[key] = value
        return value


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering chunks.

    ``max_chunks`` bounds the memory of the cache, which changes the speed but
    never the ids.
    """

    def __init__(self, path: str, max_chunks: int = 800_000):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._lowers = '"Lowercase"' in self._library.to_str()[:5_000]
        self._model = self._library.model
        self._letters: dict[int, str] = {}
        self._marks = self._space_marks()
        self._known = Remembered(self._whole_chunk, max_chunks)

    def _space_marks(self) -> dict[str, str]:
        """What the model sees before a word that follows no space or one; empty if plain words may not go to it."""
        if any(LETTERS.fullmatch(t.content) for t in self._library.get_added_tokens_decoder().values()):
            return {}  # the library finds such a token inside of words
        marks = {}
        for space in ("", " "):
            pieces = self._pieces(space + "a")
            if len(pieces) == 1 and pieces[0].endswith("a"):
                marks[space] = pieces[0][:-1]
        for letter in filter(LETTERS.fullmatch, map(chr, range(0xC0, 0x100))):
            pieces = self._pieces(f"a{letter}a")
            if len(pieces) != 1:
                return {}  # the word is split there
            self._letters[ord(letter)] = pieces[0][1:-1]
        return marks

    def _pieces(self, text: str) -> list[str]:
        """The words that the model gets for a text, in its own letters."""
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        if self._lowers and not NOT_PLAIN.search(text):
            text = text.lower()  # as the library does, but before chunks are looked up
            # Where spaces leave no mark, words are looked up without them.
            chunks = text.split() if self._marks.get(" ") == "" else CHUNKS.findall(text)
        else:
            chunks = CHUNKS.findall(text)
        return b"".join(map(self._known.__getitem__, chunks))

    def _whole_chunk(self, chunk: str) -> bytes:
        if chunk[-1] in ".,;:!?" and (punctuated := PUNCTUATED.fullmatch(chunk)):
            return b"".join(map(self._known.__getitem__, punctuated.groups()))
        return self._chunk(chunk)

    def _chunk(self, chunk: str) -> bytes:
        word = LETTERS.fullmatch(chunk)
        if word and word[1] in self._marks:
            letters = word[2].lower() if self._lowers else word[2]
            if not letters.isascii():
                letters = letters.translate(self._letters)
            found = [token.id for token in self._model.tokenize(self._marks[word[1]] + letters)]
        else:
            found = self._library.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)


def encoder(path: str) -> ChunkEncoder:
    """The worker process's encoder for a vocabulary."""
    return cached(("encoder", path), lambda: ChunkEncoder(path))
