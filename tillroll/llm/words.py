"""Token ids of whole texts, encoded word by word with a cache.

A byte-level BPE with word ends never merges across white space, so a text's
ids are its words' ids in a row. Words repeat, so most of a corpus is looked
up instead of merged again. The merges themselves are the tokenizers
library's own. Vocabularies that prepare texts in another way get whole texts
encoded by the library.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

from tokenizers import Tokenizer

#: The vocabulary file used when a caller names none, inside the folder TOKENIZER_DIR.
WORD_BPE = "word_bpe_49k.json"
#: Words a worker remembers before it starts afresh (about 150 bytes each), and the longest it remembers.
CACHED_WORDS, CACHED_CHARS = 1_000_000, 64

#: How the vocabulary splits lower-cased Latin-1 text: contractions, letter runs, single digits, other runs.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")

#: The steps that a vocabulary file must name for words to be encoded on their own.
PREPARED = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_at_spaces(rules: dict) -> bool:
    """Whether a vocabulary file prepares and splits texts as :data:`PIECES` does."""
    steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
    splits = [s["pattern"].get("Regex") for s in (rules["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
    return steps == PREPARED and splits == [SPLIT]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies give each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word without spaces to its ids, as little-endian unsigned 16-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more ids than 16 bits hold")
        self.by_word = splits_at_spaces(json.loads(self.tokenizer.to_str()))
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and max(word) > "ÿ" or "<|" in word or len(word) > CACHED_CHARS:
            ids = self.ids_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            ids = b"".join(map(self.piece, PIECES.findall(word.lower())))
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
                self.pieces.clear()
            self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() and piece.isprintable() else \
                "".join(map(self.letters.__getitem__, piece.encode()))
            ids = self.pieces[piece] = self.ids_bytes([t.id for t in self.model.tokenize(spelled)])
        return ids

    @staticmethod
    def ids_bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}H", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or blank text."""
        if not self.by_word:
            return self.ids_bytes(self.tokenizer.encode(text or "", add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    return WordEncoder(path)
