"""Encode texts into SentencePiece ids and decode them, from a model's pieces and scores.

An Aho-Corasick automaton over all pieces reads a text once. At each position
it lists, over its output links, every piece that ends there, and each relaxes
the best way to reach that position. What counts as best depends on how the
model was trained: a unigram model adds up scores; a merge (BPE) model allows a
piece only where its merges would leave it beside the piece before, which
gives one way to each position, the same as merging step by step.
"""

from __future__ import annotations

import functools
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The model file used when a caller names none, inside the folder TOKENIZER_DIR.
PIECES = "piece_bpe_32k.model"
SPACE = "▁"
#: A word with the spaces before it, a run of spaces at the end of a line, or line ends.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n+")
#: Words and pairs that a worker remembers before it starts afresh, and the longest word it remembers.
CACHED, CACHED_CHARS = 1_000_000, 64


class Neighbours(dict):
    """Whether merging the characters of two pieces, best score first, ends in just these two."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        super().__init__()
        self.scores = {piece: score for piece, (_, score) in pieces.items()}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        parts, score = list("".join(pair)), self.scores.get
        while len(parts) > 1:
            joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self) >= CACHED:
            self.clear()
        self[pair] = parts == [*pair]
        return self[pair]


class PieceEncoder(dict):
    """Maps a word, with spaces as ``▁``, to the little-endian unsigned 16-bit bytes of its ids."""

    def __init__(self, path: str, merges: bool):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        if len(numbers) > 1 << 16:
            raise ValueError(f"{path} has more ids than 16 bits hold")
        self.fill({model.id_to_piece(i): (i, model.get_score(i)) for i in numbers
                   if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))},
                  {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}, model.unk_id(), merges)

    def fill(self, pieces: dict[str, tuple[int, float]], byte_ids: dict[int, int], unknown: int, merges: bool) -> None:
        self.pieces, self.byte_ids, self.unknown, self.merges = pieces, byte_ids, unknown, merges
        self.apart = Neighbours(pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.items():
            self.automaton.add_word(piece, (piece, len(piece), score))
        self.automaton.make_automaton()
        shown = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in pieces.items()}
        shown |= {number: bytes([byte]) for byte, number in byte_ids.items()}
        self.shown = [shown.get(i, b"") for i in range(max(shown, default=0) + 1)]
        # Words may be encoded on their own if no piece goes on after a space that ends a word, or holds a line end.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}|\\n", piece) for piece in pieces)

    def best_pieces(self, text: str) -> list[str]:
        """The pieces of the best way through ``text``, whose characters are all pieces."""
        last: list[str] = [""] * (len(text) + 1)
        if self.merges:
            apart = self.apart
            for at, (piece, length, _) in self.automaton.iter(text):
                if not last[at + 1]:
                    before = last[at + 1 - length]
                    if length == at + 1 or before and apart[before, piece]:
                        last[at + 1] = piece
        else:
            total = [0.0] + [-np.inf] * len(text)
            for at, (piece, length, score) in self.automaton.iter(text):
                if total[at + 1 - length] + score > total[at + 1]:
                    total[at + 1], last[at + 1] = total[at + 1 - length] + score, piece
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def __missing__(self, word: str) -> bytes:
        ids, known = [], ""
        for character in [*word, ""]:
            if character in self.pieces:
                known += character
                continue
            # No piece goes over a character that is none itself: it becomes bytes, and what lies around it is on its own.
            ids += [self.pieces[piece][0] for piece in self.best_pieces(known)]
            ids += [self.byte_ids.get(b, self.unknown) for b in character.encode("utf-8", "replace")] if self.byte_ids else \
                [self.unknown] * len(character)
            known = ""
        coded = np.array(ids, "<u2").tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.clear()
            self[word] = coded
        return coded

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, which counts as starting with a space; none for null or empty text."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, WORDS.findall(text) if self.by_word else [text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding put first."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str, merges: bool) -> PieceEncoder:
    """One encoder per worker process and model, kept between tasks."""
    return PieceEncoder(path, merges)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def encode_texts(docs: DataFrame, model: str | None = None, merges: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` and ``lossless`` of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``lossless`` tells whether the ids decode to the very text; texts that hold
    the mark ``▁`` don't, since it reads as a space. Null and empty texts have no ids. ``merges`` says that
    the model is a BPE model and not a unigram one.
    """
    path = model or default_model()

    def encode(batches):
        coder = piece_encoder(path, merges)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            coded = [coder.encode(t) for t in texts]
            same = [coder.decode(np.frombuffer(c, "<u2")) == t for c, t in zip(coded, texts)]
            ends = np.cumsum([0, *(len(c) // 2 for c in coded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<u2").astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(same, pa.bool_())], names=["doc_id", "ids", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, model: str | None = None, merges: bool = True) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give a null text."""
    path = model or default_model()

    def decode(batches):
        coder = piece_encoder(path, merges)
        for batch in batches:
            texts = [coder.decode(np.array(ids.as_py(), np.int64)) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
