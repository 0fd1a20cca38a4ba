"""Token counts of whole texts: the library encodes in batches, and only lengths come back.

Texts are gathered into batches of equal bytes. A text is cut before a space
that follows a visible character, where no token can lie across, so a long text
spreads over several batches and a part that repeats is encoded once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import default_vocabulary

#: Characters a batch holds, and what a worker remembers: so many parts of so many characters.
BATCH_CHARS, KNOWN_PARTS, KNOWN_CHARS = 1 << 20, 1_000_000, 64
#: The next place where a text can be cut, and the parts between all such places.
CUT = re.compile(r"(?<=\S) (?=\S)")
PARTS = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")
#: Ways of splitting texts into words that keep to these cuts.
SPLITTERS = {"ByteLevel", "Split", "Whitespace", "WhitespaceSplit", "BertPreTokenizer", "Punctuation", "Digits"}

Encode = Callable[[list[str]], list[int]]


def json_vocabulary(path: str) -> tuple[Encode, bool]:
    """The encoder, and whether texts may be cut between words."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rules = json.loads(Path(path).read_text())
    splitter = rules["pre_tokenizer"] or {}
    steps = splitter.get("pretokenizers", [splitter])
    whole_words = all(s.get("type") in SPLITTERS and not s.get("add_prefix_space") for s in steps) and not any(
        t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in rules["added_tokens"])
    return lambda parts: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], whole_words


def piece_model(path: str) -> tuple[Encode, bool]:
    """The same for a model that writes spaces as ``▁`` and puts one before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    whole_words = "".join(model.encode("a", out_type=str)) == "▁a" and not any(
        "▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    return lambda parts: [len(ids) for ids in model.encode(parts, num_threads=1)], whole_words


class TokenCounter(dict):
    """Maps parts of texts to their number of tokens in one vocabulary."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.pieces = path.endswith(".model")
        self.encode, self.whole_words = (piece_model if self.pieces else json_vocabulary)(path)

    def can_cut(self, text: str) -> bool:
        """Piece models take a mark of their own for a space; texts that hold it stay whole."""
        return self.whole_words and not (self.pieces and "▁" in text)

    def cut(self, text: str) -> Iterator[str]:
        """``text`` in slices of about a batch."""
        start = 0
        while self.can_cut(text) and len(text) - start > BATCH_CHARS and (cut := CUT.search(text, start + BATCH_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def parts(self, slice_: str, first: bool) -> list[str]:
        """Parts that can be encoded on their own. A model that puts a space before each gets none twice."""
        if not self.can_cut(slice_):
            return [slice_]
        parts = PARTS.findall(slice_)
        return [p if first and not i else p[1:] for i, p in enumerate(parts)] if self.pieces else parts

    def totals(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        totals, batch, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for at, slice_ in enumerate(self.cut(text)):
                batch.append((i, self.parts(slice_, not at)))
                size += len(slice_)
                if size >= BATCH_CHARS:
                    self.add(batch, totals)
                    batch, size = [], 0
        self.add(batch, totals)
        return totals

    def add(self, batch: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self) > KNOWN_PARTS:
            self.clear()
        new = list({p for _, parts in batch for p in parts if p not in self})
        self.update(zip(new, self.encode(new)))
        for i, parts in batch:
            totals[i] += sum(map(self.__getitem__, parts))
        for part in new:
            if len(part) > KNOWN_CHARS:
                del self[part]


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Number of tokens of every ``text`` of ``docs``, as the vocabulary's own library gives them.

    ``vocabulary`` is a tokenizers ``.json`` or a sentencepiece ``.model``
    file. No tokens are added, and texts aren't truncated or padded. Returns
    one row per input row, repeated ones too: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null counts
    as empty, with no tokens; an empty table gives no rows.
    """
    path = vocabulary or default_vocabulary()

    def counted(batches):
        counter = token_counter(path)
        for batch in batches:
            totals = counter.totals([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long"), "text", size.alias("n_bytes"))
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed 2048 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), limit=2048)
