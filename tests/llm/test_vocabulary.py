"""Spelling variants, token counts and collocations against brute force and library results, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import phrases, spelling, token_counts

SCHEMA = "doc_id long, text string, lang string, word string, n long, place string"


def documents(spark, texts, lang=None):
    """Rows with columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, lang, "clash", 1, None) for i, t in enumerate(texts)], SCHEMA)


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [8_000, 7])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(3)
    counts = Counter({"".join(rng.choice("abé") for _ in range(rng.choice([6, 7, 8]))): rng.choice([1, 2, 9, 9, 60]) for _ in range(300)})
    counts["aaaaaa"] += 400
    texts = [f"{w.upper() if i % 2 and w.isascii() else w}, no" for i, w in enumerate(counts.elements())] + [None, "", " \n", "x" * 5_000]
    got = {r["word"]: r for r in spelling.spelling_variants(documents(spark, texts), shortest=6, least=2, times=5).collect()}
    known = {w: n for w, n in counts.items() if n >= 2}
    assert set(got) == set(known)
    forms = {}
    for word, n in known.items():
        near = [w for w in known if one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 5 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(near), forms[word])
        assert got[word]["form_n"] == (known[best] if forms[word] else None)
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word]["root"] == root
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        library = Tokenizer.from_file(path)
        want = lambda text: len(library.encode(text, add_special_tokens=False))
    else:
        want = lambda text, library=SentencePieceProcessor(model_file=path): len(library.encode(text))
    rng = random.Random(5)
    marks = [" ", " ", "a", "b", "!", "'s", "É", "\n", "\t", "\x1c", "\xa0", "\x85", "́", "Σ", "漢", "½", "<|endoftext|>", "<s>", "▁", "😀"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(1_500)]
    texts += ["", None, "word " * 30_000, "x" * 9_000, " " * 3_000, "it's  here ", "it's  here "]
    for size in (1 << 20, 9):  # whole texts together, and texts cut wherever they may be
        monkeypatch.setattr(token_counts, "BATCH_CHARS", size)
        assert token_counts.TokenCounter(path).totals([t or "" for t in texts]) == [want(t or "") for t in texts]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark, texts), path, limit=20).collect()}
    for i, text in enumerate(texts):
        n = want(text or "")
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 20)
    assert token_counts.count_tokens(documents(spark, []), path).count() == 0


def plain_collocations(rows, least, covered, top):
    counts, total, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= covered * n[p[i:i + k]]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("chunk, bucket", [(1 << 22, 500_000), (300, 50)])
def test_collocations_match_plain_counts(spark, monkeypatch, chunk, bucket):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(phrases, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    rng = random.Random(7)
    words = ["the", "The", "of", "New", "York", "é", "\x00", "c\xa0d", "漢字"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "..", "big apple pie now " * 400, *["big apple pie now"] * 40]
    rows = [(["en", "de", None][i % 3], t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(l, t, 1, "clash") for l, t in rows], "lang string, text string, n long, phrase string")
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=12, covered=80, top=50).collect())
    assert got == plain_collocations(rows, 12, 80, 50) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_collocations_make_rows_in_proportion_to_the_text(spark, monkeypatch):
    """A fifth of the pairs is frequent in the text, and all of them in five times the text, read by five times the tasks."""
    pieces = [f"left{i} right{i}. " for i in range(200) for _ in range(3 if i % 5 else 12)]
    random.Random(5).shuffle(pieces)
    texts = ["".join(pieces[i::40]) for i in range(40)]
    steps, kind = [], type(spark.range(1))
    plain = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda *args: steps.append(plain(*args)) or steps[-1])

    def rows_made(texts, tasks):
        steps.clear()
        found = phrases.collocations(documents(spark, texts, "en").repartition(tasks), least=12).count()
        return found, [step.count() for step in steps]

    (few, once), (many, five_times) = rows_made(texts, 4), rows_made(texts * 5, 20)
    assert (few, many) == (40, 200)
    assert all(more <= 7 * rows for rows, more in zip(once, five_times, strict=True)), (once, five_times)
