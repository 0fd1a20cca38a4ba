"""Corpus operators against brute force, library results, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tillroll.llm import exact_dedup, html_text, language, neighbours, packing, personal_data, pieces, simhash, token_index, warc, words
from tillroll.llm.components import connected_components

# Made-up texts: empty, null, repeated, blank, mixed scripts, control characters, one very long.
ODD = [None, "", " \n\t", "Hello world", "Hello  world", "hello world!", "it's ÉCOLE 12½ <|endoftext|>x", "漢字 かな 😀",
       "a\x1cb \x1c!\x1c! \x85y\xa0z", "word " * 30_000, "x" * 9_000, "  lead and trail  ", "Hello world", "ΑΣ İstanbul ß K"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score int, sequence_id string, "
          "_file string, _row long, _spans string, row string, _metadata string")


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    clash = ("same file", 7, "clash", "clash", "clash")
    rows = [(i, t, None, "s", None, 1, "clash", *clash) for i, t in enumerate(ODD)] + [(None, "no id", *[None] * 10)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("path", sorted(Path(os.environ["TOKENIZER_DIR"]).glob("*.json")), ids=lambda p: p.stem)
def test_words_encode_as_the_tokenizers_library_does(path):
    encoder, library = words.word_encoder(str(path)), Tokenizer.from_file(str(path))
    assert encoder.by_word == (path.name == words.WORD_BPE)
    for text in [*ODD, "Hello World again"]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == want


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (700, 1), (3000, 40), (1025, 60_000)):
        ids = rng.integers(0, top, n).astype("<u2")
        matrix = token_index.WaveletMatrix.of(ids)
        assert (matrix.tokens() == ids).all()
        for i in range(0, n, 97):
            assert matrix.access(i) == ids[i]
            assert list(matrix.positions(int(ids[i]))) == np.flatnonzero(ids == ids[i]).tolist()
            assert matrix.count(int(ids[i]), i // 2, i) == (ids[i // 2:i] == ids[i]).sum()
        assert matrix.count(65_000) == (ids == 65_000).sum()


def test_token_index_reads_back_what_it_wrote(spark, docs, empty, tmp_path):
    token_index.write_index(docs, str(tmp_path / "index"), end_id=2, shard_tokens=5_000)
    read = token_index.read_documents(spark, str(tmp_path / "index")).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    encoder, start = words.word_encoder(words.default_vocabulary()), 0
    for row, text in zip(read, ["no id", *ODD], strict=True):
        ids = [*np.frombuffer(encoder.encode(text), "<u2").tolist(), 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_index.token_positions(spark, str(tmp_path / "index"), 2).count() == len(read)
    token_index.write_index(empty, str(tmp_path / "none"), end_id=2)
    assert token_index.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(docs, empty):
    placed = packing.pack_documents(docs, 64, end_id=1, keep_ids=True).collect()
    sequences, texts = {}, {}
    for row in placed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        texts.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["ids"]))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    encoder = words.word_encoder(words.default_vocabulary())
    for doc_id, text in [*enumerate(ODD), (None, "no id")]:
        assert b"".join(ids for *_, ids in sorted(texts[doc_id])) == encoder.encode(text) + b"\x01\x00"
    assert packing.pack_documents(empty, 64, end_id=1).count() == 0


def test_packing_in_groups_ends_nearly_as_full(spark):
    pieces_ = spark.range(3_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).alias("length"))
    placed = packing.pack_pieces(pieces_, 1000, group=200)
    total = pieces_.agg(F.sum("length")).first()[0]
    assert placed.count() == 3_000
    assert placed.select("sequence_id").distinct().count() <= 1.03 * total / 1000


def test_packing_keeps_groups_small_when_no_documents_can_share(spark):
    pieces_ = spark.range(1_000).select("id", (F.col("id") % 300 + 600).alias("length"))
    placed = packing.pack_pieces(pieces_, 1000, group=100).collect()
    assert sorted(r["id"] for r in placed) == list(range(1_000))
    assert len({r["sequence_id"] for r in placed}) == 1_000
    assert max(Counter(r["sequence_id"] >> 20 for r in placed).values()) <= 100


def test_exchanges_empty_bins_that_best_fit_leaves():
    lengths = [50, 50, 49, 47, 34, 34, 33, 33, 33, 33]
    bins = [[0, 2], [1, 3], [4, 5], [6, 7, 8], [9]]
    left = packing.empty_bins(bins, lengths, 101)
    assert len(left) == 4 and sorted(i for b in left for i in b) == list(range(10))
    assert all(sum(lengths[i] for i in b) <= 101 for b in left)


def same_text(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def test_exact_duplicates_match_brute_force_even_when_digests_collide(docs, empty):
    for digest in (exact_dedup.sha256, lambda c: F.length(c).cast("string")):
        got = by_id(exact_dedup.exact_duplicates(docs, digest))
        for i, text in enumerate(ODD):
            group = [j for j, other in enumerate(ODD) if same_text(other) == same_text(text)]
            keep = min(group, key=lambda j: (-len(ODD[j] or ""), j))
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), keep == i)
        assert got[None]["kept"]
    assert got is not None and exact_dedup.exact_duplicates(empty).count() == 0


def test_dropping_exact_duplicates_keeps_whole_rows(docs):
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len({same_text(t) for t in ODD}) + 1
    assert exact_dedup.exact_duplicates(docs).where("doc_id = 3").first()["text_sha256"] == hashlib.sha256(b"Helloworld").hexdigest()


def plain_fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, empty):
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(ODD)}
    for i, value in prints.items():
        assert got[i]["fingerprint"] == f"{value:016x}"
    assert got[0]["component_id"] == got[2]["component_id"] == 0
    assert simhash.near_duplicates(empty).count() == 0 and simhash.drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_near_links_connect_what_all_pairs_would(spark, bits):
    rng = np.random.default_rng(bits)
    values = [0, -1]
    for _ in range(60):  # chains of few changed bits
        values.append(int(np.int64(rng.choice(values)) ^ np.int64(sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 5), replace=False)))))
    values = sorted(set(values))
    links = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits))
    got = {r["node"]: r["component"] for r in links.collect()}
    want = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                want[a] = want[b] = min(want[a], want[b])
    assert {v: got.get(v, v) for v in values} == want


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(900, 6)).round(1).tolist() + [[1.0] * 6] * 300
    rows += [None, [0.0] * 6, [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6, []]  # take no part
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 7, relax=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    good = np.array(rows[:1200])
    for q in range(0, 1200, 20):
        scores = (good * good[q]).sum(1)
        assert got[q] == [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:7]
    assert len(got) == 60
    assert neighbours.nearest(vectors.limit(0), vectors, 7).count() == 0


def test_pages_show_visible_text_in_blocks_lists_and_columns(spark):
    page = ("<title>t</title><h1>Head  line</h1><p>One <b>two</b><p>Four<br>five<ul><li>a<li>b<ol start=9><li>x<li>y</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>apple pie<td>3</table><div hidden>no<div>no</div></div>&amp; end"
            "<p style='display: none'>no<pre>  k\n   v</pre><script>if (a<b) no</script><a href='cut")
    want = "Head line\n\nOne two\n\nFour\nfive\n\n- a\n- b\n  9. x\n  10. y\n\nName       N\napple pie  3\n\n& end\n\n  k\n   v"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<li>" * 20_000 + "<!--" * 20_000), (5, "</td>a</table>b")],
                                  "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {1: want, 2: "", 3: "", 4: "", 5: "ab"}


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><body><p>Hello", "Hello"),
    ("<head><meta charset=utf-8><style>p {}</style><p>Hello<p>you", "Hello\n\nyou"),
    ("<head><template><p>no</p></template>\n<script>no()</script> Hello <b>you</b>", "Hello you"),
    ("<head><head><title>T</title><div>Hello</div></head>you", "Hello\nyou")])
def test_a_head_without_end_tag_ends_where_the_body_begins(html, text):
    assert html_text.page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ('<script>var a="<!--";</script><p>Hello', "Hello"),
    ("<style><!-- p {}</style ><p>Hello", "Hello"),
    ("<title>a <!-- b</title><noscript><!--</noscript><p>Hello", "Hello"),
    ("<textarea>a &lt; <!-- <b></textarea><p>Hello", "a < <!-- <b>\n\nHello"),
    ('<p title="<!--">Hello</p>you', "Hello\n\nyou"),
    ("a<!-- b --!>c<!-->d<!--->e<!-- f -- > g -->h", "acdeh"),
    ("<p>Hello<!-- <p>you</p> <!-- > ", "Hello"),
    ("<noframes><p>no <!--</noframes><xmp><!--  <p></xmp>Hello", "<!--  <p>\n\nHello"),
    ("<textarea>a <b>c", "a <b>c")])
def test_only_real_comments_hide_text(html, text):
    assert html_text.page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>you", "yes\n\nyou"),
    ("<div style='display:none'>no<p style='visibility:visible'>no</p></div>you", "you"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>", "a  b  c\n   d  e"),
    ("<table><tr><th colspan=2>ab<th>c<tr><td>d<td>e<td>f</table>", "ab    c\nd  e  f"),
    ("<table><tr><td>a<br>b<td>c<td><tr><td><td>d</table>", "a  c\nb\n   d")])
def test_hidden_text_and_spanning_cells(html, text):
    assert html_text.page_text(html) == text


@pytest.mark.parametrize("page", [
    "<ul><li>a" * 60_000, "<table><tr>" + "<td>aaaa" * 5_000 + "<td>" + "b<br>" * 5_000, "<table><tr><td>a<td>b" * 400,
    "<table><tr>" + "<td colspan=1000 rowspan=60000>a" * 2_000 + "<tr><td>b" * 2_000])
def test_text_grows_with_its_page_only(page):
    assert len(html_text.page_text(page)) < 60 * len(page)


def test_personal_data_follows_its_forms_and_contexts(spark, docs, empty):
    # Made-up people, numbers and keys.
    texts = ["Write to ann.x+1@mail.example.com, or 10.0.0.300 no 10.0.0.30.", "Card 4111 1111 1111 1111 and 4111 1111 1111 1112.",
             "Call +1 (499) 555-6503 now", None, *[f"reach me: u{i}@mail.example.com" for i in range(8)], "reach me: user77x", "plain 12345x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows).select("doc_id", personal_data.listed(F.concat("base", "found")).alias("spans")))
    spans = [found[i]["spans"] for i in range(len(texts))]
    assert spans[:4] == ["email:9:33,ip:52:61", "card:5:24", "phone:5:22", ""]
    assert spans[-2:] == ["id:10:17", ""]
    clean = by_id(personal_data.redact(rows))
    assert clean[0]["text"] == "Write to <EMAIL>, or 10.0.0.300 no <IP>." and clean[3]["text"] is None
    assert personal_data.redact(docs).columns == docs.columns and personal_data.find_personal_data(empty).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up people and numbers.
    texts = ["10.0.0.1 and 10.0.0.2, then 10.0.0.3", "a@mail.example.com b@mail.example.com or +1 (499) 555-6503", "4111 1111 1111 1111", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(personal_data.document_personal_data(spark, str(tmp_path)))
    assert [tuple(got[i])[1:5] for i in range(5)] == [(0, 3, 0, 0), (2, 0, 0, 1), (0, 0, 1, 0), (0,) * 4, (0,) * 4]
    assert got[2]["base_sha256"] == hashlib.sha256(b"card:0:19").hexdigest()


def test_only_patterns_with_seeds_introduce_personal_data(spark):
    # Made-up numbers and keys.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(5)]
    texts = [f"The room number {10010 + i} is free" for i in range(9)] + [f'token = "{k}" end' for k in keys]
    texts += [f"reach me: u{i}@mail.example.com" for i in range(9)] + ["reach me: anna_k.", "reach me: a1b2", f"checksum of {keys[0]}", "He said: no"]
    texts += [f"mail from u{i}@mail.example.com" for i in range(9)] + ["mail from 1234567890123"]  # no mark, no pattern
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in personal_data.redact(rows).orderBy("doc_id").collect()]
    assert clean[:9] == texts[:9] and clean[9:14] == ['token = "<ID>" end'] * 5
    assert clean[-1] == texts[-1]
    assert clean[14:-10] == ["reach me: <EMAIL>"] * 9 + ["reach me: <ID>.", "reach me: <ID>", f"checksum of {keys[0]}", "He said: no"]


def test_pattern_scores_agree_with_a_plain_version(spark):
    rng = np.random.default_rng(4)
    edges = {(f"p{rng.integers(40)}", int(i)): bool(i % 10 < 7) for i in rng.integers(0, 120, 400)}
    score, trusted, before = {i: float(seed) for (_, i), seed in edges.items()}, {}, None
    while trusted != before:
        before, trusted = trusted, {}
        for pattern in {p for p, _ in edges}:
            scores = [score[i] for p, i in edges if p == pattern]
            if len(scores) >= 3 and np.mean(scores) >= 0.7:
                trusted[pattern] = round(float(np.mean(scores)), 6)
        for (_, i), seed in edges.items():
            score[i] = 1.0 if seed else np.mean([trusted.get(p, 0) for p, j in edges if j == i])
    rows = spark.createDataFrame([(p, i, seed) for (p, i), seed in edges.items()], "pattern string, instance long, seed boolean")
    got = {r["pattern"] for r in personal_data.trusted_patterns(rows, 3, 0.7).collect()}
    assert got == set(trusted) and 0 < len(got) < 40


def test_pieces_encode_as_the_sentencepiece_library_does(docs):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.encode_texts(docs))
    for i, text in enumerate(ODD):
        assert got[i]["ids"] == library.encode(text or "") and got[i]["lossless"]
    back = by_id(pieces.decode_texts(pieces.encode_texts(docs)))
    assert [back[i]["text"] for i in range(len(ODD))] == [t or "" for t in ODD]


def test_scored_pieces_take_the_best_of_all_ways():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "c": -4.0, "ab": -3.1, "bc": -3.0, "abc": -7.0, "▁a": -2.2, "ca": -3.3}
    encoder = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
    encoder.fill({p: (i + 1, s) for i, (p, s) in enumerate(scores.items())}, {}, 0, merges=False)

    def ways(text):
        return [[]] if not text else [[p, *rest] for p in scores if text.startswith(p) for rest in ways(text[len(p):])]

    for letters in itertools.product("abc", repeat=5):
        text = "▁" + "".join(letters)
        assert sum(scores[p] for p in encoder.best_pieces(text)) == pytest.approx(max(sum(scores[p] for p in w) for w in ways(text)))


def test_archives_give_back_every_page_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 700)
    html = [None, "", "é" * 900, "é" * 900, "short", "short", "a\r\n\r\nWARC/1.1\r\n" * 500, "é" * 900]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x.example/{i} ü", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    manifest = warc.write_warc(pages, (tmp_path / "warc").as_uri())
    rows = {}
    for r in warc.read_warc(manifest).orderBy("page_id", "chunk").collect():
        rows.setdefault(r["page_id"], []).append(r)
    for i, text in enumerate(html):
        payload, last = (text or "").encode(), rows[i][-1]
        copy = i in (2, 3)
        assert (last["record_type"], last["refers_to"]) == (("revisit", 7) if copy else ("response", None))
        assert b"".join(r["data"] for r in rows[i]) == (b"" if copy else payload)
        assert (last["payload_bytes"], last["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_languages_of_unseen_documents(spark, docs, empty):
    source = data_dir("sf0.01")
    got = language.document_languages(spark, source).join(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang"), "doc_id")
    unseen = got.where("held_out")
    assert unseen.where("lang = lang_pred").count() >= 0.98 * unseen.count()
    model = language.learn_languages(spark.read.parquet(f"{source}/documents.parquet"))
    odd = by_id(language.predict_language(docs, model))
    assert [odd[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and odd[9]["lang_pred"] in model.languages
    untaught = language.learn_languages(empty)
    assert {r["lang_pred"] for r in language.predict_language(docs, untaught).collect()} == {"und"}


def test_languages_of_many_scripts_are_told_apart_in_bounded_memory():
    """Made-up languages: each writes random words in 300 letters of its own, two of them in Han characters."""
    pick = random.Random(5)
    firsts = {"han_a": 0x4E00, "han_b": 0x5E00} | {f"hangul_{i}": 0xAC00 + 300 * i for i in range(30)}

    def text(first):
        return " ".join("".join(chr(first + pick.randrange(300)) for _ in range(pick.randint(2, 8))) for _ in range(300))

    labelled = [(text(first), name) for name, first in firsts.items() for _ in range(40)]
    tracemalloc.start()
    model = language.fit(*zip(*labelled))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    unseen = [(text(first), name) for name, first in firsts.items() for _ in range(5)]
    best = model.scores([t for t, _ in unseen]).argmax(1)
    assert [model.languages[b] for b in best] == [name for _, name in unseen]
    assert peak < 600e6


def test_a_segment_scores_the_same_in_any_company():
    # Made-up segments: blanks at the ends, one without letters, one letter alone.
    segments = ["der Hund bellt", "  the dog barks ", "12 34", "x", "le chien aboie."]
    model = language.fit(segments, ["de", "en", "en", "en", "fr"])
    alone = np.concatenate([model.presence([s]) for s in segments])
    assert (model.presence(segments) == alone).all()


@pytest.mark.parametrize("label", [None, "und"])
def test_without_language_labels_only_texts_without_letters_are_dropped(spark, docs, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *range(len(ODD))} - {0, 1, 2}
