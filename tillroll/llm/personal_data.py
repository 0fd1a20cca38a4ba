"""Personal data in texts: fixed forms, and identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers have forms that patterns
and check digits recognise. They and what can only be a key (a long run of mixed
letters and digits) are the seeds for the rest: the words and marks that
often stand before them ("account:", "token =") become patterns, and what else stands behind a pattern that nearly always introduces personal data
is personal data too. Spark scores patterns and instances in turns over the
graph of which pattern introduces which instance.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.places import PLACE, in_files, located, whole_rows
from tillroll.plans.storage import checkpointed

KINDS = ("email", "ip", "card", "phone", "id")
#: A pattern counts when it introduces this many different instances and this share of their scores is certain.
SUPPORT, CONFIDENCE = 3, 0.8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: What an identifier consists of, the mark before it as in ``name: value``, and that mark with the word before it.
#: All that stands behind such marks is looked at, ordinary words too: else words before rare numbers would seem sure signs.
TOKEN = re.compile(r"[A-Za-z0-9._%+@/#-]+")
MARK = re.compile(r"[:=#][ \t\"']{0,3}(?=[A-Za-z0-9])")
BEFORE = re.compile(r"([^\W\d_]{2,40})([ \t]{0,2}[:=#][ \t\"']{0,3})\Z")
#: Keys and access tokens: this many letters and digits, of both kinds.
KEY = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9_-]{20,}")

SPAN = "struct<kind:int,start:int,end:int>"
FOUND = f"base array<{SPAN}>, others array<struct<pattern:string,instance:long,seed:boolean,fixed:boolean,start:int,end:int>>"


def emails(text: str):
    """Leftmost matches of a local part, ``@`` and a dotted domain, in one walk from mark to mark."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(int(d) * 2 % 10 + int(d) // 5 for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the fixed forms, by start and kind. Matches that fail a check aren't tried shorter."""
    spans = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
        spans += [(2, *m.span()) for m in CARD.finditer(text) if len(d := digits_of(m[0])) <= 19 and luhn(d)]
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def tokens(text: str):
    """``(start, end)`` of every run that stands behind a mark; a last full stop isn't part of it."""
    for mark in MARK.finditer(text):
        run = TOKEN.match(text, mark.end())
        yield run.start(), run.end() - (run[0][-1] == ".")


def introduced(text: str, base: list[tuple[int, int, int]]):
    """Everything behind a mark, with the word before it; ``fixed`` are those of a fixed form."""

    def edge(start: int, end: int, seed: bool, fixed: bool):
        before = BEFORE.search(text[max(0, start - 48):start])
        if before:
            yield {"pattern": f"{before[1].lower()}{' '.join(before[2].split())}", "instance": key(text[start:end]),
                   "seed": seed, "fixed": fixed, "start": start, "end": end}

    taken = 0
    for _, start, end in base:
        if start >= taken:
            yield from edge(start, end, True, True)
        taken = max(taken, end)
    covered, (low, high) = iter([*(span[1:] for span in base), (len(text) + 1,) * 2]), (0, 0)
    for start, end in tokens(text):
        while high <= start:
            low, high = next(covered)
        if end <= low:
            yield from edge(start, end, bool(KEY.fullmatch(text, start, end)), False)


def key(instance: str) -> int:
    return xxhash.xxh64_intdigest(instance.lower().encode("utf-8", "replace")) - (1 << 63)


def trusted_patterns(edges: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Patterns that introduce personal data, from edges ``pattern``, ``instance``, ``seed``.

    A pattern's confidence is the mean score of the different instances it
    introduces. An instance's score is 1 for seeds, else the mean confidence of
    the patterns that introduce it, where those not trusted count 0: a number
    that stands behind all kinds of words stays ordinary. Both are updated in
    turns. Scores only grow, so the turns end when they no longer do. Sums are
    pre-aggregated, so a very common word costs no more than others.
    """
    edges = checkpointed(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    instances, before = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("score")), None
    while True:
        patterns = checkpointed(
            edges.join(instances, "instance").groupBy("pattern")
            .agg(F.avg("score").alias("confidence"), F.count("*").alias("instances"))
            .where((F.col("instances") >= support) & (F.col("confidence") >= confidence)))
        now = patterns.agg(F.count("*"), F.round(F.sum("confidence"), 3)).first()
        if now == before or not now[0]:
            return patterns.select("pattern")
        before = now
        instances = edges.join(patterns, "pattern", "left").groupBy("instance").agg(
            F.when(F.max("seed"), 1.0).otherwise(F.avg(F.coalesce("confidence", F.lit(0.0)))).alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``text``; null counts as empty).

    One row per input row: ``doc_id``, its place (``_file``, ``_row``), and
    ``base`` and ``found``: arrays of ``kind`` (a position in ``KINDS``),
    ``start`` and ``end`` in code points, end exclusive. ``found`` holds
    identifiers that trusted patterns introduce; none overlaps a base span.
    Repeated rows each have their own result; an empty table gives none.
    """

    def scan(batches):
        for batch in batches:
            base, others = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = base_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                others.append(list(introduced(text, spans)))
            kinds = pa.schema([(n, t) for n, t in (
                ("base", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
                ("others", pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.int64()), ("seed", pa.bool_()), ("fixed", pa.bool_()),
                                               ("start", pa.int32()), ("end", pa.int32())]))))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_file"], batch["_row"], pa.array(base, kinds.field(0).type), pa.array(others, kinds.field(1).type)],
                names=["doc_id", *PLACE, "base", "others"])

    scanned = checkpointed(located(in_files(docs)).mapInArrow(scan, f"doc_id long, _file string, _row long, {FOUND}"))
    spans = scanned.select(*PLACE, F.explode("others").alias("o")).select(*PLACE, "o.*")
    trusted = trusted_patterns(spans.select("pattern", "instance", "seed"))
    span = F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end")
    found = spans.where("not fixed").join(trusted, "pattern").groupBy(*PLACE).agg(F.sort_array(F.collect_list(span)).alias("found"))
    return scanned.drop("others").join(found, PLACE, "left").withColumn(
        "found", F.coalesce("found", F.array().cast(f"array<{SPAN}>")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined with commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as ``<EMAIL>``; nothing else changes.

    Overlapping spans are replaced together, by the kind of the first. Null
    texts stay null. A column ``n_chars`` follows the new text.
    """
    docs = in_files(docs)
    found = find_personal_data(docs).select(*PLACE, F.concat("base", "found").alias("spans")).where(F.size("spans") > 0)
    rows = whole_rows(docs).join(found, PLACE, "left").select("row", "spans")

    def replace(batches):
        for batch in batches:
            names = [field.name for field in batch["row"].type]
            columns = dict(zip(names, batch["row"].flatten()))
            texts = []
            for text, spans in zip(columns["text"], batch["spans"]):
                text = text.as_py()
                if spans.is_valid:
                    parts, at = [], 0
                    for start, kind, end in sorted((s["start"], s["kind"], s["end"]) for s in spans.as_py()):
                        if start >= at:
                            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(list(columns.values()), names=names)], names=["row"])

    clean = rows.mapInArrow(replace, rows.select("row").schema).select("row.*")
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(4)), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "found")).alias("spans"))
