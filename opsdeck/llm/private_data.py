"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict formats are always personal data.  Loose generators then propose further, overlapping spans: numbers
and addresses written in ways the strict formats miss.  Boosted trees judge each proposal by its format and
its surroundings, and a threshold for each kind, set on examples kept out of training, decides.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import map_batches, staged

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Loose forms: any grouped number, an address with its signs spelt out, an IP address with guarded dots.
_LOOSE_NUMBER = re.compile(r"[0-9](?:[\x20().,/:-]{0,2}[0-9])+")
_GROUP = re.compile(r"[0-9]+")
_GAP = re.compile(r"(?<=[0-9])[^0-9]+(?=[0-9])")
_GAP_BEFORE = re.compile(r"[0-9]([\x20().,/:-]{1,2})\Z")
_GAP_AFTER = re.compile(r"([\x20().,/:-]{1,2})[0-9]")
_LOOSE_AT = re.compile(r"\s?[\[({]\s?at\s?[\])}]\s?", re.I)
_LOOSE_LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:\s?(?:\.|[\[({]\s?dot\s?[\])}])\s?[A-Za-z0-9-]{1,63})+", re.I)
_LOOSE_IP = re.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])")

HINTS = (("call", "tel", "phone", "fax", "mobile", "whatsapp", "contact"), ("mail", "write", "contact", "reach"),
         ("order", "invoice", "isbn", "version", "date", "price", "total", "page", "no.", "id"))
"""Words in front of a span that speak for a phone number, for an address, and for neither."""

AROUND, BEHIND = 40, 3
"""Characters before and after a span that are looked at."""
FINDS = 1600
"""Made-up finds that the examples are made from, equally many of each kind."""
PROPOSALS = 20_000
"""Proposed spans held in memory at a time; a text with more of them takes several rows."""


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, number of the kind, end) of every span in a strict format, leftmost first within a kind."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text[start - 1]).end():
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), 3, m.end()


def features(kind: int, span: str, before: str, after: str) -> list[float]:
    """Format and surroundings of a proposed span."""
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    digits = "".join(re.findall("[0-9]", span))
    words = before.lower()
    gaps = _GAP.findall(span)
    # a number that goes on past the span: 2 with a sign that also stands inside it, 1 with another
    joined = [1 + (m[1] in gaps) if m else 0 for m in (_GAP_BEFORE.search(before[-3:]), _GAP_AFTER.match(after))]
    return [float(x) for x in (
        kind, len(span), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], span.count("-"), span.count(" "),
        span.count("."), span.count("(") == span.count(")") == 1, sum(map(span.count, ",/:")), bool(digits) and luhn(digits),
        span[:1] == "0", digits[:2] in ("19", "20"), *joined, len(set(gaps)), max(map(len, gaps), default=0), *(any(h in words for h in hints) for hints in HINTS),
        before[-1:].isalnum() or before[-1:] in tuple("=#$_"), after[:1].isalnum() or after[:1] in tuple("%$_"))]


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may be personal data in another format; they may overlap."""
    for m in _LOOSE_AT.finditer(text) if "at" in text else ():
        local, domain = _LOOSE_LOCAL.search(text[max(0, m.start() - 64):m.start()]), _LOOSE_DOMAIN.match(text, m.end())
        if local and domain:
            yield m.start() - len(local[0]), 0, domain.end()
    if "[.]" in text or "(.)" in text:
        for m in _LOOSE_IP.finditer(text):
            yield m.start(), 1, m.end()
    for m in _LOOSE_NUMBER.finditer(text):
        if m.end() - m.start() >= 9:
            for start, n, end in _number_runs(text, m.start(), m.end()):
                if n >= 12:
                    yield start, 2, end
                if n <= 15:
                    yield start, 3, end


def _number_runs(text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(start, digits, end) of every run of whole digit groups that has 9 to 19 digits: neighbouring numbers may be joined."""
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    for k, (first, _) in enumerate(groups):
        n = 0
        for a, z in groups[k:k + 19]:
            n += z - a
            if n > 19:
                break
            if n >= 9:
                opened = first - (text[first - 1:first] == "(" and ")" in text[first:z])
                yield opened - (text[opened - 1:opened] == "+"), n, z


def _free(spans: list[tuple], start: int, end: int) -> bool:
    """Whether a span overlaps none of these, which are sorted and apart."""
    k = bisect_left(spans, (end,))
    return k == 0 or spans[k - 1][-1] <= start


def _made_up(number: int) -> tuple[int, str, str, str, Random]:
    """Kind, span and surroundings of a made-up find, and the draws that made it."""
    draw, kind = Random(number), number % len(KINDS)
    some = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randrange(2, 10)))
    if kind == 0:
        span = f"{word()}{draw.choice(('', '.', '_', some(2)))}{word()}@{word()}.{draw.choice(('com', 'org', 'net', 'co.uk', 'de'))}"
    elif kind == 1:
        span = ".".join(str(draw.randrange(256)) for _ in range(4))
    elif kind == 2:
        body = draw.choice("3456") + some(draw.choice((14, 14, 14, 13)))
        span = next(c for d in "0123456789" if luhn(c := body + d))
    else:
        span = f"+{draw.randrange(1, 99)} {some(3)} {some(3)} {some(4)}"
    before = " ".join(word() for _ in range(draw.randrange(7))) + draw.choice(("", "", ",", ".", ":"))
    return kind, span, before, draw.choice(("", ".", ",", " ", "\n", ")")) + draw.choice((" ", "\n", "")) + word(), draw


def _examples(number: int) -> Iterator[tuple[list[float], float, int, bool]]:
    """Labelled examples from one made-up find: rewritten in looser forms, and in its place numbers that mean nothing personal.

    Gives features, label, kind and whether the example is kept for setting the thresholds.
    """
    kind, span, before, after, draw = _made_up(number)
    some = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    held = number // len(KINDS) % 4 == 0
    digits = re.sub("[^0-9]", "", span)
    national = digits[-10:]
    cut = f"{national[:3]}{{}}{national[3:6]}{{}}{national[6:]}"
    good = {0: [span.replace("@", a).replace(".", d) for a, d in ((" [at] ", " [dot] "), ("(at)", "."), (" {at} ", "."))],
            1: [span.replace(".", dot, n) if n > 0 else dot.join(span.rsplit(".", -n)) for dot in ("[.]", "(.)") for n in (3, 1, -1, -2)],
            2: [s.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for s in (".", "/", " -", " ", "-", "")] if luhn(digits or "1") else [],
            3: [cut.format("-", "-"), cut.format(".", "."), cut.format(" ", " "), f"({national[:3]}) {national[3:6]}-{national[6:]}", span, f"+{digits}"]}[kind]
    year = f"{draw.choice(('19', '20'))}{some(2)}"
    day = f"{year}-0{draw.randrange(1, 9)}-{some(2)}"
    bad = [some(draw.randrange(9, 20)), f"{day} {some(2)}:{some(2)}:{some(2)}", f"{year}/{some(2)}/{some(2)} {some(2)}",
           f"978-{some(1)}-{some(2)}-{some(6)}-{some(1)}", f"{some(3)},{some(3)},{some(3)}.{some(2)}", f"{some(3)}.{some(6)}", f"{year}-{year} {some(3)}",
           f"{some(1)}.{some(2)}.{some(3)}.{some(4)}", f"{some(5)} {some(5)} {some(5)}"]
    hint = draw.choice(("", "", "", "", *HINTS[min(kind, 1) if kind != 3 else 0], *map(draw.choice, HINTS)))  # at times a misleading one
    for text, label in [(g, True) for g in good] + [(b, False) for b in bad if not any(strict_spans(b))]:
        front = f"{before} {draw.choice(('', '', *HINTS[2])) if not label else hint} "
        # alone, next to a date or a short number, or in a list of its like
        gap = draw.choice((", ", " ", "; ", " / "[:2]))
        like = [text if kind == 2 else re.sub("[0-9]", lambda _: some(1), text) for _ in range(2)]
        row = draw.choice(([text], [text], [day, text], [text, day], [some(2), text], [text, like[0]], [like[0], text, like[1]]))
        line, right = gap.join(row), set()
        for at, part in enumerate(row):
            start = sum(map(len, row[:at])) + at * len(gap)
            if label and part in (text, *like):
                right.add((start, start + len(part)))
        for start, as_kind, end in loose_spans(line):
            around = (front + line[:start])[-AROUND:], (line[end:] + after)[:BEHIND]
            yield features(as_kind, line[start:end], *around), float(as_kind == kind and (start, end) in right), as_kind, held


def _scan(docs: DataFrame) -> DataFrame:
    """Strict and loose spans of every text.  Rows without `strict` hold further loose spans of the text before."""
    span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
    fields = {"doc_id": pa.int64(), "text_key": pa.int64(), "strict": pa.list_(pa.struct(span)),
              "loose": pa.list_(pa.struct([*span, ("features", pa.list_(pa.float32()))]))}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), fields.values(), strict=True)], [*fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
                text = text or ""
                around = lambda a, z: (text[max(0, a - AROUND):a], text[z:z + BEHIND])
                strict, taken = sorted(strict_spans(text)), []
                for a, _, z in strict:
                    if taken and a < taken[-1][1]:
                        taken[-1] = taken[-1][0], max(z, taken[-1][1])
                    else:
                        taken.append((a, z))
                rows.append((doc, key, [{"start": a, "kind": k, "end": z} for a, k, z in strict], []))
                for a, k, z in loose_spans(text):
                    if _free(taken, a, z):
                        if size == PROPOSALS:
                            yield table(rows)
                            rows, size = [(doc, key, None, [])], 0
                        rows[-1][3].append({"start": a, "kind": k, "end": z, "features": features(k, text[a:z], *around(a, z))})
                        size += 1
            if rows:
                yield table(rows)

    span = "start: bigint, kind: int, end: bigint"
    return docs.mapInArrow(scan, f"doc_id bigint, text_key bigint, strict array<struct<{span}>>, "
                                 f"loose array<struct<{span}, features: array<float>>>")


_TRAINED: dict[tuple[str, float], tuple] = {}
"""The trees and thresholds of each application and precision; they are the same for all documents."""


def trained(spark: SparkSession, precision: float) -> tuple:
    key = spark.sparkContext.applicationId, precision
    if key not in _TRAINED:
        _TRAINED[key] = train(spark, precision)
    return _TRAINED[key]


def train(spark: SparkSession, precision: float) -> tuple:
    """Boosted trees over examples from made-up finds, and each kind's threshold.

    The threshold is the lowest score above which the examples kept out of training reach the given precision.  The
    examples are the same in every run, so what is found in a text never depends on the other texts.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [e for number in batch.column("id").to_pylist() for e in _examples(number)]
            if rows:
                kinds = (pa.list_(pa.float32()), pa.float64(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["features", "label", "kind", "held"])

    made = staged(spark.range(0, FINDS, 1, 1).mapInArrow(examples, "features array<float>, label double, kind int, held boolean"), "examples")
    table = made.withColumn("features", array_to_vector("features")).withColumn("weight", F.when(F.col("label") == 1, 5.0).otherwise(1.0))  # most proposals join or cut numbers
    model = GBTClassifier(maxIter=20, maxDepth=6, stepSize=0.3, seed=1, weightCol="weight").fit(table.where("not held").coalesce(1))
    held = model.transform(table.where("held")).select("kind", "label", vector_to_array("probability")[1].alias("p")).collect()
    limits = {}
    for kind in range(len(KINDS)):
        right = total = 0
        for p, label in sorted(((r.p, r.label) for r in held if r.kind == kind), reverse=True):
            right, total = right + label, total + 1
            if right >= precision * total and p >= 0.5:
                limits[kind] = p
    return model, limits


def find_private(docs: DataFrame, precision: float = 0.99) -> DataFrame:
    """Personal data of every document: n_email, n_ip, n_card, n_phone and base_sha256 of the strict finds, and all spans.

    `docs` needs doc_id and text; other columns are ignored.  `spans` lists kind:start:end by start and kind, in
    code points, end exclusive; `found` holds the same as an array.  Null and empty texts hold nothing;
    repeated rows each get a row; an empty table gives none.
    """
    spark = docs.sparkSession
    found = staged(_scan(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))), "private")
    model, limits = trained(spark, precision)
    key = ["doc_id", "text_key"]
    loose, found = found, found.where("strict is not null")
    if limits:
        proposed = loose.select(*key, F.explode("loose").alias("x")).distinct().select(*key, "x.start", "x.kind", "x.end", array_to_vector("x.features").alias("features"))
        least = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])
        sure = (model.transform(proposed).withColumn("p", vector_to_array("probability")[1]).where(F.col("p") >= least[F.col("kind")])
                .groupBy(*[F.col(k).alias(f"its_{k}") for k in key]).agg(F.collect_list(F.struct("p", "start", "kind", "end")).alias("more")))
        found = found.join(sure, F.col("doc_id").eqNullSafe(F.col("its_doc_id")) & F.col("text_key").eqNullSafe(F.col("its_text_key")), "left")
    else:
        found = found.withColumn("more", F.expr("cast(null as array<struct<p: double, start: bigint, kind: int, end: bigint>>)"))

    def join(batch: pa.RecordBatch) -> dict:
        out: dict = {"doc_id": batch.column("doc_id"), "base_sha256": [], "spans": [], "found": []} | {f"n_{k}": [] for k in KINDS}
        line = lambda spans: ",".join(f"{KINDS[k]}:{a}:{z}" for a, k, z in spans)
        for strict, more in zip(batch.column("strict").to_pylist(), batch.column("more").to_pylist(), strict=True):
            spans = [(s["start"], s["kind"], s["end"]) for s in strict]
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[1] == k for s in spans))
            out["base_sha256"].append(hashlib.sha256(line(spans).encode()).hexdigest())
            added: list[tuple[int, int, int]] = []
            for s in sorted(more or [], key=lambda s: (-s["p"], s["start"], s["kind"])):  # the surest of overlapping proposals
                if _free(added, s["start"], s["end"]):
                    insort(added, (s["start"], s["kind"], s["end"]))
            spans = sorted(spans + added)
            out["spans"].append(line(spans))
            out["found"].append([line([s]) for s in spans])
        return out

    return map_batches(found.select("doc_id", "strict", "more"), join,
                       "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string, found array<string>")


def redact(text: str, spans: str) -> str:
    """Replace each span by its kind in brackets; of overlapping spans the first names the whole stretch."""
    out, done = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= done:
            out += [text[done:int(start)], f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, private: DataFrame) -> DataFrame:
    """`docs` with the spans that `find_private` found for each doc_id replaced in text.

    Other columns stay, whatever their names; n_chars, where there is one, follows the text.  Null texts stay null.
    """
    spans = staged(private.where("spans != ''").groupBy("doc_id").agg(F.max("spans").alias("spans")), "redactions")

    @F.pandas_udf("string")
    def redacted(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) if s and t else t for t, s in zip(text, spans, strict=True)], dtype=object)

    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(spans, "doc_id", "left")
    changed = rows.withColumn("text", redacted("row.text", "spans"))
    size = F.when(F.col("spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None
    return changed.select(*[{"text": F.col("text"), "n_chars": size}.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
