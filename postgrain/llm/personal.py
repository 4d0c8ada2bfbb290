"""Personal data in documents: known forms, and identifiers found by their context.

Four kinds have a form of their own: e-mail and IP addresses, payment cards and
phone numbers.  Their matches are the seeds of a bootstrap: the words before a
seed form lexical patterns, patterns and the strings that follow them form a
graph, and Spark scores the graph in rounds.  A pattern is as good as the
strings it introduces, and a string as good as the patterns that introduce it.
Strings found with certainty are seeds of further patterns in the next round.
Strings with digits that no form covers but that good patterns introduce, such
as account or passport numbers, are added as kind `id`.

Spans are in characters, with the end left out.  Null and empty texts have no
spans.  Every row of the input gives one row, repeated ids and texts included.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table, staged

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring, the score from which a string is personal data, the score from
#: which it is a seed, too, and the distinct seeds that a pattern must introduce.
ROUNDS, MIN_SCORE, SURE, MIN_SEEDS = 3, 0.6, 0.8, 3

# Possessive steps and the look-behind keep long runs of one character linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: White-space separated strings with a digit.
_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_EDGE = ".,;:!?\"'()[]{}<>"

_Span = tuple[int, int]


def _emails(text: str) -> Iterator[_Span]:
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def _is_ip(match: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.split(".")))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def known_spans(text: str) -> dict[str, list[_Span]]:
    """The matches of each kind with a form of its own, in order."""
    found: dict[str, list[_Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    for kind, form, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        if kind != "phone" or "+" in text:
            found[kind] = [m.span() for m in form.finditer(text) if valid(m[0])]
    return found


def _contexts(text: str, start: int) -> list[str]:
    """Patterns that introduce the string at `start`: its name as in account=123, or else
    the word before it, and the two before it."""
    before = text[max(0, start - 60) : start]
    named = before.rstrip(_EDGE)
    if named.endswith("=") and not named[-2:-1].isspace():
        name = "".join(named[:-1].split()[-1:]).strip(_EDGE).lower()
        if name:
            return [name + "="]
    words = [w.strip(_EDGE + "=").lower() for w in before.split()[-2:]]
    words = [w for w in words if w]
    return [" ".join(words[i:]) for i in range(len(words))]


def instances(text: str, found: dict[str, list[_Span]]) -> Iterator[tuple[int, int, str, list[str], bool]]:
    """(start, end, string, patterns, seed) of the known spans and of other strings with digits."""
    seeds = sorted(span for spans in found.values() for span in spans)
    for start, end in seeds:
        yield start, end, text[start:end], _contexts(text, start), True
    k, covered = 0, 0
    for match in _WITH_DIGIT.finditer(text):
        start, end = match.span()
        while k < len(seeds) and seeds[k][0] < end:
            covered = max(covered, seeds[k][1])
            k += 1
        if start < covered:
            continue
        name, sign, value = match[0].partition("=")
        start += len(name) + 1 if sign and name and value else 0  # as in account=123
        string = text[start:end]
        start += len(string) - len(string.lstrip(_EDGE))
        string = string.strip(_EDGE)
        if len(string) >= 6:
            yield start, start + len(string), string, _contexts(text, start), False


def _joined(found: dict[str, list[_Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in found[kind])


_INSTANCE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("string", pa.string()),
                       ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())])
_SCHEMA = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS),
                     ("base_sha256", pa.string()), ("base", pa.string()), ("instances", pa.list_(_INSTANCE))])


def scan(docs: DataFrame) -> DataFrame:
    """One row for each of `docs` (doc_id, text): its known spans and the strings to be scored."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(),
                                         batch.column("text"), strict=True):
                text = text.as_py() or ""
                found = known_spans(text)
                base = _joined(found)
                rows.append((row, doc_id, *(len(found[kind]) for kind in KINDS),
                             hashlib.sha256(base.encode()).hexdigest(), base,
                             [dict(zip(("start", "end", "string", "patterns", "seed"), i, strict=True))
                              for i in instances(text, found)]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), _SCHEMA.types, strict=True)], schema=_SCHEMA)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(row_key().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        scanned, f"row long, doc_id long, {counts}, base_sha256 string, base string, "
                 "instances array<struct<start:int,end:int,string:string,patterns:array<string>,seed:boolean>>")


def row_key():
    """Tells rows apart by id and text."""
    return F.xxhash64("doc_id", "text")


def score_strings(found: DataFrame) -> DataFrame:
    """(string, score) of the strings that aren't seeds, from `found` (string, patterns, seed)."""
    strings = found.groupBy("string").agg(F.max("seed").alias("seed"))
    edges = found.select(F.explode("patterns").alias("pattern"), "string").distinct()
    graph = staged(edges.join(strings, "string"), "pattern-graph")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count_if(F.col("score") >= SURE).alias("seeds"))
        trusted = graph.join(patterns.where(F.col("seeds") >= MIN_SEEDS), "pattern")
        # A string is personal data unless every pattern that introduces it is wrong.
        strings = trusted.groupBy("string").agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score"))
        scored = graph.join(strings, "string", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
    return scored.where("not seed").groupBy("string").agg(F.max("score").alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): its `row` key, counts of each kind and of `id`,
    the digest of the known spans, and all `spans` as kind:start:end."""
    rows = staged(scan(docs), "personal-data")
    found = rows.select("row", F.explode("instances").alias("i")).select("row", "i.*")
    personal = score_strings(found).where(F.col("score") >= MIN_SCORE)
    added = (found.where("not seed").join(personal, "string").select("row", "start", "end").distinct().groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("added")))
    added = added.select("row", F.size("added").cast("long").alias("n_id"), F.array_join(F.transform(
        "added", lambda s: F.concat_ws(":", F.lit("id"), s["start"], s["end"])), ",").alias("added"))
    spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), "added")
    return rows.drop("instances").join(added, "row", "left").select(
        "row", "doc_id", *(f"n_{kind}" for kind in KINDS), F.coalesce("n_id", F.lit(0)).alias("n_id"),
        "base_sha256", spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in angle brackets."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [_masked(t.as_py(), s.as_py()) for t, s in zip(batch.column(at), batch.column("_spans"), strict=True)]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])

    spans = find_personal_data(docs).where("spans != ''").select(
        F.col("row").alias("_row"), F.col("spans").alias("_spans")).distinct()
    keyed = docs.withColumn("_row", row_key()).join(spans, "_row", "left").select(*docs.columns, "_spans")
    return keyed.mapInArrow(masked, docs.schema)


def _masked(text: str | None, spans: str | None) -> str | None:
    if not spans:
        return text
    parts, last = [], 0
    for start, end, kind in sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(","))):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents")).drop("row")
