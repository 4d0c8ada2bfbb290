"""Passages that repeat across documents.

Paragraphs (lines of `PARAGRAPH` words or more) are compared by MinHash banding:
those that agree in a band of min-hashes collide, all colliding pairs are verified by
the exact Jaccard similarity of their five-word shingles, crowded bands in blocks, and
connected components of similar paragraphs are clusters.  Equal paragraphs are compared
once, and so are bands with the same paragraphs.

A passage may also stand within longer paragraphs, at another place in each.  For
these, fingerprints of `RUN` words are chosen so that two texts with `2 * RUN`
words in common share at least one; equal fingerprints are a cluster, too.

Every cluster that spans several documents keeps its first occurrence, by
document id and place; the others are to be removed.  Overlapping stretches of a
document are joined, and each is extended word by word to both sides as far as the
kept occurrence has the same words (a kept one: as far as the last occurrence has).

Null and empty texts and shorter paragraphs and passages have no rows.  Repeated
rows of a document count as one document; where rows repeat an id with another text,
stretches may end at the fingerprints.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.components import connected_components
from postgrain.llm.similar import compare_groups
from postgrain.llm.stage import read_table, staged
from postgrain.llm.wordscan import WordTable, mix, text_slices

SHINGLE, SIMILARITY = 5, 0.8
#: Words of the shortest paragraph compared and of a fingerprint.
PARAGRAPH, RUN = 20, 25
#: Bands and the min-hashes of each: 99 of 100 pairs at the threshold collide, and of those that
#: have half their shingles in common, as pages of one template, a tenth does in a band.
BANDS, ROWS = 9, 4

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_ODD, _SHIFT = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1), _SEEDS.astype(np.uint32)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words."""
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(words) + 1, base, dtype=np.uint64)
    powers[0] = 1
    inverse = np.full(len(words) + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    return mix((sums[size:] - sums[:-size]) * inverse[: len(words) - size + 1])


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """The least or greatest of every `size` values in a row, by doubling steps."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def fingerprints(table: WordTable, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the chosen runs: the least hash of every `run + 1` runs in a row."""
    n = len(table.hash) - run + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _run_hashes(table.hash, run)
    whole = table.text[:n] == table.text[run - 1 :]
    top = np.iinfo(np.uint64).max
    hashes[~whole] = top
    # Padding lets runs near the ends be chosen, and so does an edge between two texts.
    padded = np.concatenate([np.full(run, top), hashes, np.full(run, top)])
    least = _sliding(padded, run + 1, np.minimum)
    chosen = np.flatnonzero((_sliding(least, run + 1, np.maximum) == hashes) & whole)
    return chosen, hashes[chosen]


def word_spans(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The first character of each word in its text, and the one after its last."""
    chars = np.concatenate([[0], np.cumsum((table.data & 0xC0) != 0x80)])
    first = chars[table.offsets[table.text]]
    return chars[table.start] - first, chars[table.end] - first


def scan_passages(docs: DataFrame) -> DataFrame:
    """(unit, doc_id, start, end, bands, shingles) of the paragraphs and fingerprints of `docs`;
    `unit` names equal ones, and the last two are null for fingerprints."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                table = WordTable(texts)
                if not len(table.hash):
                    continue
                ids = batch.column("doc_id").take(pa.array(first + table.text))
                begin, end = word_spans(table)

                def rows(unit: np.ndarray, at: np.ndarray, last: np.ndarray, bands: pa.Array, shingles: pa.Array):
                    return pa.RecordBatch.from_pydict({
                        "unit": unit.view(np.int64), "doc_id": ids.take(pa.array(at)), "start": begin[at].astype(np.int32),
                        "end": end[last].astype(np.int32), "bands": bands, "shingles": shingles})

                at, unit = fingerprints(table)
                yield rows(unit, at, at + RUN - 1, pa.nulls(len(at), pa.list_(pa.int64())),
                           pa.nulls(len(at), pa.list_(pa.int32())))
                line = np.cumsum(np.concatenate([[0], table.data == 10]))[table.start] + table.text
                starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                sizes = np.diff(np.append(starts, len(line)))
                starts, sizes = starts[sizes >= PARAGRAPH], sizes[sizes >= PARAGRAPH]
                if len(starts):
                    bounds = np.append(0, np.cumsum(sizes - SHINGLE + 1))
                    words = np.repeat(starts - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])
                    shingles = _run_hashes(table.hash, SHINGLE)[words]
                    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
                    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
                    for i in range(BANDS * ROWS):
                        least = np.minimum.reduceat(narrow * _ODD[i] + _SHIFT[i], bounds[:-1])
                        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least + np.uint64(i))
                    places = np.arange(len(starts) + 1, dtype=np.int32)
                    yield rows(np.add.reduceat(mix(shingles), bounds[:-1]), starts, starts + sizes - 1,
                               pa.ListArray.from_arrays(places * BANDS, bands.ravel().view(np.int64)),
                               pa.ListArray.from_arrays(bounds.astype(np.int32), narrow.view(np.int32)))

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        scanned, "unit long, doc_id long, start int, end int, bands array<long>, shingles array<int>")


def similar_paragraphs(units: DataFrame) -> DataFrame:
    """(node, component): clusters of paragraphs that aren't equal but similar."""
    distinct = units.where("bands is not null").groupBy("unit").agg(F.first("bands").alias("bands"))
    members = distinct.select("unit", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("unit").alias("least"), F.max("unit").alias("most"), F.count(F.lit(1)).alias("n"),
                                          F.sum(F.shiftright(F.xxhash64("unit"), 24)).alias("all")).where("least != most")
    buckets = staged(buckets.groupBy("least", "most", "n", "all").agg(F.min("band").alias("band")), "bands")
    colliding = staged(members.join(buckets.select("n", "band"), "band"), "colliding")
    sets = staged(units.where("bands is not null").join(colliding.select("unit").distinct(), "unit", "left_semi").groupBy(
        "unit").agg(F.array_distinct(F.first("shingles")).alias("set")), "paragraph-sets")
    # Most bands hold a pair, which needs no blocks.
    pairs = buckets.where("n = 2").select("least", "most").join(sets.toDF("least", "a"), "least").join(sets.toDF("most", "b"), "most")
    common = F.size(F.array_intersect("a", "b"))
    alike = pairs.where(common >= SIMILARITY * (F.size("a") + F.size("b") - common)).select("least", "most")
    _, similar = compare_groups(staged(colliding.where("n > 2").join(sets, "unit").select(
        F.col("unit").alias("class"), F.lit(1).cast("long").alias("copies"), F.col("band").alias("component"), "set"), "band-sets"))
    return connected_components(similar.unionAll(alike))


def joined_stretches(spans: DataFrame) -> DataFrame:
    """(doc_id, removed, start, end, cluster, before, after): spans that overlap as one, with what
    the first of them has as `before` and the last as `after`."""
    order = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = spans.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = begun.withColumn("stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "removed", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("cluster").alias("cluster"),
        F.min(F.struct("start", "before"))["before"].alias("before"),
        F.max(F.struct("end", "after"))["after"].alias("after")).drop("stretch")


def words_beside(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, place, words, reach): hashes of the `RUN` words on one side of each of `places` (doc_id,
    place) and how far they reach, nearest first.  A place is twice a character's number, plus one for
    the words after it; places without words have no row."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                plain = [text.encode() for text in texts.to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, len(plain)), "size": pa.array(map(len, plain), pa.int64()),
                    "packed": pa.array([pa.compress(text, "zstd", asbytes=True) for text in plain], pa.binary())})

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 64):
                part = batch.slice(row, 64)
                plain = pa.array([pa.decompress(text, size, "zstd", asbytes=True).decode() for text, size in zip(
                    part.column("packed").to_pylist(), part.column("size").to_pylist())], pa.large_string())
                for first, texts in text_slices(plain):
                    rows = part.slice(first, len(texts))
                    table = WordTable(texts)
                    begin, end = word_spans(table)
                    wanted = rows.column("places")
                    text = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
                    place = wanted.flatten().to_numpy()
                    after, key = place % 2 == 1, (text << 32) + place // 2
                    nearest = np.where(after, np.searchsorted((table.text << 32) + begin, key),
                                       np.searchsorted((table.text << 32) + end, key, side="right") - 1)
                    word = nearest[:, None] + np.where(after, 1, -1)[:, None] * np.arange(RUN)
                    inside = (word >= 0) & (word < len(table.hash))
                    inside[inside] = table.text[word[inside]] == np.broadcast_to(text[:, None], word.shape)[inside]
                    word, bounds = word[inside], np.append(0, np.cumsum(inside.sum(axis=1))).astype(np.int32)
                    reach = np.where(np.repeat(after, np.diff(bounds)), end[word], begin[word])
                    found = pa.RecordBatch.from_pydict({
                        "doc_id": rows.column("doc_id").take(pa.array(text)), "place": pa.array(place),
                        "words": pa.ListArray.from_arrays(bounds, (table.hash[word] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        "reach": pa.ListArray.from_arrays(bounds, reach.astype(np.int32))})
                    yield found.filter(pa.array(np.diff(bounds) > 0))

    # Texts cross the network packed, at a third of their size.
    texts = docs.where("doc_id is not null and text is not null").mapInArrow(packed, "doc_id long, size long, packed binary")
    wanted = places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    found = texts.join(wanted.hint("merge"), "doc_id").select("doc_id", "size", "packed", "places").mapInArrow(
        beside, "doc_id long, place long, words array<int>, reach array<int>")
    return found.dropDuplicates(["doc_id", "place"])


def extended(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """`stretches` with `start` and `end` moved outwards over all words that also stand beside the
    occurrences that they are compared with."""
    def side(at: str, other: str, after: int):
        return F.struct((F.col(at).cast("long") * 2 + after).alias("place"), F.col(f"{other}.doc_id").alias("other_id"),
                        (F.col(f"{other}.{at}").cast("long") * 2 + after).alias("other_place"))

    ends = staged(stretches.select("doc_id", "removed", "cluster", "start", "end", F.explode(F.array(
        side("start", "before", 0), side("end", "after", 1))).alias("side")).select("*", "side.*").drop("side"), "stretch-ends")
    beside = staged(words_beside(docs, ends.select("doc_id", "place").unionAll(
        ends.select("other_id", "other_place")).distinct()), "words-beside")
    both = ends.join(beside, ["doc_id", "place"]).join(beside.select(
        F.col("doc_id").alias("other_id"), F.col("place").alias("other_place"), F.col("words").alias("other_words")),
        ["other_id", "other_place"])
    # The words up to the first that differs; a missing one differs, too.
    differs = F.array_position(F.zip_with("words", "other_words", lambda a, b: ~a.eqNullSafe(b)), True)
    same = F.when(differs == 0, F.size("words")).otherwise(differs - 1).cast("int")
    moved = both.withColumn("same", same).where("same > 0").withColumn("reached", F.get("reach", F.col("same") - 1))
    key = ["doc_id", "removed", "cluster", "start", "end"]
    grown = stretches.select(*key, F.lit(None).cast("int").alias("reached")).unionAll(moved.select(*key, "reached"))
    return grown.groupBy(key).agg(F.min("reached").alias("least"), F.max("reached").alias("most")).select(
        "doc_id", "removed", "cluster", F.least("start", "least").alias("start"), F.greatest("end", "most").alias("end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, cluster, removed): the stretches of `docs` (doc_id, text), in characters, that
    other documents have too; `removed` is false where one is kept."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    units = staged(scan_passages(docs), "passages")
    clusters = similar_paragraphs(units)
    # Few units occur again or are like others; only their places are read further.
    again = units.groupBy("unit").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b").select("unit")
    known = clusters.select(F.col("node").alias("unit"), F.col("component").alias("cluster"))
    wanted = known.unionAll(again.join(known, "unit", "left_anti").select("unit", F.col("unit").alias("cluster")))
    placed = staged(units.select("unit", "doc_id", "start", "end").join(wanted, "unit").drop("unit"), "repeated")
    place = F.struct("doc_id", "start", "end")
    repeated = placed.groupBy("cluster").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Written before the join, so that Spark can split the places of a very common passage.
    repeated = staged(repeated.where(F.col("first.doc_id") != F.col("last.doc_id")), "clusters")
    removed = F.struct("doc_id", "start") != F.struct("first.doc_id", "first.start")
    spans = placed.join(repeated, "cluster").withColumn("removed", removed)
    other = F.when(F.col("removed"), F.col("first")).otherwise(F.col("last"))
    stretches = staged(joined_stretches(spans.select(
        "doc_id", "removed", "start", "end", "cluster", other.alias("before"), other.alias("after"))), "stretches")
    nothing = F.lit(None).cast("int")
    whole = joined_stretches(extended(docs, stretches).withColumns({"before": nothing, "after": nothing}))
    # Some fingerprints of a passage are chosen in later copies only; what they keep there is removed already.
    sofar = Window.partitionBy("doc_id").orderBy("start", F.desc("removed")).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(F.col("removed"), F.col("end"))).over(sofar), F.lit(-1))
    return whole.withColumn("covered", covered).where(F.col("removed") | (F.col("end") > F.col("covered"))).select(
        "doc_id", "start", "end", "cluster", "removed")


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several `documents` have."""
    return repeated_passages(read_table(spark, root, "documents"))
