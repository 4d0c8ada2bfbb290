"""Join of documents whose word shingles have a Jaccard similarity of 0.8 or more.

Documents with the same set of five-word shingles form one class and are compared
once.  Candidates come from chosen paths: each class has a sketch of min-hashes,
and a run splits all classes by the values of sampled positions of it, then splits
every part anew by positions that depend on the path so far.  Classes that share
a path meet in a small bucket.  As many runs are made as bring a pair at the
threshold together with the wanted probability.

In a bucket every class is held against one of its members by sketch, and those unlike
it against all others; the pairs that may be similar connect classes to candidate groups.  Within a group all
pairs are compared exactly, in blocks, so that large groups of near copies are
spread over tasks and give counts and a few links instead of all their pairs.

Null texts and texts without words are similar to none.  Shorter texts than a
shingle are similar to texts with the same words.  Repeated rows count as copies,
and rows that repeat an id with another text are compared by their own.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.components import connected_components
from postgrain.llm.stage import read_table, staged
from postgrain.llm.wordscan import mix, shingle_sets, text_slices

SHINGLE, SIMILARITY = 5, 0.8
#: Min-hashes of a sketch, splits of a path, and the share of pairs at the threshold to be found.
SKETCH, DEPTH, RECALL = 128, 3, 0.995
#: What a sketch's estimate may fall short of the threshold.
SLACK = 0.1
#: Classes compared with each other in one task, and the shingles that they have together.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 22

_ODD = (mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (mix(np.arange(1001, SKETCH + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def runs_for(recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold shares a path with this probability.
    A path goes on in 1 / similarity positions on average, in one of which such a pair agrees."""
    shared = 1.0
    for _ in range(depth):
        shared = 1 - math.exp(-shared)
    return math.ceil(math.log(1 - recall) / math.log(1 - shared))


def sketches(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Min-hashes of the sets between `bounds`, none of them empty: a row for each."""
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, SKETCH), dtype=np.uint32)
    for i in range(SKETCH):
        out[:, i] = np.minimum.reduceat(narrow * _ODD[i] + _SHIFT[i], bounds[:-1])
    return out


def chosen_paths(sketch: np.ndarray, runs: int, depth: int = DEPTH,
                 similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """(row of the sketch, path) for every path of every run."""
    rows = np.repeat(np.arange(len(sketch)), runs)
    paths = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(sketch))
    positions = np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    limit = np.uint64(int(2**64 / (similarity * SKETCH)))
    for _ in range(depth):
        kept_rows, kept_paths = [], []
        for first in range(0, len(rows), 1 << 15):
            part = slice(first, first + (1 << 15))
            path, position = np.nonzero(mix(paths[part, None] ^ positions) < limit)
            row = rows[part][path]
            kept_rows.append(row)
            kept_paths.append(mix(paths[part][path] * np.uint64(31) + positions[position] ^ sketch[row, position]))
        rows, paths = np.concatenate(kept_rows), np.concatenate(kept_paths)
    return rows, paths


def scan_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class, sketch, paths) of `docs` (doc_id, text, text_key) with words;
    `class` names their set of shingles."""
    runs = runs_for()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text")):
                bounds, hashes = shingle_sets(texts, SHINGLE)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                bounds = np.append(bounds[full], bounds[-1])
                sketch = sketches(bounds, hashes)
                rows, paths = chosen_paths(sketch, runs)
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(len(full) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(first + full)),
                    "text_key": batch.column("text_key").take(pa.array(first + full)),
                    "class": mix(np.add.reduceat(mix(hashes), bounds[:-1])).view(np.int64),
                    "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                    "paths": pa.ListArray.from_arrays(ends, paths[order].view(np.int64))})

    return docs.mapInArrow(scanned, "doc_id long, text_key long, class long, sketch binary, paths array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, component): classes that may be similar to others of their component,
    from one row (class, sketch, paths) for each class."""
    members = classes.select("class", F.explode(F.array_distinct("paths")).alias("path"))
    # The member that others are held against differs from bucket to bucket.
    chosen = F.min(F.struct(F.xxhash64("class", "path"), F.col("class").alias("other")))["other"]
    buckets = members.groupBy("path").agg(chosen.alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = members.join(buckets, "path").where(F.col("class") != F.col("other")).select(
        F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
    sketch = classes.select("class", "sketch")
    both = (pairs.join(sketch.toDF("a", "of_a"), "a").join(sketch.toDF("b", "of_b"), "b"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(-1, SKETCH)
                    for c in ("of_a", "of_b"))
            near = pa.array((a == b).mean(axis=1) >= SIMILARITY - SLACK)
            yield batch.select(["a", "b"]).filter(near)

    near = staged(both.mapInArrow(close, "a long, b long"), "near-pairs")
    return connected_components(near.unionAll(_near_others(members, near, sketch)))


def _forest(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of true cells that connect all rows and columns that true cells connect."""
    rows, columns = near.any(axis=1), near.any(axis=0)  # not yet reached
    while rows.any():
        reached = np.flatnonzero(rows)[:1]
        rows[reached] = False
        while len(reached):
            free = np.flatnonzero(columns)
            part = near[np.ix_(reached, free)]
            new = part.any(axis=0)
            yield reached[part[:, new].argmax(axis=0)], free[new]
            columns[free[new]] = False
            others = np.flatnonzero(rows)
            part = near[np.ix_(others, free[new])]
            again = part.any(axis=1)
            reached = others[again]
            if len(reached):
                yield reached, free[new][part[again].argmax(axis=1)]
            rows[reached] = False


def _near_others(members: DataFrame, near: DataFrame, sketch: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect classes unlike their bucket's chosen member with those of the bucket that they
    may be similar to, from (class, path), the pairs found with chosen members, and (class, sketch)."""
    chosen = F.min(F.struct(F.xxhash64("class", "path"), F.col("class").alias("other")))["other"]
    buckets = members.groupBy("path").agg(chosen.alias("other"), F.count(F.lit(1)).alias("n"),
                                          F.bit_xor(F.xxhash64("class")).alias("members")).where("n > 2")
    # Buckets with the same members are compared once.
    buckets = buckets.groupBy("n", "members").agg(F.min(F.struct("path", "other")).alias("b")).select("b.*", "n")
    held = members.join(buckets, "path").withColumn("a", F.least("class", "other")).withColumn("b", F.greatest("class", "other"))
    apart = F.col("found").isNull() & (F.col("class") != F.col("other"))
    placed = held.join(near.distinct().withColumn("found", F.lit(True)), ["a", "b"], "left").select(
        "path", "class", apart.alias("apart"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = staged(placed.withColumn("any", F.max("apart").over(Window.partitionBy("path"))).where("any").drop("any"), "unlike-members")
    bundles = placed.count() // BLOCK + 1  # small buckets share a task
    blocks = F.col("blocks")
    # Each block of unlike members meets every block of the bucket.
    sides = placed.withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int")).withColumn(
        "row", F.explode(F.when(F.col("apart"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = sides.join(sketch, "class").select(
        F.when(blocks > 1, F.col("path")).otherwise(F.pmod("path", F.lit(bundles))).alias("bundle"),
        F.when(F.col("row"), F.col("block")).otherwise(F.col("other")).alias("i"),
        F.when(F.col("row"), F.col("other")).otherwise(F.col("block")).alias("j"), "path", "row", "class", "sketch")

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        out = [np.empty((0, 2), dtype=np.int64)]
        ids, row = group["class"].to_numpy(), group["row"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint32).reshape(-1, SKETCH)
        for at in group.groupby("path", sort=False).indices.values():
            rows, columns = at[row[at]], at[~row[at]]
            if len(rows) and len(columns):
                equal = np.zeros((len(rows), len(columns)), dtype=np.uint8)
                for k in range(SKETCH):
                    equal += sketches[rows, k][:, None] == sketches[columns, k]
                out += [np.stack([ids[rows[r]], ids[columns[c]]], axis=1)
                        for r, c in _forest(equal >= (SIMILARITY - SLACK) * SKETCH)]
        return pd.DataFrame(np.concatenate(out), columns=["a", "b"]).query("a != b")

    return met.groupBy("bundle", "i", "j").applyInPandas(connect, "a long, b long")


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets are similar to which, from exact counts of their common shingles."""
    sizes = np.array([len(s) for s in sets])
    owner, tokens = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, tokens, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts[tokens] > 1
    tokens, owner = (np.cumsum(counts > 1) - 1)[tokens[shared]], owner[shared]
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for first in range(0, int(tokens[-1]) + 1 if len(tokens) else 0, width):
        part = slice(*np.searchsorted(tokens, [first, first + width]))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[part], tokens[part] - first] = 1
        common += held @ held.T
    similar = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def compare_groups(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact links in candidate groups, from rows (class, copies, component, set):
    (class, links) with the documents linked to each class, and pairs (a, b) that connect what is linked."""
    spark = sets.sparkSession
    # Blocks needed for the number of classes, or for their shingles where texts are long.
    load = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum(F.size("set")) / BLOCK_SHINGLES)
    sizes = sets.groupBy("component").agg(F.ceil(load).cast("int").alias("blocks"))
    bundles = max(1, int(sets.agg(load).first()[0] or 0))  # small groups share a task
    blocks = F.col("blocks")
    placed = sets.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
    # Blocks i <= j meet under (i, j); a class goes wherever its block takes part.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.when(blocks > 1, F.col("component")).otherwise(F.pmod("component", F.lit(bundles))).alias("bundle"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "component", "block", "class", "copies", "set")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in group.groupby("component", sort=False):
            ids, copies = part["class"].to_numpy(), part["copies"].to_numpy()
            similar = _similar(part["set"].to_list())
            if part["i"].iloc[0] != part["j"].iloc[0]:  # pairs within a block are met elsewhere
                block = part["block"].to_numpy()
                similar &= block[:, None] != block
            out.append(pd.DataFrame({"class": ids, "links": similar @ copies, "other": ids}))
            left = np.ones(len(ids), dtype=bool)  # classes not yet connected: a forest has one link for each at most
            while left.any():
                reached = np.flatnonzero(left)[:1]
                left[reached] = False
                while len(reached):
                    rows, columns = np.nonzero(similar[reached][:, left])
                    columns, first = np.unique(columns, return_index=True)
                    new = np.flatnonzero(left)[columns]
                    out.append(pd.DataFrame({"class": ids[new], "links": 0, "other": ids[reached[rows[first]]]}))
                    left[new] = False
                    reached = new
        return pd.concat(out).astype("int64")

    links = staged(met.groupBy("bundle", "i", "j").applyInPandas(compare, "class long, links long, other long"), "links")
    return links.groupBy("class").agg(F.sum("links").alias("links")), links.where("class != other").select(
        F.col("class").alias("a"), F.col("other").alias("b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): class_id, the smallest id among the documents it is
    connected with by links, and n_links, the other documents that it is similar to."""
    # Rows may repeat an id with another text.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    scanned = staged(scan_sets(docs), "shingle-sets")
    classes = staged(scanned.groupBy("class").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("source"),
        F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")), "classes")
    groups = staged(candidate_groups(classes), "candidate-groups")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                bounds, hashes = shingle_sets(texts, SHINGLE)
                part = batch.slice(first, len(texts)).select(["class", "copies", "component"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))],
                    [*part.schema.names, "set"])

    # One text for each class that has candidates.
    wanted = classes.join(groups, F.col("class") == F.col("node")).select("source.*", "class", "copies", "component")
    texts = docs.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["class"])
    links, pairs = compare_groups(staged(texts.select("class", "copies", "component", "text").mapInArrow(
        sets, "class long, copies long, component long, set array<long>"), "group-sets"))
    joined = connected_components(pairs)
    owners = classes.join(joined, F.col("class") == F.col("node"), "left").join(links, "class", "left").select(
        "class", F.col("source.doc_id").alias("first"), "copies", F.coalesce("component", "class").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    firsts = owners.groupBy("component").agg(F.min("first").alias("class_id"))
    described = owners.join(firsts, "component").select("class", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    found = scanned.select("doc_id", "class").join(described, "class").select("doc_id", "class_id", "n_links")
    blank = docs.where(~F.coalesce(F.col("text").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"), F.lit(False)))
    return found.unionAll(blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar `documents` and each document's number of links."""
    return similar_documents(read_table(spark, root, "documents"))
