"""Packing documents into training sequences by length patterns.

Documents are tokenized and cut into pieces of at most `capacity` tokens.  How
many pieces there are of each length is a histogram with `capacity` entries,
whatever the size of the corpus, so the plan is made from it alone:

1. enumerate patterns of one to three lengths that fill a sequence exactly,
2. fit how often each pattern is used by non-negative least squares,
3. round the counts down, and
4. pack what is left, largest first, into the best-fitting space.

The plan gives runs: "the pieces number a to b of this length go to sequences
s to s + b - a, at this offset".  Each piece finds its run by its number among
the pieces of its length, which needs no sorting: tasks count their pieces per
length first.

Null and empty texts hold only the end id.  An empty table gives an empty
result.  Repeated document ids are packed as separate documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table, staged
from postgrain.llm.tokens import byte_level_encoder

CAPACITY = 1024
#: Steps of the least-squares fit.
FIT_STEPS = 400
#: More than there are pieces of one length.
_PER_LENGTH = 1 << 50


def exact_patterns(capacity: int) -> np.ndarray:
    """Every one, two or three lengths that sum to `capacity`, ascending; 0 fills up short patterns."""
    low = np.repeat(np.arange(capacity // 3 + 1), capacity + 1).reshape(-1, capacity + 1)
    middle = np.broadcast_to(np.arange(capacity + 1), low.shape)
    high = capacity - low - middle
    kept = (low <= middle) & (middle <= high)
    return np.stack([low[kept], middle[kept], high[kept]], axis=1)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative uses of the patterns whose lengths come closest to the histogram,
    by accelerated projected gradient steps."""
    size, used = len(histogram), patterns > 0

    def lengths(uses: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), weights=np.repeat(uses, patterns.shape[1]), minlength=size)
        total[0] = 0
        return total

    def gradient(uses: np.ndarray) -> np.ndarray:
        rest = lengths(uses) - histogram
        return (rest[patterns] * used).sum(axis=1)

    # The largest row sum of A'A bounds its eigenvalues, so that a step never overshoots.
    bound = gradient(np.ones(len(patterns))) + (histogram[patterns] * used).sum(axis=1)
    uses = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - gradient(ahead) / bound.max(), 0)
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, uses, momentum = new + (momentum - 1) / next_momentum * (new - uses), new, next_momentum
    return uses


def pack_histogram(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, times used) that together use every piece of the histogram once."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        if times > 0:
            plan.append((lengths, times))
            np.subtract.at(left, list(lengths), times)

    def fits(lengths: tuple[int, ...]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    patterns = exact_patterns(capacity)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if len(patterns):
        uses = fit_counts(patterns, left.astype(float))
        for k in np.argsort(-uses, kind="stable"):
            if uses[k] < 1:
                break
            lengths = tuple(int(n) for n in patterns[k][::-1] if n)
            take(lengths, min(int(uses[k]), fits(lengths)))
    # Best fit for the rest: fill each sequence with the largest piece that goes in.
    # Equal sequences are made at once, so the steps follow the lengths, not the pieces.
    while left.any():
        lengths, space, spare = [], capacity, left.copy()
        while space and (fitting := np.flatnonzero(spare[: space + 1])).size:
            lengths.append(int(fitting[-1]))
            spare[lengths[-1]] -= 1
            space -= lengths[-1]
        take(tuple(lengths), fits(tuple(lengths)))
    return plan


def plan_runs(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first piece, end, first sequence, offset): where the pieces of each length go."""
    runs, next_piece, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            first = next_piece.get(n, 0)
            next_piece[n] = first + times
            runs.append((n, first, first + times, sequence, offset))
            offset += n
        sequence += times
    return runs


def token_pieces(docs: DataFrame, ranks: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32, and
    `task` and `number`, the piece's number among those of its length in its task."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = byte_level_encoder(ranks), np.array([end_id], dtype="<u4"), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.concatenate([encode(text.as_py() or "").astype("<u4"), end])
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(stop - capacity, 0)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]), task,
                                 int(seen[stop - start])))
                    seen[stop - start] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), _PIECE_TYPES, strict=True)], list(_PIECE_COLUMNS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long")


_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "number")
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (of `token_pieces`, staged) with their sequence_id and offset."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        histogram[length] = n
    # The plan's size follows the number of patterns, not that of the pieces.
    runs = np.array(sorted(plan_runs(pack_histogram(histogram, capacity))), dtype=np.int64).reshape(-1, 5)
    run_keys = runs[:, 0] * _PER_LENGTH + runs[:, 1]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            run = runs[np.searchsorted(run_keys, batch.column("length").to_numpy() * _PER_LENGTH + nth, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 3] + nth - run[:, 1]), pa.array(run[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number")).alias("nth"))
    return numbered.mapInArrow(places, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of `docs` (doc_id, text) in sequences of at most 1024 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return place_pieces(staged(token_pieces(docs, ranks, end_id=2), "pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all `documents` into training sequences."""
    return packed_documents(read_table(spark, root, "documents"))
