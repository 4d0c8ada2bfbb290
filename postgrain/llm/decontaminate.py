"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

1. Count over all documents how many passages have each word of the benchmark.
2. Decompose the TF-IDF matrix of the benchmark's passages by a randomised SVD,
   whose products with the matrix are made by Spark tasks.  It has as many
   dimensions as every passage needs to keep most of its norm.
3. Project overlapping windows of every document into that space; those whose
   cosine with a benchmark passage is high enough are candidates.
4. Check candidates by the longest common subsequence of words, weighted by
   their rarity, of the whole passage and of its end, where the answer stands.

Windows are compared with parts of long passages, but a candidate is always
checked against the whole passage, over a stretch as long as that needs.

The benchmark is taken in blocks of `ITEMS` parts, so what tasks hold is
bounded; every block is sought in all documents.

Null and empty texts match nothing, nor do benchmark passages of fewer than
`MIN_WORDS` words, which any text may hold by chance.  A benchmark id that has
several passages is found if one of them is.  Repeated documents each give their
rows, and equal rows are given once.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table
from postgrain.llm.wordscan import WordTable, text_slices

#: Parts of benchmark passages sought at once, and the fewest words of a passage.
ITEMS, MIN_WORDS = 1000, 8
#: Words in half a window; windows overlap by half.
HALF = 24
#: Dimensions first tried for the latent space, the share of its squared norm that every
#: part keeps there, and the cosine from which a window is a candidate.
RANK, KEPT, MIN_COSINE = 64, 0.8, 0.2
#: Numbers held at once while windows are projected.
HELD = 1 << 23
#: Shares of the rarity of a passage, and of its last quarter, that must recur in order.
MIN_COMMON, MIN_ANSWER = 0.6, 0.5
#: Words in more than a tenth of all passages are left out where others tell texts apart.
COMMON = 0.1


def part_count(words: int) -> int:
    """Parts of a passage of so many words, each of a window's length or up to twice that."""
    return max(1, words // (2 * HALF))


@dataclass
class Passages:
    """Benchmark passages by the numbers of their words in `words` (hashes, ascending)."""
    ids: list[int]
    words: np.ndarray
    texts: list[np.ndarray]
    idf: np.ndarray | None = None
    projection: np.ndarray | None = None  # of a word, weighted by its rarity
    latent: np.ndarray | None = None  # of the parts

    def __post_init__(self):
        """The parts: the number of their passage, and their first word in it."""
        counts = [part_count(len(text)) for text in self.texts]
        self.owner = np.repeat(np.arange(len(counts)), counts)
        self.offset = np.concatenate([np.arange(n) * 2 * HALF for n in counts])

    def parts(self) -> Iterator[np.ndarray]:
        """The words of each part; the last of a passage goes to its end."""
        last = np.append(self.owner[1:] != self.owner[:-1], True)
        for owner, offset, to_end in zip(self.owner, self.offset, last, strict=True):
            yield self.texts[owner][offset : None if to_end else offset + 2 * HALF]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or one more than all for words that the benchmark lacks."""
        low = np.uint64((1 << 20) - 1)
        if not hasattr(self, "_maybe"):
            self._maybe = np.zeros(1 << 20, dtype=bool)
            self._maybe[self.words & low] = True
        out = np.full(len(hashes), len(self.words))
        at = np.flatnonzero(self._maybe[hashes & low])
        place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        out[at] = np.where(self.words[place] == hashes[at], place, len(self.words))
        return out


class Halves:
    """The half windows of a slice of texts: `number` of each word, `first` word and `text` of each half."""

    def __init__(self, texts: pa.Array, passages: Passages):
        table = WordTable(texts)
        self.number = passages.numbers(table.hash)
        start = np.searchsorted(table.text, np.arange(len(texts)))
        half = (np.arange(len(table.text)) - start[table.text]) // HALF
        new = np.ones(len(half), dtype=bool)
        new[1:] = (table.text[1:] != table.text[:-1]) | (half[1:] != half[:-1])
        self.first, self.text = np.flatnonzero(new), table.text[new]
        self.of_word = np.cumsum(new) - 1


def passage_counts(docs: DataFrame, passages: Passages) -> tuple[np.ndarray, int]:
    """In how many half windows of all documents each word occurs, and how many there are."""
    size = len(passages.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                halves = Halves(texts, passages)
                known = halves.number < size
                pairs = np.sort(halves.of_word[known] * size + halves.number[known])
                pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
                counts[:size] += np.bincount(pairs % size, minlength=size)
                counts[size] += len(halves.first)
        yield pa.RecordBatch.from_pydict({"word": np.arange(size + 1), "n": counts})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for word, n in rows.collect():  # a row for each word of one block
        counts[word] = n
    return counts[:size], int(counts[size])


def rarity(passages: Passages, counts: np.ndarray, total: int) -> np.ndarray:
    """The weight of each word, by how many of `total` half windows have it.

    Common words weigh little and are left out, with a weight of 0, unless a part would lose more of its
    squared norm than `KEPT` allows: one that is copied so often that its own words are common, say."""
    idf = np.log1p(total / (1 + counts))
    common, needed = counts > COMMON * total, np.zeros(len(counts), dtype=bool)
    for text in passages.parts():
        words, times = np.unique(text, return_counts=True)
        weights = (times * idf[words]) ** 2
        if weights[common[words]].sum() > (1 - KEPT) * weights.sum():
            needed[words] = True
    return np.where(common & ~needed, 0, idf)


def latent_space(spark: SparkSession, passages: Passages) -> None:
    """Fill `projection` and `latent` from a randomised SVD of the parts' TF-IDF rows."""
    rows = []
    for text in passages.parts():
        words, counts = np.unique(text, return_counts=True)
        weights = counts * passages.idf[words]
        rows.append((words[weights > 0], weights[weights > 0] / max(np.linalg.norm(weights), 1e-9)))
    size = len(rows)
    part = np.repeat(np.arange(size), [len(words) for words, _ in rows])
    word, weight = (np.concatenate(c) for c in zip(*rows, strict=True))
    order = np.argsort(word, kind="stable")
    bounds = np.flatnonzero(np.diff(word[order])) + 1
    columns = [(p.tolist(), w.tolist()) for p, w in zip(
        np.split(part[order], bounds), np.split(weight[order], bounds), strict=True)]
    matrix = spark.createDataFrame(columns, "parts array<long>, weights array<double>")

    def product(basis: np.ndarray) -> np.ndarray:
        """AA' times the basis; each task gives the share of its words."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for parts, weights in zip(batch.column("parts").to_pylist(), batch.column("weights").to_pylist(), strict=True):
                    total[parts] += np.outer(weights, weights @ basis[parts]) if parts else 0
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

        parts = matrix.mapInArrow(partial, "part binary").toLocalIterator()
        return sum(np.frombuffer(row.part).reshape(basis.shape) for row in parts)

    width = min(RANK, size)
    while True:
        basis = np.random.default_rng(0).normal(size=(size, width))
        for _ in range(3):
            basis, _ = np.linalg.qr(product(basis))
        values, turn = np.linalg.eigh(basis.T @ product(basis))
        order = np.flatnonzero(values > 1e-9)[::-1]
        basis = basis @ turn[:, order] / np.sqrt(values[order])
        space = np.zeros((len(passages.words) + 1, len(order)))  # the last row is for words that the benchmark lacks
        for (words, weights), row in zip(rows, basis, strict=True):
            space[words] += np.outer(weights, row)
        latent = np.stack([weights @ space[words] for words, weights in rows])
        kept = np.cumsum(latent[[len(words) > 0 for words, _ in rows]] ** 2, axis=1).min(axis=0, initial=1)
        if width == size or kept[-1:] >= KEPT:
            break
        width = min(2 * width, size)
    rank = int(np.searchsorted(kept, KEPT)) + 1
    passages.projection = (space[:, :rank] * np.append(passages.idf, 0)[:, None]).astype(np.float32)
    passages.latent = latent[:, :rank].astype(np.float32)


def common_share(passage: np.ndarray, windows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The weight of the longest common subsequence of a passage with each window, as a share of the passage's."""
    best = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.float32)
    for word in passage:
        longer = best[:, :-1] + (windows == word) * np.float32(idf[word])
        np.maximum(best[:, 1:], longer, out=best[:, 1:])
        np.maximum.accumulate(best, axis=1, out=best)
    return best[:, -1] / max(float(idf[passage].sum()), 1e-9)


def _candidates(halves: Halves, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(window, part) of the windows near a part in the latent space; a window is a half and the next one of its text."""
    number, count = halves.number, len(halves.first)
    idf = np.append(passages.idf, 0)
    telling = np.flatnonzero(idf[number] > 0)
    owner = halves.of_word[telling]
    weight = np.append(np.bincount(owner, weights=idf[number[telling]] ** 2, minlength=count), 0)
    joined = np.append(halves.text[1:] == halves.text[:-1], False)[:count]
    weight = np.sqrt(np.maximum(weight[:-1] + weight[1:] * joined, 1)).astype(np.float32)
    rank = passages.projection.shape[1]
    step = max(1, HELD // (HALF * max(rank, len(passages.latent))))
    windows, parts = [], []
    for first in range(0, count, step):
        last = min(first + step, count)
        mine = slice(*np.searchsorted(owner, [first, last + 1]))  # with the half after the last window's
        of, words = owner[mine], number[telling[mine]]
        latent = np.zeros((last - first + 1, rank), dtype=np.float32)
        if len(of):
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            latent[of[starts] - first] = np.add.reduceat(passages.projection[words], starts, axis=0)
        latent = latent[:-1] + latent[1:] * joined[first:last, None]
        window, part = np.nonzero((latent / weight[first:last, None]) @ passages.latent.T >= MIN_COSINE)
        windows.append(first + window)
        parts.append(part)
    return np.concatenate([np.zeros(0, np.int64), *windows]), np.concatenate([np.zeros(0, np.int64), *parts])


def _matches(halves: Halves, passages: Passages) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(passage, texts, common share) of the windows that hold a passage."""
    size, number = len(passages.words), halves.number
    window, part = _candidates(halves, passages)
    # Where a passage begins if the window is where its part stands; several parts may tell the same.
    owner, text = passages.owner[part], halves.text[window]
    begin = halves.first[window] - passages.offset[part]
    order = np.lexsort((begin, text, owner))
    owner, text, begin = owner[order], text[order], begin[order]
    new = np.append(True, (np.diff(owner) != 0) | (np.diff(text) != 0) | (np.diff(begin) != 0))[: len(owner)]
    owner, text, begin = owner[new], text[new], begin[new]
    text_first = halves.first[np.searchsorted(halves.text, text)]
    text_end = np.append(halves.first, len(number))[np.searchsorted(halves.text, text, side="right")]
    idf, padded = np.append(passages.idf, 0), np.append(number, size)
    for found in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else ():
        passage = passages.texts[owner[found[0]]]
        margin = max(HALF, len(passage) // 4)  # for words that a copy has more
        stretch = np.arange(-margin, len(passage) + HALF + margin)
        for few in np.split(found, np.arange(0, len(found), max(1, HELD // len(stretch)))[1:]):
            places = begin[few][:, None] + stretch
            inside = (places >= text_first[few][:, None]) & (places < text_end[few][:, None])
            words = padded[np.where(inside, places, len(number))]
            share = common_share(passage, words, idf)
            likely = np.flatnonzero(share >= MIN_COMMON)
            if len(likely):
                answer = common_share(passage[-max(1, len(passage) // 4) :], words[likely], idf)
                likely = likely[answer >= MIN_ANSWER]
                yield owner[few[0]], text[few[likely]], share[likely]


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages, as many at a time as have `ITEMS` parts."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")

    def packed(part: list) -> Passages | None:
        table = WordTable(pa.array([r.text for r in part], pa.string()))
        bounds = np.searchsorted(table.text, np.arange(len(part) + 1))
        long = [i for i in range(len(part)) if bounds[i + 1] - bounds[i] >= MIN_WORDS]
        if not long:
            return None
        words, number = np.unique(table.hash, return_inverse=True)
        return Passages([part[i].item_id for i in long], words, [number[bounds[i] : bounds[i + 1]] for i in long])

    held, parts = [], 0
    for row in rows.toLocalIterator():
        more = part_count(len(WordTable(pa.array([row.text])).hash))
        if held and parts + more > ITEMS:
            yield packed(held)
            held, parts = [], 0
        held.append(row)
        parts += more
    if held:
        yield packed(held)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common) for each benchmark passage found in a document of `docs` (doc_id, text)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "doc_id long, item_id long, common double")
    for passages in filter(None, _blocks(benchmark)):
        counts, total = passage_counts(docs, passages)
        passages.idf = rarity(passages, counts, total)
        latent_space(spark, passages)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            item_ids = np.array(passages.ids, dtype=np.int64)
            for batch in batches:
                for first, texts in text_slices(batch.column("text")):
                    halves = Halves(texts, passages)
                    for passage, owner, share in _matches(halves, passages):
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": batch.column("doc_id").take(pa.array(first + owner)),
                            "item_id": np.full(len(owner), item_ids[passage]), "common": share.astype(np.float64)})

        found = found.unionAll(docs.mapInArrow(search, "doc_id long, item_id long, common double"))
    return found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The passages of `benchmark` that `documents` hold."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
