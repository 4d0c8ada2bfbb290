"""Token ids of a corpus in wavelet-matrix files.

Documents are tokenized whole, in ascending id order, and each run of them is
stored as a wavelet matrix: one bit plane per bit of the ids, each with a
directory of set-bit counts.  A token, the count of a token up to a place and
the k-th place of a token are answered from the compressed planes, without
restoring the ids.

Null texts count as empty: they hold only the end id.  An empty table gives no
files and an empty result.  Documents with equal ids stay next to each other
and each has its own row.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.stage import read_blobs, read_table, staged, write_blobs
from postgrain.llm.tokens import BATCH_BYTES, text_encoder
from postgrain.llm.wordscan import text_slices
from postgrain.session import run_folder

MAGIC = b"WMX1"
#: Tokens after which a task begins another matrix.
SHARD_TOKENS = 1 << 21
#: Matrices in a file.
FILE_SHARDS = 32
#: Bits of a plane between two entries of its directory.
BLOCK = 512
_HEAD = struct.Struct("<4sqqqi")  # magic, shard number, documents, tokens, bit planes


class WaveletMatrix:
    """A sequence of ids below 2 ** len(planes); `planes` holds packed bits from the highest bit down."""

    def __init__(self, length: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.length, self._planes, self._ranks = length, planes, ranks
        self._zeros = [length - int(rank[-1]) for rank in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks = [], []
        for shift in range(bits - 1, -1, -1):
            bit = (ids >> ids.dtype.type(shift)) & ids.dtype.type(1) == 1
            planes.append(np.packbits(bit, bitorder="little"))
            ranks.append(np.concatenate([[0], np.cumsum(_block_counts(planes[-1]))]).astype(np.uint32))
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return cls(len(ids), planes, ranks)

    def _rank1(self, level: int, place: int) -> int:
        """Set bits of a plane before `place`."""
        block = place // BLOCK
        first = block * BLOCK // 8
        bits = np.unpackbits(self._planes[level][first : (place + 7) // 8], bitorder="little")
        return int(self._ranks[level][block]) + int(bits[: place - block * BLOCK].sum())

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self._planes):
            bit = int(plane[place // 8]) >> (place % 8) & 1
            ones = self._rank1(level, place)
            place = self._zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before `end` lie below the last plane."""
        begin = 0
        for level in range(len(self._planes)):
            ones = self._rank1(level, begin), self._rank1(level, end)
            if value >> (len(self._planes) - 1 - level) & 1:
                begin, end = (self._zeros[level] + n for n in ones)
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before a place (anywhere by default)."""
        begin, end = self._range(value, self.length if end is None else end)
        return end - begin

    def find(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of an id, from 0."""
        begin, end = self._range(value, self.length)
        if not 0 <= k < end - begin:
            raise IndexError(f"id {value} has {end - begin} occurrences")
        place = begin + k
        for level in range(len(self._planes) - 1, -1, -1):
            bit = value >> (len(self._planes) - 1 - level) & 1
            place = self._select(level, place - bit * self._zeros[level], bit)
        return place

    def _select(self, level: int, k: int, bit: int) -> int:
        """The place of the k-th bit of this kind in a plane."""
        before = self._ranks[level].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.length) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * BLOCK
        bits = np.unpackbits(self._planes[level][first // 8 : (first + BLOCK) // 8], bitorder="little")
        return first + int(np.flatnonzero(bits[: self.length - first] == bit)[k - before[block]])

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.length, dtype=np.uint16 if len(self._planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(self._planes[::-1], self._zeros[::-1], strict=True)):
            bit = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:zeros]
            above[bit] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids

    def to_bytes(self) -> bytes:
        return b"".join(array.tobytes() for pair in zip(self._ranks, self._planes, strict=True) for array in pair)

    @classmethod
    def size(cls, length: int, bits: int) -> int:
        """Bytes that `to_bytes` gives."""
        return bits * (4 * (-(-length // BLOCK) + 1) + -(-length // 8))

    @classmethod
    def from_bytes(cls, data: memoryview, length: int, bits: int) -> WaveletMatrix:
        planes, ranks, at = [], [], 0
        for _ in range(bits):
            ranks.append(np.frombuffer(data, dtype="<u4", count=-(-length // BLOCK) + 1, offset=at))
            at += ranks[-1].nbytes
            planes.append(np.frombuffer(data, dtype=np.uint8, count=-(-length // 8), offset=at))
            at += planes[-1].nbytes
        return cls(length, planes, ranks)


def _block_counts(plane: np.ndarray) -> np.ndarray:
    """Set bits of each block of a plane."""
    counts = np.bitwise_count(plane).astype(np.uint32)
    return np.add.reduceat(counts, np.arange(0, len(counts), BLOCK // 8)) if len(counts) else counts


def pack_shard(number: int, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One shard: its head, the documents' ids and token counts, then the matrix."""
    narrow = ids.astype(np.uint16 if bits <= 16 else np.uint32)
    return b"".join([_HEAD.pack(MAGIC, number, len(doc_ids), len(ids), bits), doc_ids.astype("<i8").tobytes(),
                     sizes.astype("<i8").tobytes(), WaveletMatrix.build(narrow, bits).to_bytes()])


def read_shards(content: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, WaveletMatrix]]:
    """(shard number, document ids, token counts, matrix) of every shard in a file."""
    data, at = memoryview(content), 0
    while at < len(data):
        magic, number, docs, tokens, bits = _HEAD.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a wavelet-matrix file")
        at += _HEAD.size
        doc_ids, sizes = np.frombuffer(data, dtype="<i8", count=2 * docs, offset=at).reshape(2, docs)
        at += 16 * docs
        end = at + WaveletMatrix.size(tokens, bits)
        yield number, doc_ids, sizes, WaveletMatrix.from_bytes(data[at:end], tokens, bits)
        at = end + 1  # the line end that closes a row


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: int = 16) -> None:
    """Tokenize `docs` (doc_id, text) and write the ids in ascending doc_id order."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer, end_id), TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            blob = pack_shard(number, *(np.concatenate(part) for part in zip(*held, strict=True)), bits)
            return pa.RecordBatch.from_arrays([pa.array([blob], pa.binary())], ["shard"])

        for batch in batches:
            for first, texts in text_slices(batch.column("text"), BATCH_BYTES):
                offsets, ids = encoder.encode(texts)
                held.append((batch.column("doc_id")[first : first + len(texts)].to_numpy(), np.diff(offsets), ids))
                if sum(len(ids) for _, _, ids in held) >= SHARD_TOKENS:
                    yield packed()
                    number, held = number + 1, []
        if held:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    write_blobs(ordered.mapInArrow(shards, "shard binary"), path, "\n", FILE_SHARDS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of its ids as little-endian 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for number, doc_ids, sizes, matrix in read_shards(content.as_buffer()):
                    ids, ends = matrix.decode().astype("<u4"), np.cumsum(sizes)
                    sums = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "shard": np.full(len(sizes), number), "doc_id": doc_ids, "place": ends - sizes,
                        "n_tokens": sizes, "ids_crc32": np.array(sums, dtype=np.int64)})

    rows = staged(read_blobs(spark, path).mapInArrow(
        documents, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long"), "token-counts")
    # One row for each shard of some two million tokens.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return rows.join(starts, "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"),
                                             "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of `documents` as wavelet matrices and list the documents from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path)
