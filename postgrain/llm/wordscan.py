"""Words, shingles and lines of whole texts as numpy arrays.

Tasks that compare texts need one number per word or per run of words, not
the words themselves.  `WordTable` reads the UTF-8 buffer of an Arrow string
column once and gives, for every word, its text, its byte span and a 64-bit
hash.  The hash of any byte span comes from one running sum over the buffer,
so word prefixes and whole lines cost no further pass.

A word is a run of ASCII letters, digits and non-ASCII characters; texts are
lower-cased first.  Null texts hold no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays of a slice take some fifty times that.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(65, 91), *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of at most `limit` bytes, or of one longer text, with the first row's number."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > limit:
            yield first, texts.slice(first, i - first)
            first, held = i, 0
        held += int(size)
    if first < len(texts):
        yield first, texts.slice(first)


class WordTable:
    """The words of one slice of texts; see the module's description.

    text    number of the text, ascending
    start   first byte of the word in the slice's buffer
    end     byte after its last
    hash    64-bit hash of the lower-cased word
    """

    def __init__(self, texts: pa.Array):
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        base = int(offsets[0]) if len(offsets) else 0
        self.offsets = offsets - base
        size = int(self.offsets[-1]) if len(offsets) else 0
        self.data = np.frombuffer(data, dtype=np.uint8, count=size, offset=base) if size else np.zeros(0, np.uint8)
        self._sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, size)[:size], out=self._sums[1:])
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = _WORD_BYTE[self.data]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        edge = edge[inside[edge] & inside[edge + 1]]  # a word ends and another begins where two texts meet
        begins[edge] = ends[edge] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.hash = mix(self.span_hash(self.start, self.end))

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        return (self._sums[end] - self._sums[start]) * _power_table(_INVERSE, len(self.data))[start]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of `size` words; a shorter text with words is one shingle."""
        n = len(self.hash) - size + 1
        counts = np.bincount(self.text, minlength=len(self.offsets) - 1)
        short = np.flatnonzero((counts > 0) & (counts < size))
        first = np.searchsorted(self.text, short)
        powers = _power_table(_BASE, size)
        texts, hashes = [], []
        if n > 0:
            whole = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
            run = np.zeros(len(whole), dtype=np.uint64)
            for k in range(size):
                run += self.hash[whole + k] * powers[k + 1]
            texts.append(self.text[whole])
            hashes.append(run)
        if len(short):
            run = np.zeros(len(short), dtype=np.uint64)
            for k in range(size - 1):
                has = counts[short] > k
                run[has] += self.hash[first[has] + k] * powers[k + 1]
            texts.append(short)
            hashes.append(run)
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        texts, hashes = np.concatenate(texts), mix(np.concatenate(hashes))
        if len(short) and n > 0:
            order = np.argsort(texts, kind="stable")
            texts, hashes = texts[order], hashes[order]
        return texts, hashes


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending: (offsets, hashes)."""
    table = WordTable(texts)
    owner, hashes = table.shingles(size)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    if len(owner):
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        owner, hashes = owner[new], hashes[new]
    return np.searchsorted(owner, np.arange(len(texts) + 1)), hashes
