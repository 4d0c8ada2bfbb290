"""Phrases of two to four words that occur more often than their parts suggest.

Counting every phrase of a corpus takes far more rows than it has words, though
most phrases occur once.  So words and pairs are counted by hash first, and only
phrases made of frequent pairs are written out and counted as text; hashes that
collide let a phrase through in vain, never keep one out.

The counts are then kept as two streams (`counts_in_order`): in prefix order,
sorted by first word, second word and so on, and in suffix order, sorted by last
word first.  In prefix order a phrase stands next to all that begin with it, so
one pass gives the counts of its first words and of its longest-lasting
extension to the right; in suffix order the same pass gives those of its last
words and of its extension to the left.  Both streams are merged phrase by phrase.

ASCII letters are lower-cased.  `.,;:!?` and line ends divide a text into pieces;
spaces and tabs divide those into words, and no phrase reaches over a piece's end.
Null texts have no words; a null language counts as `und`.  Repeated rows count
each time.  An empty table, or one without frequent phrases, gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table, staged
from postgrain.llm.wordscan import mix, text_slices

MIN_COUNT = 30
#: A phrase gives way to a longer one that has this percentage of its occurrences.
COVERED_PERCENT = 80
LONGEST = 4
#: Phrases listed for each language.
TOP = 2000
#: Bytes of text handled at once, and of counts that a task holds before it passes them on.
SLICE_BYTES, HELD_BYTES = 1 << 18, 6 << 20
#: The filter of frequent pairs has 2 ** 15 to 2 ** 27 bits (16 MB), sixteen for each while they last.
#: With more pairs it lets more phrases through, which costs time but changes no count.
FILTER_BITS = (15, 27)

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_LETTERS = ~_BREAKS
_LETTERS[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)

COMMON_PHRASES_SQL = """
with pieces as (
  select coalesce(lang, 'und') lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\\x0A-\\x0D]')) piece
  from documents),
runs as (select lang, list_filter(regexp_split_to_array(piece, '[ \\t]+'), lambda w: w <> '') ws from pieces),
places as (select lang, ws, unnest(range(1, len(ws) + 1)) i from runs),
grams as (
  select lang, ws[i:i + size - 1] ws, count(*) f from places, range(1, 5) sizes(size)
  where i + size - 1 <= len(ws) group by all),
totals as (select lang, sum(f) n from grams where len(ws) = 1 group by lang),
cuts as (
  select lang, ws, f a, unnest(range(1, len(ws))) k from grams where len(ws) > 1 and f >= 30),
scored as (
  select c.lang, c.ws, a, k, l.f l, r.f r, (2000000::hugeint * a) // (l.f + r.f) score
  from cuts c join grams l on l.lang = c.lang and l.ws = c.ws[1:k]
  join grams r on r.lang = c.lang and r.ws = c.ws[k + 1:]),
lowest as (select * from scored qualify row_number() over (partition by lang, ws order by score, k) = 1),
covered as (
  select distinct s.lang, s.ws from lowest s join lowest b on b.lang = s.lang and len(b.ws) > len(s.ws)
  and contains(' ' || array_to_string(b.ws, ' ') || ' ', ' ' || array_to_string(s.ws, ' ') || ' ')
  and 100 * b.a >= 80 * s.a)
select lang, row_number() over (partition by lang order by score desc, a desc, array_to_string(ws, ' ')) rank,
  array_to_string(ws, ' ') phrase, a, l, r, n::bigint n, score::bigint score
from lowest anti join covered using (lang, ws) join totals using (lang)
qualify rank <= 2000
"""


class Words:
    """The words of some texts: the `text` each stands in, its `piece`, its `spelling`
    and a `hash` of language and spelling."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        # A line end after each text keeps its words and pieces apart from the next one's.
        none, line_end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), none, line_end)
        _, offsets, whole = lines.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[1 : len(lines) + 1]
        data = _LOWER[np.frombuffer(whole, dtype=np.uint8, count=ends[-1])]
        inside = _LETTERS[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begins, sizes = edges[::2], edges[1::2] - edges[::2]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = data[inside]
        powers = np.multiply.accumulate(np.full(sizes.max(initial=0) + 1, _BASE))
        terms = (letters + np.uint64(1)) * powers[np.arange(len(letters)) - np.repeat(offsets[:-1], sizes)]
        self.text = np.searchsorted(ends, begins, side="right")
        self.piece = np.cumsum(_BREAKS[data])[begins]
        self.spelling = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        self.langs = langs
        kinds = langs.dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
                          for lang in kinds.dictionary.to_pylist()], dtype=np.uint64)
        self.lang_hash = salts[kinds.indices.to_numpy()]
        salt = self.lang_hash[self.text]
        self.hash = mix((np.add.reduceat(terms, offsets[:-1]) if len(sizes) else salt) ^ salt)

    def runs(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one to `longest` words: which words begin a run of so many, and the runs' hashes at all words."""
        run = self.hash
        for more in range(longest):
            if more:
                run = mix(run[: max(len(self.hash) - more, 0)] * _BASE + self.hash[more:])
            yield self.piece[: len(run)] == self.piece[more:], run

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The runs of `size` words from the given ones on, joined by single spaces."""
        words = [self.spelling.take(pa.array(first + k)) for k in range(size)]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text"), SLICE_BYTES):
            yield Words(texts, batch.column("lang").slice(first, len(texts)))


def combined(rows: pa.Table) -> pa.Table:
    """One row for each hash, with the sum of its counts."""
    _, first, group = np.unique(rows.column("hash").to_numpy(), return_index=True, return_inverse=True)
    counts = np.bincount(group, weights=rows.column("count").to_numpy()).astype(np.int64)
    return rows.take(first).set_column(1, "count", pa.array(counts))


def pooled(tables: Iterator[pa.Table], limit: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all tables, those of equal hash combined as far as `limit` bytes allow."""
    held: list[pa.Table] = []
    size = 0
    for table in tables:
        held.append(table)
        size += table.nbytes
        if size > 2 * limit:
            held = [combined(pa.concat_tables(held))]
            size = held[0].nbytes
            if size > limit:
                yield from held.pop().to_batches(max_chunksize=1 << 14)
                size = 0
    if held:
        yield from combined(pa.concat_tables(held)).to_batches(max_chunksize=1 << 14)


def frequent_hashes(docs: DataFrame, min_count: int) -> DataFrame:
    """Hashes of the words and pairs that occur `min_count` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[pa.Table]:
            for words in _slices(batches):
                found = np.concatenate([run[whole] for whole, run in words.runs(2)])
                keys, counts = np.unique(found.view(np.int64), return_counts=True)
                yield pa.table({"hash": keys, "count": counts})
        return pooled(tables())

    return docs.mapInArrow(count, "hash long, count long").groupBy("hash").agg(
        F.sum("count").alias("count")).where(F.col("count") >= min_count).select("hash")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap in which each hash sets the bit that its leading digits number."""
    least, most = FILTER_BITS
    bits = min(max((16 * hashes.count()).bit_length(), least), most)
    place = F.shiftrightunsigned("hash", 64 - bits) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # 4 kB each
    bitmap = np.zeros((1 << bits - 15, 1 << 12), dtype=np.uint8)
    for part, found in parts:
        bitmap[part - 1] = np.frombuffer(found, dtype=np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, count) of every phrase of one to four words that occurs `min_count`
    times or more, and for each language the number of its words, with an empty phrase.
    `docs` has text and lang."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmap = hash_filter(staged(frequent_hashes(docs, min_count), "frequent-words"))
    shift = np.uint64(64 - (len(bitmap).bit_length() + 2))

    def frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> shift
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[pa.Table]:
            for words in _slices(batches):
                of_text = np.bincount(words.text, minlength=len(words.langs))
                yield _table(words.lang_hash.view(np.int64), of_text, words.langs, pa.array([""] * len(of_text)))
                paired = np.zeros(0, dtype=bool)
                for size, (whole, run) in enumerate(words.runs(LONGEST), 1):
                    if size <= 2:
                        kept = paired = whole & frequent(run)
                    else:  # all pairs of a frequent phrase are frequent
                        kept = kept[: len(run)] & paired[size - 2 :]
                    at = np.flatnonzero(kept)
                    keys, first, counts = np.unique(run[at], return_index=True, return_counts=True)
                    first = at[first]
                    yield _table(keys.view(np.int64), counts, words.langs.take(pa.array(words.text[first])),
                                 words.phrases(first, size))
        return (pa.RecordBatch.from_arrays(rows.columns[1:], rows.schema.names[1:]) for rows in pooled(tables()))

    counted = docs.mapInArrow(count, "count long, lang string, phrase string")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(
        (F.col("count") >= min_count) | (F.col("phrase") == ""))


def _table(hashes: np.ndarray, counts: np.ndarray, langs: pa.Array, phrases: pa.Array) -> pa.Table:
    return pa.table([pa.array(hashes), pa.array(counts), langs.cast(pa.string()), phrases.cast(pa.string())],
                    names=["hash", "count", "lang", "phrase"])


def counts_in_order(phrases: DataFrame, words: Column) -> DataFrame:
    """(lang, phrase, parts, extended): the counts of the first one, two and three of `words`, and
    the largest count of a phrase that has one word more at the end.

    All windows are read from one sorting by language, first word, second word and so on."""
    stream = phrases.select("lang", "phrase", "count", F.size(words).alias("size"),
                            *[F.get(words, F.lit(k)).alias(f"word{k}") for k in range(LONGEST - 1)])
    begins = {k: Window.partitionBy("lang", *[f"word{i}" for i in range(k)]) for k in range(LONGEST - 1, 0, -1)}
    of_size = {k: F.when(F.col("size") == k, F.col("count")) for k in range(1, LONGEST + 1)}
    for k, begin in begins.items():
        stream = stream.select("*", F.max(of_size[k]).over(begin).alias(f"part{k}"),
                               F.max(of_size[k + 1]).over(begin).alias(f"longer{k}"))
    extended = F.coalesce(*[F.when(F.col("size") == k, F.col(f"longer{k}")) for k in begins], F.lit(0))
    return stream.select("lang", "phrase", F.array(*[f"part{k}" for k in sorted(begins)]).alias("parts"),
                         extended.alias("extended"))


def common_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a (its count), l and r (the counts
    of its parts where cutting it scores lowest), n (words of the language) and score."""
    counts = staged(phrase_counts(docs, min_count), "phrase-counts")
    phrases = counts.where("phrase != ''")
    words = F.split("phrase", " ")
    left = counts_in_order(phrases, words).withColumnsRenamed({"parts": "left", "extended": "more_right"})
    right = counts_in_order(phrases, F.reverse(words)).withColumnsRenamed({"parts": "right", "extended": "more_left"})
    merged = phrases.hint("merge").join(left.hint("merge"), ["lang", "phrase"]).join(
        right.hint("merge"), ["lang", "phrase"]).withColumn("size", F.size(words)).where("size > 1")
    # Decimals hold products beyond 64 bits.
    cuts = F.expr("""array_min(transform(sequence(1, size - 1), k -> struct(
        cast(2000000 * cast(count as decimal(20, 0)) div (left[k - 1] + right[size - k - 1]) as long) as score,
        k, left[k - 1] as l, right[size - k - 1] as r)))""")
    longer = F.greatest("more_left", "more_right").cast("decimal(20,0)")
    own = merged.where(longer * 100 < F.col("count").cast("decimal(20,0)") * COVERED_PERCENT).select(
        "lang", "phrase", F.col("count").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of each language of `documents`."""
    return common_phrases(read_table(spark, root, "documents"))
