import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from postgrain.llm import packing


def test_patterns_fill_a_sequence_exactly():
    patterns = packing.exact_patterns(12)
    assert {tuple(p) for p in patterns} == {
        (a, b, 12 - a - b) for a in range(13) for b in range(a, 13) if 12 - a - b >= b}


@pytest.mark.parametrize("sequences", [50, 30_000])
def test_every_piece_is_packed_once_and_tightly(sequences):
    # Cutting full sequences into one to three pieces gives lengths that are known to fit them.
    cuts = np.sort(np.random.default_rng(0).integers(0, 65, (sequences, 2)), axis=1)
    pieces = np.diff(np.concatenate([np.zeros((sequences, 1), int), cuts, np.full((sequences, 1), 64)], axis=1))
    histogram = np.bincount(pieces[pieces > 0], minlength=65)
    plan = packing.pack_histogram(histogram, 64)
    used = np.zeros(65, dtype=np.int64)
    for pattern, times in plan:
        assert sum(pattern) <= 64 and times > 0
        np.add.at(used, list(pattern), times)
    assert used.tolist() == histogram.tolist()
    assert sum(times for _, times in plan) <= 1.01 * sequences + 2


def test_empty_histogram():
    assert packing.pack_histogram(np.zeros(9), 8) == []


def test_documents_are_packed_without_gaps_or_overlaps(spark):
    # Made up for the test: empty, repeated and long texts.
    texts = [None, "", "word", "word", "long words here " * 1500, "x y " * 511, *[f"some text {i} " * (i % 90) for i in range(80)]]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = packing.packed_documents(docs.repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        start, piece = 0, 0
        while start < len(ids):
            end = start + ((len(ids) - start) % 1024 or 1024)
            want.append((i // 2, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            start, piece = end, piece + 1
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 2


def test_no_documents(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
