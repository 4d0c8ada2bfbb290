import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postgrain.llm import wavelet
from postgrain.llm.tokens import TextEncoder, byte_level_encoder

#: Made up for the test: white space, marks and letters that tokenizers treat apart.
ODD_TEXTS = ["a  b  c", "  lead  two \n\n x", " ", "", None, "　 x 　y", "é ́x", "it's 'll we'll. Ends, so.",
             "<|endoftext|> a", "One<|startoftext|> two <|endoftext|><|endoftext|>", "<|EndOfText|> <|endoftext", "\x85 a \x85b", "x   y ×. ÷, é. É,", "İSTANBUL ΟΔΟΣ ς", "Äb ÿ\nß word word. word"]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_piecewise_ids_equal_whole_text_ids(word_file):
    rng = np.random.default_rng(3)
    texts = ODD_TEXTS + ["".join(rng.choice(list(" \n\taéB'ñ9.,! à"), 40)) for _ in range(500)]
    offsets, ids = TextEncoder(word_file, end_id=1).encode(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    want = [x + [1] for x in _library_ids(word_file, texts)]
    assert got == want
    offsets, ids = TextEncoder(word_file, end_id=1).encode(pa.array(texts).slice(200, 50))  # part of a larger buffer
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want[200:250]


def test_byte_level_ids_equal_the_library():
    folder = os.environ["TOKENIZER_DIR"]
    encode = byte_level_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    want = _library_ids(os.path.join(folder, "byte_bpe_50k.json"), ODD_TEXTS)
    assert [encode(t or "").tolist() for t in ODD_TEXTS] == want


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
def test_matrix_answers_as_the_plain_list(length):
    ids = np.random.default_rng(length).integers(0, 40, length).astype(np.uint16)
    built = wavelet.WaveletMatrix.build(ids, 6)
    data = built.to_bytes()
    assert len(data) == wavelet.WaveletMatrix.size(length, 6)
    matrix = wavelet.WaveletMatrix.from_bytes(memoryview(data), length, 6)
    assert matrix.decode().tolist() == ids.tolist()
    for place in range(0, length, 97):
        assert matrix.access(place) == ids[place]
        assert matrix.count(7, place) == (ids[:place] == 7).sum()
    places = np.flatnonzero(ids == 7)
    assert [matrix.find(7, k) for k in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.find(7, len(places))


def test_files_give_back_every_document(spark, scratch, word_file):
    rows = [(i * 7 % 101, ODD_TEXTS[i % len(ODD_TEXTS)], "x") for i in range(60)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string")
    wavelet.write_token_files(docs, f"{scratch}/files", word_file, end_id=1)
    got = [tuple(r) for r in wavelet.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()]
    want, start = [], 0
    ordered = sorted(r[:2] for r in rows if r[0] is not None)
    for (doc_id, _), ids in zip(ordered, _library_ids(word_file, [t for _, t in ordered]), strict=True):
        ids = np.array(ids + [1], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_no_documents(spark, scratch, word_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    wavelet.write_token_files(docs, f"{scratch}/none", word_file, end_id=1)
    assert wavelet.read_token_files(spark, f"{scratch}/none").count() == 0
