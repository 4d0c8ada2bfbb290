"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences.  A sentence has a probability from the words
in it and their beginnings; the document is toxic unless every sentence is
clean, so its score is the noisy-or of its sentences.  Labels mark documents
only, yet the fit learns which sentences carry them, and scoring names those.

The model is fitted on a bounded sample of labelled documents (`train_docs`);
every whole text is scored.  Features are chosen by their counts in toxic and
clean documents of the sample and are at most `max_features`, so the model is
small whatever the corpus.

Null and empty texts have no sentences and score 0.  Without labels of both
kinds, or a word that tells them apart, all scores are 0.  Documents that a label row names twice count as toxic
if either row says so.  Repeated documents are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from postgrain.llm.stage import read_table, staged
from postgrain.llm.wordscan import WordTable, mix, text_slices

#: Labelled documents that the fit uses at most, and features it keeps at most.
TRAIN_DOCS, MAX_FEATURES = 20_000, 4096
#: Bytes of a word's beginnings that are features beside the whole word.
PREFIXES = (4, 5, 6)
#: Documents of the sample that must have a feature.
MIN_DOCS = 4

_SENTENCE_END = re.compile("[.!?\n]")
_SCORED = StructType().add("score", "double").add("offending", ArrayType(
    StructType().add("start", "integer").add("end", "integer").add("score", "double")))
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes, ascending
    weights: np.ndarray
    bias: float


class Sentences:
    """The features of a slice of texts: `feature`, with the number of its `sentence`
    (in the slice), and of each sentence with words its `text`."""

    def __init__(self, texts: pa.Array, known: np.ndarray | None = None):
        table = WordTable(texts)
        # Sentences are numbered over the slice; a text begins a new one.
        number = np.cumsum(np.concatenate([[0], _ENDS[table.data]]))[table.start] + table.text
        new = np.ones(len(number), dtype=bool)
        new[1:] = number[1:] != number[:-1]
        word_sentence = np.cumsum(new) - 1
        self.text = table.text[new]
        self.ordinal = (number - table.text)[new]  # sentence ends before it in the slice
        self.ends_before = np.cumsum(np.concatenate([[0], _ENDS[table.data]]))[table.offsets[:-1]]
        features, sentences = [table.hash], [word_sentence]
        for size in PREFIXES:
            longer = np.flatnonzero(table.end - table.start > size)
            start = table.start[longer]
            features.append(mix(table.span_hash(start, start + size) + np.uint64(size)))
            sentences.append(word_sentence[longer])
        if known is not None:
            for i, found in enumerate(features):
                kept = _contains(known, found)
                features[i], sentences[i] = found[kept], sentences[i][kept]
        self.feature, self.sentence = np.concatenate(features), np.concatenate(sentences)


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values that are among `known` (ascending)."""
    low = np.uint64((1 << 16) - 1)
    table = np.zeros(1 << 16, dtype=bool)
    table[known & low] = True
    maybe = np.flatnonzero(table[values & low])
    if not len(known) or not len(maybe):
        return maybe[:0]
    place = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    return maybe[known[place] == values[maybe]]


def _softplus(x: np.ndarray | float) -> np.ndarray | float:
    return np.logaddexp(0, x)


def fit_noisy_or(toxic: np.ndarray, plain: np.ndarray, doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
                 features: int, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias.  toxic: label of each document; plain: its sentences without features;
    doc: document of each other sentence; (sentence, feature): the features these have."""
    weights = np.concatenate([np.full(features, 2.0), [-5.0]])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    share = 0.5 / np.where(toxic, max(toxic.sum(), 1), max((~toxic).sum(), 1))  # both labels weigh the same
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(sentence, weights=weights[feature], minlength=len(doc))
        q = np.bincount(doc, weights=_softplus(z), minlength=len(toxic)) + plain * _softplus(weights[-1])
        q = np.maximum(q, 1e-9)
        slope = share * np.where(toxic, -1 / np.expm1(np.minimum(q, 500)), 1)
        by_sentence = slope[doc] / (1 + np.exp(-z))
        gradient = np.bincount(feature, weights=by_sentence[sentence], minlength=features + 1)
        gradient[-1] = by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-weights[-1]))
        gradient[:-1] += penalty * weights[:-1] / max(features, 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS,
                 max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on `docs` (doc_id, text) with `labels` (doc_id, toxic), or on `train_docs` of them by a hash of the id."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs)
    rows = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() == 1
            for first, texts in text_slices(batch.column("text")):
                s = Sentences(texts)
                feature, owner = _distinct(s.feature, s.text[s.sentence])
                feature, place = np.unique(feature, return_inverse=True)
                marked = toxic[first + owner]
                yield pa.RecordBatch.from_pydict({
                    "feature": feature.view(np.int64), "toxic": np.bincount(place, weights=marked).astype(np.int64),
                    "clean": np.bincount(place, weights=~marked).astype(np.int64)})

    all_clean = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    totals = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return all_clean
    counts = (rows.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= MIN_DOCS))
    # Kept: those at least three times as frequent in toxic documents, the most telling first.
    rate = ((F.col("toxic") + 0.5) / totals[0]) / ((F.col("clean") + 0.5) / totals[1])
    chosen = (counts.where(rate >= 3).orderBy(F.desc(F.col("toxic") * F.log(rate)), "feature").limit(max_features)
              .select("feature").collect())
    if not chosen:
        return all_clean
    features = np.sort(np.array([r.feature for r in chosen], dtype=np.int64).view(np.uint64))

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, texts in text_slices(batch.column("text")):
                s = Sentences(texts, features)
                sentences = np.bincount(s.text, minlength=len(texts))
                place = np.searchsorted(features, s.feature)
                by_text = np.lexsort((s.sentence, s.text[s.sentence]))
                bounds = np.searchsorted(s.text[s.sentence][by_text], np.arange(len(texts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, x[by_text]) for x in (s.sentence, place)]
                yield pa.RecordBatch.from_pydict({"toxic": toxic[first : first + len(texts)].astype(np.int32),
                                                  "sentences": sentences, "sentence": lists[0], "feature": lists[1]})

    # A few numbers for each of at most `train_docs` documents.
    bags = rows.mapInArrow(instances, "toxic int, sentences long, sentence array<long>, feature array<long>").toPandas()
    sizes = bags["feature"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(bags)), sizes)
    _, first, sentence = np.unique(np.stack([owner, np.concatenate(bags["sentence"].to_list()).astype(np.int64)]),
                                   axis=1, return_index=True, return_inverse=True)
    doc = owner[first]
    plain = bags["sentences"].to_numpy() - np.bincount(doc, minlength=len(bags))
    weights, bias = fit_noisy_or(bags["toxic"].to_numpy() == 1, plain, doc, sentence.ravel(),
                                 np.concatenate(bags["feature"].to_list()).astype(np.int64), len(features))
    return ToxicityModel(features, weights, bias)


def _distinct(feature: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs."""
    order = np.lexsort((text, feature))
    feature, text = feature[order], text[order]
    new = np.ones(len(feature), dtype=bool)
    new[1:] = (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])
    return feature[new], text[new]


def score_toxicity(docs: DataFrame, model: ToxicityModel, names: tuple[str, str] = ("score", "offending")) -> DataFrame:
    """`docs` with score (0 to 1) and `offending`, the (start, end, score) of each
    sentence that is more likely toxic than not, in characters.  The two columns have these
    `names`, and replace others that have them."""
    result = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean = float(_softplus(model.bias))
        for batch in batches:
            column = batch.column("text")
            scores, offending = np.zeros(len(column)), [[] for _ in range(len(column))]
            for first, texts in text_slices(column):
                s = Sentences(texts, model.features)
                q = np.bincount(s.text, minlength=len(texts)) * clean
                if len(s.feature):
                    hit, place = np.unique(s.sentence, return_inverse=True)
                    z = model.bias + np.bincount(place, weights=model.weights[np.searchsorted(model.features, s.feature)])
                    owner = s.text[hit]
                    q += np.bincount(owner, weights=_softplus(z) - clean, minlength=len(texts))
                    for k in np.flatnonzero(z >= 0):
                        ends = s.ordinal[hit[k]] - s.ends_before[owner[k]]
                        offending[first + owner[k]].append((int(ends), float(1 / (1 + np.exp(-z[k])))))
                scores[first : first + len(texts)] = -np.expm1(-np.maximum(q, 0))
            for i, found in enumerate(offending):
                if found:
                    text = column[i].as_py()
                    ends = [0, *(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]
                    offending[i] = [{"start": ends[k], "end": ends[k + 1], "score": p} for k, p in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(offending, pa.list_(result))], [*batch.schema.names, *names])

    docs = docs.drop(*names)
    added = [StructField(name, field.dataType) for name, field in zip(names, _SCORED, strict=True)]
    return docs.mapInArrow(score, StructType([*docs.schema, *added]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no fit may see."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    labels = read_table(spark, root, "labels").where(~held_out())
    return fit_toxicity(read_table(spark, root, "documents"), labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, fitted on labels that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
