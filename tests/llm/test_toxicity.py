import numpy as np
import pytest
from pyspark.sql import functions as F

from postgrain.llm import toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents; those with a word that begins with "grobb" or the word "nix" are toxic."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(300)]
    rows = []
    for i in range(1500):
        text = ["".join(w + rng.choice([" "] * 9 + [". ", "\n"]) for w in rng.choice(words, rng.integers(1, 200)))]
        toxic = i % 5 == 2
        if toxic:
            text.insert(int(rng.integers(0, 2)), f"é {rng.choice(['nix', 'Grobbab', 'grobbec', 'GROBBfig'])} so. ")
        rows.append((i, "".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_and_their_sentences_are_found(spark, corpus):
    labels = corpus.select("doc_id", "toxic").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(corpus.drop("toxic"), labels, train_docs=1000)
    rows = toxicity.score_toxicity(corpus, model).where(toxicity.held_out()).collect()
    assert len(rows) > 200
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in rows)
    assert right >= 0.97 * len(rows)
    for r in rows:
        for found in r.offending:
            sentence = r.text[found.start : found.end].lower()
            assert "nix" in sentence or "grobb" in sentence


def test_odd_rows(spark, corpus):
    model = toxicity.fit_toxicity(corpus.drop("toxic"), corpus.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0), (1, "...", 3.0), (2, "é nix so", 4.0), (2, "é nix so", 4.0)],
                                "doc_id long, text string, score double")
    rows = toxicity.score_toxicity(odd, model).orderBy(F.length("text")).collect()
    assert [round(r.score) for r in rows] == [0, 0, 0, 1, 1]
    assert rows[3].offending == rows[4].offending and rows[3].offending[0].end == 8
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark, corpus):
    none = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(corpus.drop("toxic"), none)
    assert toxicity.score_toxicity(corpus.limit(20), model).agg(F.max("score")).first()[0] == 0


def test_without_a_telling_word_nothing_is_toxic(spark):
    same = spark.createDataFrame([(i, "The same words.", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(same.drop("toxic"), same.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(same, model).agg(F.max("score")).first()[0] == 0


def test_the_fit_finds_the_least_loss():
    """On bags small enough to try every pair of weight and bias on a grid."""
    toxic = np.array([True, True, False, False, False])
    plain, doc = np.array([1, 0, 3, 1, 0]), np.array([0, 1, 1, 4])  # the last document is clean but has the word
    sentence, feature = np.arange(4), np.zeros(4, dtype=np.int64)

    def loss(weight, bias):
        q = plain * np.logaddexp(0, bias) + np.bincount(doc, minlength=5) * np.logaddexp(0, weight + bias)
        return (np.where(toxic, -np.log(-np.expm1(-q)), q) * 0.5 / np.where(toxic, 2, 3)).sum()

    weights, bias = toxicity.fit_noisy_or(toxic, plain, doc, sentence, feature, 1, penalty=0)
    best = min(loss(w, b) for w in np.linspace(-10, 10, 201) for b in np.linspace(-10, 5, 151))
    assert loss(weights[0], bias) <= best + 0.005
