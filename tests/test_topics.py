"""TF-IDF topics against the worked example and a brute-force computation."""

import math
import re
from collections import Counter

import pytest

from postgrain.functions.stopwords import default_stop_words


def _brute_force(texts, stop):
    word = re.compile(r"[^\W]{2,}", re.UNICODE)
    docs = []
    for t in texts:
        toks = [w for w in word.findall((t or "").lower()) if w not in stop]
        docs.append(Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])]))
    n = len(docs)
    df = Counter(t for d in docs for t in d)
    total = Counter()
    for d in docs:
        x = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in d.items()}
        norm = math.sqrt(sum(v * v for v in x.values()))
        for t, v in x.items():
            total[t] += v / norm
    return {t: v / n for t, v in total.items()}


def test_terms_stay_with_their_document(spark, scratch):
    """Only counts of terms are shuffled, not the terms of every document."""
    spark.createDataFrame([(1, "red fox"), (2, "red hen")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    from postgrain import jobs
    plan = jobs.tfidf_weights(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" not in plan


def test_a_part_sends_its_terms_joined(spark, scratch):
    """No row for each term is shuffled, neither for counts nor for sums of weights."""
    spark.createDataFrame([(1, "red fox"), (2, "red hen")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    from postgrain import jobs
    plan = jobs.normalize_weights(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "_terms#" in plan and not re.search(r"partitioning\([^)]*\bterm#", plan)


def test_document_frequencies_come_back_without_their_terms(spark, scratch):
    """Terms are joined and sent once, to be counted."""
    spark.createDataFrame([(1, "red fox"), (2, "red hen")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    from postgrain import jobs
    plan = jobs.tfidf_weights(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_join(") == 1


def test_key_topics_matches_brute_force(spark, data_dir):
    from postgrain import jobs
    from postgrain.operators import clean as C
    root = f"{data_dir}/sf0.001"
    texts = [r["text_clean"] for r in C.clean_posts(spark.read.parquet(f"{root}/posts_raw.parquet")).collect()]
    want = _brute_force(texts, set(default_stop_words()))
    lo, hi = min(want.values()), max(want.values())
    ranked = sorted(want.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:40]
    got = [(r["topic"], r["weight"], r["weight_normalized"]) for r in jobs.key_topics(spark, root).collect()]
    assert [t for t, _, _ in got] == [t for t, _ in ranked]
    for (t, w, wn), (_, v) in zip(got, ranked):
        assert w == pytest.approx(v, abs=1e-9)
        assert wn == pytest.approx(100 * (v - lo) / (hi - lo), abs=1e-5)
