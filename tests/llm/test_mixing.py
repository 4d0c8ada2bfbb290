import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postgrain.llm import mixing


def expected_targets(sizes, weights, most):
    """Share by weight, cap, share again what was cut off, until no source is above its cap."""
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and rest * weights[s] > most * sizes[s] * weight}
        if not above:
            return {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        full |= above


def check(rows, texts):
    want = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, _, text in texts)
    assert Counter((r.doc_id, r.size) for r in rows) == want
    sizes = Counter()
    for _, source, text in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    targets = expected_targets(sizes, weights, 3)
    taken, most = Counter(), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        most[r.source] = max(most[r.source], r.size)
    return {s: (taken[s] - targets[s], targets[s], most[s]) for s in sizes}


def test_stored_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    rows = mixing.document_mix(spark, root).collect()
    for off, target, _ in check(rows, docs.collect()).values():
        assert abs(off) < 0.01 * target
    assert sorted(rows, key=str) == sorted(mixing.document_mix(spark, root).collect(), key=str)


def test_odd_rows(spark):
    # Made up for the test: a source of repeated rows, one of a single text, one without words, and null ids.
    pick = random.Random(1)
    texts = [(i, pick.choice(["b", "b", "b", "é", "Z", ""]), "w\x0b" * pick.randrange(200)) for i in range(4000)]
    texts += [(7, "copies", "one two\tthree")] * 5000 + [(None, None, "a b")] * 9 + [(1, "single", "x " * 70_000)]
    texts += [(2, "silent", None), (3, "silent", " \n")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    rows = mixing.mixed_documents(docs.repartition(5), mixing.repeating_weights).collect()
    for off, _, largest in check(rows, texts).values():
        assert abs(off) <= largest
    many = [r.copies for r in rows if r.source == "copies"]
    assert max(many) - min(many) <= 1


def test_each_document_keeps_its_chance(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source", "repeat('w ', cast(id % 50 as int) + 1) as text")
    rows = mixing.mixed_documents(docs, mixing.repeating_weights).where("source = 'a'").groupBy("size").agg(
        F.avg("copies").alias("copies"), F.first(F.col("target") / F.col("source_size")).alias("average")).collect()
    assert len(rows) == 25
    for r in rows:
        assert r.copies == pytest.approx(r.average, abs=0.06)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixed_documents(empty, mixing.repeating_weights).count() == 0
