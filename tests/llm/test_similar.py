import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgrain.llm import similar
from postgrain.llm.components import connected_components


def _shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(docs):
    """Links and groups by comparing all pairs."""
    sets = [_shingles(t) for _, t in docs]
    near = defaultdict(set)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                near[i].add(j)
                near[j].add(i)
    groups, seen = {}, set()
    for i in range(len(docs)):
        if i not in seen:
            part, todo = set(), [i]
            while todo:
                x = todo.pop()
                if x not in part:
                    part.add(x)
                    todo += near[x]
            seen |= part
            first = min(docs[x][0] for x in part)
            groups |= {x: first for x in part}
    return sorted((docs[i][0], groups[i], len(near[i])) for i in range(len(docs)))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: groups of near copies, copies, texts that share a passage, and odd ones."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(900)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    out = [None, "", "... !", "one two", "One, two", "one two three", "ß é"]
    for k in range(90):
        base = [rng.choice(words) for _ in range(rng.randint(8, 150))]
        out.append(" ".join(base) + (" " + passage if k % 3 == 0 else ""))
        for _ in range(rng.choice([0, 0, 1, 3]) if k else 60):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + (" " + passage if k % 3 == 0 else ""))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block, shingles", [(similar.BLOCK, similar.BLOCK_SHINGLES), (16, similar.BLOCK_SHINGLES), (2048, 2000)])
def test_links_and_groups_equal_brute_force(spark, texts, block, shingles, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", shingles)
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id int, text string").withColumn("class", F.lit("x"))
    got = sorted(tuple(r) for r in similar.similar_documents(df).collect())
    want = _brute_force(docs)
    links = sum(n for _, _, n in want)
    assert len(got) == len(want) and links > 3000
    # Candidates are sought with a probability; exact counts follow for those found.
    assert sum(g != w for g, w in zip(got, want, strict=True)) <= 0.01 * len(want)


def test_near_copies_among_pages_of_one_template(spark):
    """Pages that have two thirds of their shingles in common share many buckets; their near copies are linked all the same."""
    rng = random.Random(5)
    template, docs, links = [f"t{i}" for i in range(200)], [], []
    for k in range(700):
        page = template + [f"w{rng.randrange(10**6)}" for _ in range(40)]
        copy = list(page)
        for _ in range(k % 6):
            copy[rng.randrange(len(copy))] = "changed"
        pair = [" ".join(page), " ".join(copy)]
        a, b = map(_shingles, pair)
        docs += [(2 * k + i, text) for i, text in enumerate(pair)]
        links += [int(len(a & b) >= 0.8 * len(a | b))] * 2
    got = similar.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert sum(links) > 1200
    assert sum(r.n_links == n for r, n in zip(got, links, strict=True)) >= 0.99 * len(links)


@pytest.mark.parametrize("block", [similar.BLOCK, 2])
def test_similar_classes_that_are_unlike_the_chosen_member_of_their_buckets(spark, block, monkeypatch):
    """Two pairs of similar classes meet in one bucket only, with a class unlike them all."""
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = np.random.default_rng(2)
    first, second, alone = rng.integers(0, 2**32, (3, similar.SKETCH), dtype=np.uint32)
    rows = [(k, sketch.tobytes(), [7]) for k, sketch in enumerate([first, first, second, second, alone])]
    groups = similar.candidate_groups(spark.createDataFrame(rows, "class long, sketch binary, paths array<long>"))
    assert sorted(map(tuple, groups.collect())) == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_rows_that_repeat_an_id_with_another_text(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = [(1, one), (1, other), (2, one + " more"), (3, other + " more"), (None, one), (4, "alone")]
    got = similar.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [
        (0, 1, 2), (1, 1, 1), (1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 4, 0)]


def test_no_documents(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    rng = np.random.default_rng(0)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (250, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    parent = {}
    for _ in range(100):
        for a, b in edges:
            if a != b:
                parent[a] = parent[b] = min(parent.get(a, a), parent.get(b, b), parent.get(parent.get(a, a), a))
    assert got == parent
