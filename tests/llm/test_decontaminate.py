import numpy as np
import pytest

from postgrain.llm import decontaminate


def test_common_share_equals_plain_subsequence():
    rng = np.random.default_rng(1)
    idf = np.append(rng.random(6) + 0.5, 0)
    for _ in range(30):
        passage, window = rng.integers(0, 6, 9), rng.integers(0, 7, 14)
        best = np.zeros((10, 15))
        for i, a in enumerate(passage, 1):
            for j, b in enumerate(window, 1):
                best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + idf[a] * (a == b))
        got = decontaminate.common_share(passage, window[None], idf)
        assert got[0] == pytest.approx(best[-1, -1] / idf[passage].sum(), abs=1e-5)


def test_passages_and_paraphrases_are_found_and_others_left(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = np.array(["".join(rng.choice(list("abcdefgh"), rng.integers(3, 8))) for _ in range(3000)])
    chance = 1 / np.arange(1, 3001)
    chance /= chance.sum()

    def text(n):
        return list(rng.choice(words, n, p=chance))

    items = [text(rng.integers(15, 60)) for _ in range(40)]
    docs, want = [], set()
    for i in range(400):
        body = text(rng.integers(1, 400))
        if i % 8 == 0:
            k = i // 8 % 40
            copy = [w for w in items[k] if i % 16 or rng.random() > 0.1]  # half of them lose some words
            at = rng.integers(0, len(body) + 1)
            body[at:at] = copy
            want.add((i, k))
        docs.append((i, " ".join(body)))
    odd = [(1000, None), (1001, ""), (None, "x")]  # made up for the test
    docs_df = spark.createDataFrame(docs + odd, "doc_id int, text string").selectExpr("*", "1 as common")
    items_df = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(77, None), (78, "short one")],
                                     "item_id int, text string")
    for size in (decontaminate.ITEMS, 15):
        monkeypatch.setattr(decontaminate, "ITEMS", size)
        got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs_df, items_df).collect()}
        assert len(got & want) >= 0.95 * len(want)
        assert len(got - want) <= 1
    assert decontaminate.benchmark_matches(docs_df.limit(0), items_df).count() == 0
    assert decontaminate.benchmark_matches(docs_df, items_df.limit(0)).count() == 0


def _unrelated(rng, words, lengths):
    return [list(rng.choice(words, n)) for n in lengths]


def test_recall_does_not_depend_on_the_number_of_passages(spark):
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(20000)])
    items = _unrelated(rng, words, rng.integers(8, 60, 1000))
    docs = []
    for k, item in enumerate(items):
        body = list(rng.choice(words, 150))
        body[k % 150 : k % 150] = item
        docs.append((k, " ".join(body)))
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id int, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got == {(k, k) for k in range(1000)}


def test_long_passages_are_found_whole(spark):
    rng = np.random.default_rng(9)
    words = np.array([f"w{i}" for i in range(5000)])
    items = _unrelated(rng, words, (95, 96, 161, 400, 3000))
    docs = []
    for k, item in enumerate(items):
        before, after = _unrelated(rng, words, (k * 17, 70))
        docs.append((k, " ".join(before + item + after)))
        docs.append((100 + k, " ".join(before + [w for w in item if rng.random() > 0.15] + after)))  # loses some words
        docs.append((200 + k, " ".join(before + item[: len(item) // 2] + after)))  # half a passage isn't the passage
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id int, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got == {(k + more, k) for k in range(5) for more in (0, 100)}


@pytest.mark.parametrize("documents, holding", [(1, 1), (3, 1), (40, 1), (100, 15), (100, 60), (100, 100)])
def test_passages_are_found_however_often_they_are_copied(spark, documents, holding):
    rng = np.random.default_rng(documents + holding)
    words = np.array([f"w{i}" for i in range(4000)] + ["the", "of"] * 800)
    passage, other = _unrelated(rng, words, (30, 30))
    rows = []
    for k in range(documents):
        before, after = _unrelated(rng, words, (k % 90, 60))
        rows.append((k, " ".join(before + (passage if k < holding else []) + after)))
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(rows, "doc_id int, text string"),
        spark.createDataFrame([(7, " ".join(passage)), (8, " ".join(other))], "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, 7) for k in range(holding)}
