import numpy as np
import pyarrow as pa

from postgrain.llm import passages
from postgrain.llm.stage import staged
from postgrain.llm.wordscan import WordTable


def _words(rng, n):
    return ["".join(rng.choice(list("abcdefgé"), 6)) for _ in range(n)]


def test_texts_with_a_long_run_in_common_share_a_fingerprint():
    rng = np.random.default_rng(0)
    for _ in range(300):
        shared = _words(rng, 2 * passages.RUN)
        texts = [" ".join(_words(rng, rng.integers(0, 60)) + shared + _words(rng, rng.integers(0, 60))) for _ in range(2)]
        table = WordTable(pa.array([texts[0], "x y", texts[1]]))
        at, found = passages.fingerprints(table)
        assert set(found[table.text[at] == 0]) & set(found[table.text[at] == 2])


def test_repeated_and_similar_passages(spark):
    rng = np.random.default_rng(1)
    inner, lined, short = _words(rng, 60), _words(rng, 70), _words(rng, 12)
    edited = lined[:30] + _words(rng, 1) + lined[31:]
    docs = {}
    for i in range(40):
        text = _words(rng, 80)
        if i in (3, 17, 30):
            text[40:40] = inner
        text = " ".join(text)
        if i in (5, 21):
            text += "\n" + " ".join(lined if i == 5 else edited) + "\n" + " ".join(_words(rng, 5))
        docs[i] = text + "\n" + " ".join(short)
    # Made up for the test: a document twice, and rows without words or an id.
    rows = [*docs.items(), (12, docs[12]), (50, None), (51, ""), (None, docs[3])]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as start")
    got = passages.repeated_passages(df).collect()
    assert {r.doc_id for r in got} == {3, 17, 30, 5, 21}
    assert {r.doc_id for r in got if r.removed} == {17, 30, 21}
    for r in got:
        found = docs[r.doc_id][r.start : r.end].split()
        assert found[: 60] == inner if r.doc_id in (3, 17, 30) else found[: 70] == (lined if r.doc_id == 5 else edited)
        # The short line that follows stands in all documents, but not next to the others' passages.
        assert len(found) == (60 if r.doc_id in (3, 17, 30) else 70)
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_the_whole_of_a_shared_passage_is_found(spark):
    """Against the place where the passage was put, which brute force would find."""
    rng = np.random.default_rng(5)
    shared = _words(rng, 60)
    docs, places = [], {}
    for i in range(60):
        before = " ".join(_words(rng, int(rng.integers(0, 90))))
        after = _words(rng, int(rng.integers(0, 90)))
        text = before + " " + " ".join(shared)
        places[i] = (len(before) + 1, len(text))
        docs.append((i, " ".join([text, *after])))
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.start, r.end) for r in got} == places and len(got) == 60
    assert [r.doc_id for r in got if not r.removed] == [0]


def test_similar_paragraphs_of_one_template_are_clustered(spark):
    """Against all pairs, on pages that have most of their words from one template."""
    rng = np.random.default_rng(3)
    template = _words(rng, 100)
    texts = []
    for _ in range(300):
        page = list(template)
        for at in rng.choice(100, 5, replace=False):
            page[at] = _words(rng, 1)[0]
        edited = list(page)
        edited[int(rng.integers(0, 100))] = "x"
        texts += [" ".join(page), " ".join(edited)]
    sets = [{tuple(t.split()[i : i + passages.SHINGLE]) for i in range(96)} for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if len(sets[i] & sets[j]) >= passages.SIMILARITY * len(sets[i] | sets[j])]
    units = staged(passages.scan_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")), "units")
    of_unit = {r.node: r.component for r in passages.similar_paragraphs(units).collect()}
    cluster = {r.doc_id: of_unit.get(r.unit, r.unit) for r in units.where("bands is not null").collect()}
    assert len(pairs) >= 300
    assert sum(cluster[i] == cluster[j] for i, j in pairs) >= 0.99 * len(pairs)
