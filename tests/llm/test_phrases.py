import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from postgrain.llm import phrases
from tests.compare import diff, duckdb_connection, spark_rows, sql_rows


def test_stored_documents_against_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = spark_rows(phrases.document_phrases(spark, root))
    want = sql_rows(duckdb_connection(root), phrases.COMMON_PHRASES_SQL)
    assert got == want and want, diff(got, want)


def test_odd_texts_against_sql(spark):
    # Made up for the test: few words, so that phrases repeat, with odd separators, letters and rows.
    pick = random.Random(4)
    words = ["a", "B", "b", "É", "é", "new", "York", "(x)", "-", "\x00", "日本"]
    marks = [" ", " ", "  ", "\t", " ", ". ", ",", "\r\n", " "]
    rows = [(i // 3, "".join(pick.choice(words) + pick.choice(marks) for _ in range(i % 90)), pick.choice(["en", "und", None]), 1)
            for i in range(900)] + [(1, None, "en", 1), (None, "", "xx", 1), (5, "new york city " * 3000, "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, count int")
    got = spark_rows(phrases.common_phrases(docs.repartition(3)))
    con = duckdb.connect()
    con.register("documents", pa.table({"text": [r[1] for r in rows], "lang": [r[2] for r in rows]}))
    want = sql_rows(con, phrases.COMMON_PHRASES_SQL)
    assert got == want and len(want) > 50, diff(got, want)


def test_no_documents(spark):
    assert phrases.common_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.common_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_rows_passed_on_early_keep_their_counts():
    keys = np.random.default_rng(0).integers(0, 500, (40, 100))
    tables = (pa.table({"hash": row, "count": np.ones(100, np.int64)}) for row in keys)
    found = Counter()
    for batch in phrases.pooled(tables, limit=3200):
        found.update(dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)))
    assert found == Counter(keys.ravel().tolist())
