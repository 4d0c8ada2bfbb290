"""Inputs that parsers and searches often get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.functions import links as L
from postgrain.functions import text as X
from postgrain.operators import archive as AR
from postgrain.operators import cohashtags as H
from postgrain.operators import search as S
from postgrain.plans.snapshot_table import SnapshotTable
from postgrain.sources import csv_archive, status_json


def _values(spark, function, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.x for r in df.select("i", function("v").alias("x")).orderBy("i").collect()]


def test_folding_covers_letters_beyond_latin_one(spark):
    got = _values(spark, X.fold_ascii, ["ﬁne", "café", "m²", "Ωμέγα", "Москва Щи объект", "ＡＢ", "日本"])
    assert got == ["fine", "cafe", "m2", "Omega", "Moskva Shchi obekt", "AB", "日本"]
    assert _values(spark, X.clean_text, ["the ﬁne m² day"]) == ["fine day"]


def test_anchor_forms(spark):
    html = ['<a data-href="/a/status/1" href="/b/status/2">x</a>', "<A class=x href=/c/status/3 >", "<a title='>' href='/d/status/4'>",
            '<a title="href=/e/status/5">', "<abbr href='/f/status/6'>", None, '<a href = "/g/status/7?s=20">']
    assert _values(spark, L.status_ids, html) == [["2"], ["3"], ["4"], [], [], None, ["7?s=20"]]


def test_only_complete_objects_are_statuses(spark):
    # Made up for the test: deliberately damaged lines.
    lines = ['{"id":1}', '\t{"id":1} ', '{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1}] }', '{"id":1}} {', '{"id":1', "[1]", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = [r.x for r in df.select("i", status_json.is_json_object().alias("x")).orderBy("i").collect()]
    assert got == [True, True] + [False] * 8


def test_count_cells_and_lone_surrogates(spark):
    assert _values(spark, lambda c: csv_archive.count_text(c), ["12", "12.0", "1e3", "x", " 12", None, "9" * 30]) == [
        12, 12, None, None, None, None, None]
    cells = _values(spark, lambda c: csv_archive.decode_nested(c, "place"), ["{'name': 'a\\ud800b'}", "{'name': 'é'}"])
    assert len(cells[0].name) == 3 and cells[1].name == "é"


def test_keywords_lose_any_white_space(spark):
    assert _values(spark, S.normalized_keyword, ["\t #Cats\n", " a b "]) == ["cats", "a b"]


def test_matrix_of_tags_with_dots(spark):
    clean = spark.createDataFrame([(["#a.b", "#c`d"],), (["#a.b"],)], "hashtags array<string>")
    assert [tuple(r) for r in H.cohashtag_matrix(clean).collect()] == [("#a.b", 2, 1), ("#c`d", 1, 1)]


def test_batches_are_known_by_their_rows(spark, scratch):
    def rows(*ids):
        return spark.createDataFrame([(i, dt.datetime(2022, 1, 1), 1, 1, 1, 1) for i in ids], AR.empty_snapshot_table(spark).schema)

    table = SnapshotTable(spark, f"{scratch}/t")
    assert table.merge(rows("1", "2")) and table.merge(rows("3")) and not table.merge(rows("2", "1"))
    assert sorted(r.id for r in table.read().collect()) == ["1", "2", "3"]


def test_search_posts_without_matches(spark, data_dir, tmp_path):
    for table in ("search_pages", "posts_raw"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").where(F.lit(table == "posts_raw")).write.parquet(
            f"{tmp_path}/{table}.parquet")
    found = jobs.collect_search_posts(spark, str(tmp_path))
    assert found.count() == 0 and dict(found.dtypes)["search_id"] == "bigint"
