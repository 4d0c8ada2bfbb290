"""Readers and writers: JSON lines, CSV-cell literals and table round trips."""

import datetime as dt

from pyspark.sql import functions as F

from postgrain.operators import archive as AR
from postgrain.sources import csv_archive, status_json
from postgrain.sources.raw_table import append_status_lines, read_raw_table
from postgrain.sources.sinks import read_appended, write_append, write_replace
from postgrain.schema import STATUS_LINES

T0 = dt.datetime(2024, 1, 1)

# Made-up status lines: a big numeric id, a string id, escapes, a line cut
# off mid-object, an empty line, a line without entities and an array.
LINES = [
    (1, T0, '{"id": 1200000000000000001, "full_text": "caf\\u00e9 \\"ok\\"\\nnext", "entities": '
            '{"hashtags": [{"text": "Cats", "indices": [0, 4]}], "user_mentions": []}, "extra": 1}'),
    (2, T0, '{"id": "77", "entities": {"hashtags": [], "user_mentions": []}, "user": {"screen_name": "A"}}'),
    (3, T0, '{"id": 5, "entities": {"hashtags": []'),
    (4, T0, ''),
    (5, T0, '{"id": 6, "full_text": "no entities"}'),
    (6, T0, '[1, 2]'),
]


def test_parse_status_lines(spark):
    lines = spark.createDataFrame(LINES, STATUS_LINES)
    parsed = {r["line_id"]: r for r in status_json.parse_status_lines(lines).collect()}
    assert [k for k, r in parsed.items() if r["malformed"]] == [3, 4, 6]
    assert parsed[1]["id"] == "1200000000000000001" and parsed[1]["full_text"] == 'café "ok"\nnext'
    assert parsed[1]["entities"]["hashtags"][0]["text"] == "Cats"
    assert parsed[2]["id"] == "77" and parsed[2]["user"]["screen_name"] == "A"
    kept = [r["line_id"] for r in status_json.ingestible_statuses(lines).collect()]
    assert kept == [1, 2]


def test_literal_cells(spark):
    cells = ["{'name': \"O'Hare\", 'url': None, 'flag': True, 'text': 'two\\nlines \"q\"'}",
             "{'hashtags': [{'text': 'Nap', 'indices': [0, 1]}], 'user_mentions': [",
             None, "[1, 2]", "{'a': {1, 2}}"]
    out = [csv_archive.literal_to_json(c) for c in cells]
    assert out[0] == '{"name": "O\'Hare", "url": null, "flag": true, "text": "two\\nlines \\"q\\""}'
    assert out[1:4] == [None, None, None] and out[4] == '{"a": [1, 2]}'


def test_decode_cells(spark):
    cols = ["id", "created_at", "full_text", "retweet_count", "favorite_count", "is_quote_status", "truncated",
            "in_reply_to_screen_name", "lang", "coordinates", "entities", "place", "user", "quoted_status"]
    row = ("12.0", " Wed ", "x\ny", "12.0", "abc", "TRUE", "maybe", None, "en", "{'coordinates': [1.5, 2.0]}",
           "{'hashtags': [{'text': 'Nap'}], 'user_mentions': [{'screen_name': 'Bo', 'id': 3}]}", None,
           "{'screen_name': 'Z', 'followers_count': 7, 'location': None}", "{'retweet_count': 3, 'user': None}")
    bad = ("1",) + (None,) * 9 + ("{'hashtags': [",) + (None,) * 3
    df = spark.createDataFrame([row, bad], ", ".join(f"{c} string" for c in cols))
    out = csv_archive.decode_cells(df).collect()
    r = out[0]
    assert (r["id"], r["created_at"], r["full_text"]) == ("12.0", " Wed ", "x\ny")
    assert (r["retweet_count"], r["favorite_count"], r["is_quote_status"], r["truncated"]) == (12, None, True, None)
    assert r["coordinates"]["coordinates"] == [1.5, 2.0]
    assert r["entities"]["user_mentions"][0]["screen_name"] == "Bo"
    assert r["user"]["followers_count"] == 7 and r["user"]["friends_count"] is None
    assert r["quoted_status"]["retweet_count"] == 3 and r["quoted_status"]["user"] is None
    assert out[1]["entities"] is None and out[1]["id"] == "1"


def test_sink_round_trip(spark, scratch):
    import pytest
    from postgrain.sources.sinks import VersionedTable, read_current, write_table
    rows = [("1200000000000000001", 'quote " and, comma', "line\nbreak")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    path = f"{scratch}/t"
    write_table(df, path)
    write_append(df, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == sorted(rows * 2)
    with pytest.raises(Exception):
        write_table(df, path)
    replaced = f"{scratch}/r"
    first = write_replace(df.union(df), replaced)
    second = write_replace(df, replaced)
    assert first != second and spark.read.parquet(first).count() == 2
    assert [tuple(r) for r in read_current(spark, replaced).collect()] == rows
    assert VersionedTable(spark, replaced).ledger().count() == 2


def test_append_status_lines_by_name(spark, scratch, data_dir):
    path = f"{scratch}/raw"
    old = spark.read.parquet(f"{data_dir}/sf0.001/posts_raw.parquet")
    old.write.parquet(path)
    lines = spark.createDataFrame(LINES, STATUS_LINES)
    append_status_lines(lines, path)
    table = read_raw_table(spark, path)
    assert table.count() == old.count() + 3
    assert table.where(F.col("line_id").isNull()).drop("line_id").exceptAll(old).count() == 0
    assert sorted(r["line_id"] for r in table.where(F.col("line_id").isNotNull()).collect()) == [1, 2, 5]
    assert read_appended(spark, path).count() == table.count()


def test_union_batches_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, c double")
    got = sorted(tuple(r) for r in AR.union_batches(a, b).collect())
    assert got == [(1, "x", None), (2, None, 3.0)]


def test_read_status_json_files(spark, scratch):
    path = f"{scratch}/lines.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(line for _, _, line in LINES if line) + "\n")
    df = status_json.read_status_json_files(spark, path).cache()
    good = df.where(F.col("_corrupt_record").isNull())
    assert sorted(r["id"] for r in good.collect()) == ["1200000000000000001", "6", "77"]
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 2


def test_csv_round_trip(spark, scratch):
    from postgrain.schema import ENTITIES
    from postgrain.sources.sinks import namespace_for, write_csv_table
    rows = [("1200000000000000001", 'say "hi",\nbye', {"hashtags": [{"text": "Nap"}], "user_mentions": []})]
    df = spark.createDataFrame(rows, f"id string, full_text string, entities {ENTITIES.simpleString()}")
    path = write_csv_table(df, f"{scratch}/{namespace_for(' #Cats ')}/table")
    assert path.endswith("/cats/table")
    back = csv_archive.read_csv_table(spark, path, ["id", "full_text", "entities"])
    r = back.withColumn("entities", F.from_json("entities", ENTITIES)).first()
    assert (r["id"], r["full_text"]) == rows[0][:2] and r["entities"]["hashtags"][0]["text"] == "Nap"


def test_decoder_runs_where_workers_cannot_import_the_package(scratch):
    import os
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from postgrain.session import build_session
from postgrain.sources import csv_archive
spark = build_session("local[2]", shuffle_partitions=2)
df = spark.createDataFrame([("{{'hashtags': [{{'text': 'Nap'}}]}}",)], "entities string")
print(df.select(csv_archive.decode_nested("entities", "entities").alias("e")).first()["e"]["hashtags"][0]["text"])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.stdout.strip().splitlines()[-1] == "Nap", out.stderr[-2000:]
