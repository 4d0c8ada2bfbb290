"""Streaming jobs: results equal the batch results after a stop, a restart
and, where the job deduplicates, a batch delivered twice."""

import datetime as dt
import functools

import pytest
from postgrain.schema import ID_LOG, RAW_ARCHIVE
from postgrain.streaming import jobs as SJ
from tests.rows import row, tags

T = dt.datetime


def _batches(spark):
    b1 = [row("1", entities=tags("A", "a"), fetched_at=T(2024, 2, 2), retweet_count=3),
          row("2.0", entities=tags("b"), created_at="2024-01-05T10:00:00Z", fetched_at=T(2024, 2, 1)),
          row("junk", entities=tags("z"))]
    b2 = [row("1", entities=tags("A"), fetched_at=T(2024, 1, 31), retweet_count=5),   # earlier fetch, later arrival
          row("3", entities=None), row("4", created_at="bad", entities=tags("c"), fetched_at=T(2024, 3, 1))]
    b3 = [row("5", entities=tags("a"), created_at="Sun Jan 07 23:30:00 +0000 2024", fetched_at=T(2024, 3, 9))]
    return [spark.createDataFrame(b, RAW_ARCHIVE) for b in (b1, b2, b3)]


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _run_twice(spark, scratch, job, batches, redeliver=False):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(batches[0], landing)
    job(spark, landing, out, ckpt)
    for b in batches[1:]:
        _land(b, landing)
    if redeliver:
        _land(batches[0], landing)
    job(spark, landing, out, ckpt)
    return job(spark, landing, out, ckpt)


def _all(batches):
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def test_hourly_hashtag_stream(spark, scratch):
    got = {(r[0], r[1]): r[2] for r in _run_twice(spark, scratch, SJ.hourly_hashtag_stream, _batches(spark)).collect()}
    assert got == {(T(2024, 1, 1, 4), "#a"): 3, (T(2024, 1, 5, 10), "#b"): 1, (T(2024, 1, 7, 23), "#a"): 1}


def test_ingest_status_stream_keeps_earliest_fetch(spark, scratch):
    got = {r["id"]: r for r in _run_twice(spark, scratch, SJ.ingest_status_stream, _batches(spark),
                                          redeliver=True).collect()}
    assert set(got) == {"1", "2", "4", "5"}
    assert got["1"]["fetched_at"] == T(2024, 1, 31) and got["1"]["retweet_count"] == 5


@pytest.mark.parametrize("max_files", [None, 1])
def test_new_ids_stream_emits_each_id_once(spark, scratch, max_files):
    log = [spark.createDataFrame(b, ID_LOG) for b in (
        [(1, dt.date(2024, 1, 1), ["1", "2", "2"], T(2024, 1, 2)), (1, dt.date(2024, 1, 2), None, T(2024, 1, 3))],
        [(1, dt.date(2024, 1, 3), ["2", "3", None], T(2024, 1, 4)), (2, dt.date(2024, 1, 3), [], T(2024, 1, 4))],
        [(1, dt.date(2024, 1, 4), ["3", "4"], T(2024, 1, 5)), (1, dt.date(2024, 1, 4), ["4"], T(2024, 1, 6))],
    )]
    job = functools.partial(SJ.new_ids_stream, max_files_per_trigger=max_files)
    got = sorted(tuple(r) for r in _run_twice(spark, scratch, job, log, redeliver=True).collect())
    assert got == [("1", T(2024, 1, 2)), ("2", T(2024, 1, 2)), ("3", T(2024, 1, 4)), ("4", T(2024, 1, 5))]


def test_replayed_epoch_counts_once(spark, scratch):
    from postgrain.streaming.changelog import ChangelogSink
    sink = ChangelogSink(f"{scratch}/log", ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    sink.write_batch(first, 0)
    update = spark.createDataFrame([("a", 5)], "k string, v bigint")
    sink.write_batch(update.union(spark.createDataFrame([("c", 9)], "k string, v bigint")), 1)
    sink.write_batch(update, 1)   # the same epoch replayed: its last attempt wins
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [("a", 5), ("b", 2)]


def test_only_ids_and_times_are_kept_between_runs(spark, scratch):
    _run_twice(spark, scratch, SJ.ingest_status_stream, _batches(spark))
    schema = spark.read.format("state-metadata").load(f"{scratch}/ckpt").select("operatorName").first()
    state = spark.read.format("statestore").load(f"{scratch}/ckpt")
    assert schema["operatorName"] == "dedupe"
    assert state.select("key.*").columns == ["id", "fetched_at"] and state.count() == 5


def test_new_ids_are_written_once(spark, scratch):
    """A later log of known ids writes nothing, so micro-batches don't grow with what was logged before."""
    days = [spark.createDataFrame([(1, dt.date(2024, 1, day), ids, T(2024, 1, day))], ID_LOG)
            for day, ids in ((1, ["1", "2"]), (2, ["2", "1"]), (3, ["3", "1"]))]
    job = functools.partial(SJ.new_ids_stream, max_files_per_trigger=1)
    _run_twice(spark, scratch, job, days, redeliver=True)
    written = spark.read.parquet(f"{scratch}/out").select("id", "first_logged_at").collect()
    assert sorted(map(tuple, written)) == [("1", T(2024, 1, 1)), ("2", T(2024, 1, 1)), ("3", T(2024, 1, 3))]
