"""Snapshot merges and repeated fetches."""

import datetime as dt

from postgrain.operators import archive as AR
from postgrain.plans.snapshot_table import SnapshotTable

T = dt.datetime
SCHEMA = "id string, fetched_at timestamp, retweet_count bigint, favorite_count bigint, followers bigint, n_snapshots bigint"


def test_merge_order_and_split_do_not_matter(spark, scratch):
    rows = [("1", T(2024, 1, 1), 1, 1, 10, 1), ("1", T(2024, 2, 1), 5, 2, 11, 1), ("2", T(2024, 1, 3), 0, 0, None, 1),
            ("1", T(2024, 2, 1), 4, 9, 12, 1)]
    batches = [spark.createDataFrame(rows[:2], SCHEMA), spark.createDataFrame(rows[2:], SCHEMA)]
    t1 = SnapshotTable(spark, f"{scratch}/a")
    t1.merge(batches[0], "b0")
    t1.merge(batches[1], "b1")
    t2 = SnapshotTable(spark, f"{scratch}/b")
    t2.merge(batches[1], "b1")
    t2.merge(batches[0], "b0")
    assert not t2.merge(batches[0], "b0")
    a = sorted(tuple(r) for r in t1.read().collect())
    b = sorted(tuple(r) for r in t2.read().collect())
    assert a == b == [("1", T(2024, 2, 1), 5, 2, 11, 3), ("2", T(2024, 1, 3), 0, 0, None, 1)]


def test_duplicate_fetches(spark):
    from postgrain.schema import RAW_ARCHIVE
    from tests.rows import row as _row
    rows = [_row("5"), _row("5"), _row("5.0"), _row("5", fetched_at=T(2024, 3, 1)), _row("6"), _row("x"), _row("x")]
    got = [tuple(r) for r in AR.duplicate_fetches(spark.createDataFrame(rows, RAW_ARCHIVE)).collect()]
    assert got == [("5", 4, 2, 1, T(2024, 2, 1), T(2024, 3, 1))]
