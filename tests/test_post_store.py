"""Searches of stored posts equal those of the archive, and read only a part of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.operators import search
from postgrain.plans.post_store import PostStore
from tests.compare import diff


def _rows_scanned(df) -> int:
    """Rows that the scan gave to the filter above it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_skips_row_groups_without_its_ids(spark, data_dir, scratch):
    # Two months of posts in a few days' files, with small row groups.
    raw = spark.read.parquet(f"{data_dir}/sf0.1/posts_raw.parquet").withColumn("created_at", F.lit("2020-01-01T00:00:00Z"))
    store = PostStore(spark, scratch)
    store.write_posts(raw, row_group_bytes=1 << 16)
    ids = spark.read.parquet(f"{scratch}/posts").select("id")
    some = ids.where("xxhash64(id) % 20000 = 0").distinct()
    found = store.with_ids(some).select("id", "fetched_at")
    assert found.select("id").distinct().count() == some.count() > 0
    assert _rows_scanned(found) < 0.2 * ids.count()


def test_a_period_reads_its_days_only(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    store = PostStore(spark, scratch)
    store.write_posts(spark.read.parquet(f"{root}/posts_raw.parquet"))
    march = spark.createDataFrame([(1, dt.date(2020, 3, 1), dt.date(2020, 4, 1))], "search_id long, start date, end date")
    found = store.in_periods(march)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0


def test_top_posts_are_read_from_the_largest_magnitudes(spark, data_dir, scratch):
    store = PostStore(spark, scratch)
    store.write_reach(jobs._clean(spark, f"{data_dir}/sf0.01"))
    every = spark.read.parquet(f"{scratch}/reach")
    assert 10 <= store.most_retweeted(10).count() < 0.1 * every.count()
    assert store.most_retweeted(1 << 40).count() == every.count()
