"""A stored daily report that is brought up to date as statuses arrive.

A post counts once, on the local date of its earliest known creation time, with the
numbers of its latest fetch.  The table of posts grows by what each update brings and is
combined when read; any order of updates, and updates that repeat, give the same report.
The report keeps a row for each date as of its last change, so an update writes only
dates whose numbers it changes.  Nothing is rewritten or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.functions import time as TM
from postgrain.functions.ids import valid_id
from postgrain.sources.sinks import unique_name, write_table
from postgrain.streaming.changelog import ChangelogSink

MEASURES = ("retweet_count", "favorite_count", "tweets_published")
_POSTS = "id string, ts timestamp, fetched_at timestamp, retweet_count bigint, favorite_count bigint"
_REPORT = "date date, retweet_count bigint, favorite_count bigint, tweets_published bigint"


def post_numbers(rows: DataFrame) -> DataFrame:
    """(id, ts, fetched_at, retweet_count, favorite_count): one row for each post, with the earliest
    creation time and the highest numbers of the latest fetch."""
    fetches = rows.groupBy("id", "fetched_at").agg(
        F.min("ts").alias("ts"), *[F.max(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in MEASURES[:2]])
    latest = F.max(F.struct("fetched_at", *MEASURES[:2])).alias("latest")
    return fetches.groupBy("id").agg(F.min("ts").alias("ts"), latest).select("id", "ts", "latest.*")


class DailyReport:
    """The report under a folder: ``update`` takes in raw rows, ``read`` gives the current numbers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._report = ChangelogSink(f"{self.path}/report", ["date"])

    def _posts(self) -> DataFrame:
        try:
            return self.spark.read.option("recursiveFileLookup", "true").schema(_POSTS).parquet(f"{self.path}/posts")
        except AnalysisException:
            return self.spark.createDataFrame([], _POSTS)

    def read(self) -> DataFrame:
        # A date that lost its last post, whose earlier time became known, stays as a row without posts.
        return self._report.read(self.spark, _REPORT).where("tweets_published > 0")

    def update(self, rows: DataFrame) -> DataFrame:
        """Take in raw rows (with fetched_at) and return the dates written, with their new numbers."""
        name = unique_name("")
        usable = rows.where(F.col("entities").isNotNull()).select(
            valid_id("id").alias("id"), TM.parse_post_time("created_at").alias("ts"), "fetched_at", *MEASURES[:2])
        write_table(post_numbers(usable.where(F.col("id").isNotNull())), f"{self.path}/posts/{name}")
        posts = post_numbers(self._posts()).where(F.col("ts").isNotNull())
        now = posts.groupBy(F.to_date(TM.local_time("ts")).alias("date")).agg(
            F.sum("retweet_count").alias("retweet_count"), F.sum("favorite_count").alias("favorite_count"),
            F.count(F.lit(1)).alias("tweets_published"))
        before = self.read().select("date", F.struct(*MEASURES).alias("before"))
        none = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in MEASURES])
        both = now.select("date", F.struct(*MEASURES).alias("now")).join(before, "date", "full").select(
            "date", F.coalesce("now", none).alias("now"), F.coalesce("before", none).alias("before"))
        path = f"{self.path}/changes/{name}"
        write_table(both.where("now != before").select("date", "now.*"), path)
        changed = self.spark.read.schema(_REPORT).parquet(path)
        if not changed.isEmpty():
            # Update times order the versions of a date.
            self._report.write_batch(changed, int(name.split("-")[0]))
        return changed
