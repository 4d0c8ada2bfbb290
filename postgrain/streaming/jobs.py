"""Streaming jobs over raw rows and id logs arriving as files.

Sources are landing folders of Parquet files (one file per delivered batch),
read with a declared schema.  Every job keeps its progress and state in a
checkpoint folder, so it resumes after a stop without losing or double
counting a batch, and a batch delivered twice changes nothing where the job
deduplicates.  No job uses a watermark: posts may reach the archive months
after they were written, and late rows must still count.  Aggregation state
therefore grows with the number of keys (dates, tags, hours x tags, ids); on
a cluster, use the RocksDB state store provider for large key sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.functions import time as TM
from postgrain.functions.ids import valid_id
from postgrain.schema import ID_LOG, RAW_ARCHIVE, RAW_COLUMNS
from postgrain.streaming.changelog import ChangelogSink, run_available


def _zero():
    return F.lit(0).cast("bigint")


def _file_stream(spark: SparkSession, schema, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def raw_post_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows as a stream: files are picked up oldest first; each
    micro-batch takes every new file unless ``max_files_per_trigger`` caps it."""
    return _file_stream(spark, RAW_ARCHIVE, landing, max_files_per_trigger)


def id_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, ID_LOG, landing, max_files_per_trigger)


def _valid_posts(stream: DataFrame) -> DataFrame:
    return stream.withColumn("id", valid_id("id")).where(F.col("id").isNotNull())


def daily_totals(stream: DataFrame, zone: str = TM.LOCAL_ZONE) -> DataFrame:
    """Running per-date totals of a raw row stream (update mode)."""
    p = _valid_posts(stream).withColumn("ts", TM.parse_post_time("created_at")).where(F.col("ts").isNotNull())
    p = p.withColumn("date", F.to_date(TM.local_time("ts", zone)))
    return p.groupBy("date").agg(
        F.sum(F.coalesce("retweet_count", _zero())).alias("retweet_count"),
        F.sum(F.coalesce("favorite_count", _zero())).alias("favorite_count"),
        F.count(F.lit(1)).alias("tweets_published"))


def hashtag_totals(stream: DataFrame) -> DataFrame:
    occ = (_valid_posts(stream).select(F.explode(E.entity_hashtags("entities")).alias("hashtags"))
           .where(F.col("hashtags").isNotNull()))
    return occ.groupBy("hashtags").agg(F.count(F.lit(1)).alias("hashtags_count"))


def hourly_hashtags(stream: DataFrame, window: str = "1 hour") -> DataFrame:
    """Hashtag occurrences per event-time window of post times (UTC hours)."""
    p = _valid_posts(stream).withColumn("ts", TM.parse_post_time("created_at")).where(F.col("ts").isNotNull())
    occ = p.select("ts", F.explode(E.entity_hashtags("entities")).alias("hashtag")).where(
        F.col("hashtag").isNotNull())
    return (occ.groupBy(F.window("ts", window).alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("w.start").alias("window_start"), "hashtag", "occurrences"))


def distinct_fetches(stream: DataFrame) -> DataFrame:
    """Valid posts with entities, one row for each id and fetch time however often it is delivered.
    Only these two are kept as state, not the post."""
    posts = _valid_posts(stream).where(F.col("entities").isNotNull())
    return posts.dropDuplicates(["id", "fetched_at"])


def first_logged_ids(stream: DataFrame) -> DataFrame:
    """Each id the first time that it is logged, with the earliest log time of that micro-batch (update mode).

    The state of an id holds the times of the first and the last micro-batch that had it.  The current
    time is the same throughout a micro-batch, also if it is replayed, so an id is new if both are now."""
    now = F.current_timestamp()
    ids = stream.select(F.explode("ids").alias("id"), "logged_at", now.alias("batch")).where(F.col("id").isNotNull())
    seen = ids.groupBy("id").agg(F.min("logged_at").alias("first_logged_at"),
                                 F.min("batch").alias("first"), F.max("batch").alias("last"))
    return seen.where((F.col("first") == now) & (F.col("last") == now)).select("id", "first_logged_at")


def run_update_aggregate(agg: DataFrame, sink: ChangelogSink, checkpoint: str) -> None:
    """Run an update-mode aggregation on everything available into ``sink``."""
    run_available(agg.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint)


def daily_activity_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    sink = ChangelogSink(out, ["date"])
    run_update_aggregate(daily_totals(raw_post_stream(spark, landing, max_files_per_trigger)), sink, checkpoint)
    return sink.read(spark, "date date, retweet_count bigint, favorite_count bigint, tweets_published bigint")


def hashtag_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    sink = ChangelogSink(out, ["hashtags"])
    run_update_aggregate(hashtag_totals(raw_post_stream(spark, landing, max_files_per_trigger)), sink, checkpoint)
    return sink.read(spark, "hashtags string, hashtags_count bigint")


def hourly_hashtag_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    sink = ChangelogSink(out, ["window_start", "hashtag"])
    run_update_aggregate(hourly_hashtags(raw_post_stream(spark, landing, max_files_per_trigger)), sink, checkpoint)
    return sink.read(spark, "window_start timestamp, hashtag string, occurrences bigint")


def ingest_status_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per distinct valid id with entities: a row with its earliest
    fetch time, whatever the arrival order, replays and restarts.

    Later fetches of a post may arrive before earlier ones, so the table under ``out``
    keeps one row per fetch; reading it picks the earliest."""
    posts = distinct_fetches(raw_post_stream(spark, landing, max_files_per_trigger))
    run_available(posts.writeStream.format("parquet").option("path", out), checkpoint)
    earliest = Window.partitionBy("id").orderBy(F.asc_nulls_last("fetched_at"))
    fetches = spark.read.schema(posts.schema).parquet(out)
    return fetches.withColumn("_n", F.row_number().over(earliest)).where("_n = 1").select(
        *RAW_COLUMNS, "fetched_at", "batch_id")


def new_ids_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Each logged id once, with the time it was first logged."""
    sink = ChangelogSink(out, ["id"])
    run_update_aggregate(first_logged_ids(id_log_stream(spark, landing, max_files_per_trigger)), sink, checkpoint)
    return sink.read(spark, "id string, first_logged_at timestamp")
