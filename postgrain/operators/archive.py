"""Operators on the raw archive as a whole: repeated fetches, merging
snapshots into a table keyed by id, and appending received batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.operators.common_sql import with_id_check

from postgrain.functions.ids import valid_id


def duplicate_fetches(raw: DataFrame) -> DataFrame:
    """Post ids stored more than once: rows, distinct fetch times, exact
    repeats (rows minus distinct whole rows) and the first and last fetch."""
    # A digest stands for the whole row in the shuffle.
    row = F.unhex(F.md5(F.to_json(F.struct(*raw.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})))
    keyed = raw.select(valid_id("id").alias("_id"), "fetched_at", row.alias("_row")).where(F.col("_id").isNotNull())
    whole = keyed.groupBy("_id", "_row", "fetched_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy(F.col("_id").alias("id")).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.countDistinct("fetched_at").alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    return (per_id.where(F.col("n_rows") >= 2)
            .select("id", "n_rows", "n_fetches", (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
                    "first_fetched_at", "last_fetched_at"))


def snapshots(rows: DataFrame, fetch_col: str) -> DataFrame:
    """Snapshot rows for merging: valid id, entities present, one count each."""
    s = rows.withColumn("id", valid_id("id")).where(F.col("id").isNotNull() & F.col("entities").isNotNull())
    return s.select("id", F.col(fetch_col).alias("fetched_at"), "retweet_count", "favorite_count",
                    F.col("user.followers_count").alias("followers"), F.lit(1).cast("bigint").alias("n_snapshots"))


def merge_snapshots(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: one row per id from a snapshot with the latest fetch time, and
    the number of source rows merged.  Associative and commutative, so any
    merge order or batch split gives the same fetch time and counts; among
    snapshots with equal times the one with the largest counts is kept."""
    both = target.unionByName(updates)
    latest = F.max(F.struct("fetched_at", "retweet_count", "favorite_count", "followers"))
    return (both.groupBy("id").agg(latest.alias("s"), F.sum("n_snapshots").alias("n_snapshots"))
            .select("id", "s.fetched_at", "s.retweet_count", "s.favorite_count", "s.followers", "n_snapshots"))


def empty_snapshot_table(spark) -> DataFrame:
    return spark.createDataFrame([], "id string, fetched_at timestamp, retweet_count bigint, "
                                     "favorite_count bigint, followers bigint, n_snapshots bigint")


def union_batches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new rows by column name, duplicates kept, missing columns null."""
    return old.unionByName(new, allowMissingColumns=True)


DUPLICATE_FETCHES_SQL = with_id_check(r"""
with k as (select *, try_cast(id as decimal(38,19)) as d from posts_raw),
p as (select cast(cast(d as bigint) as varchar) as _id, * exclude (d) from k
      where VALID_ID(d, id)),
n as (select _id, count(*) as n_rows, count(distinct fetched_at) as n_fetches, min(fetched_at) as first_fetched_at,
        max(fetched_at) as last_fetched_at from p group by 1 having count(*) >= 2),
dr as (select _id, count(*) as distinct_rows from (select distinct * from p) group by 1)
select _id as id, n_rows, n_fetches, n_rows - distinct_rows as exact_repeats, first_fetched_at, last_fetched_at
from n join dr using (_id)
""")
