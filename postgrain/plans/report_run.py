"""Build and write the clean table and all nine reports in one run.

The clean table is written once and every report is planned on the written
copy, so the flattening and text cleaning run a single time however many
reports read them.  An empty raw table writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from postgrain.operators import clean as C
from postgrain.operators import cohashtags as H
from postgrain.operators import reports as R
from postgrain.sources.sinks import table_location, write_table

REPORT_TABLES = ("grouped_date", "key_topics", "most_mentioned_users", "most_mentioned_hashtags",
                 "most_active_users", "most_retweeted_users", "users_by_followers", "co_hashtags_pairs", "co_hashtags_matrix",
                 "tweets_sorted_by_retweets")


def build_reports(clean: DataFrame, key_topics: DataFrame) -> dict[str, DataFrame]:
    return {
        "grouped_date": R.daily_activity(clean),
        "key_topics": key_topics,
        "most_mentioned_users": R.most_mentioned_users(clean),
        "most_mentioned_hashtags": R.most_mentioned_hashtags(clean),
        "most_active_users": R.most_active_users(clean),
        "most_retweeted_users": R.most_retweeted_users(clean),
        "users_by_followers": R.users_by_followers(clean),
        "co_hashtags_pairs": H.cohashtag_pairs(clean),
        "co_hashtags_matrix": H.cohashtag_matrix(clean),
        "tweets_sorted_by_retweets": R.posts_by_retweets(clean),
    }


def run_reports(spark: SparkSession, raw: DataFrame, out_root: str, namespace: str,
                key_topics: Callable[[SparkSession, DataFrame], DataFrame], parallel_writes: int = 4) -> DataFrame:
    """Write ``clean_data`` and the reports as new tables under
    ``out_root/namespace`` (a folder the run owns; existing tables make the
    run fail rather than being overwritten); returns one row per table
    written with its row count.

    The reports are independent jobs over the written clean table, so they
    are submitted from a few threads at once and share the cluster."""
    if raw.limit(1).count() == 0:
        return spark.createDataFrame([], "table string, rows bigint")
    clean_path = table_location(out_root, namespace, "clean_data")
    write_table(C.clean_posts(raw), clean_path)
    clean = spark.read.parquet(clean_path)
    reports = build_reports(clean, key_topics(spark, clean))

    def write(item):
        name, df = item
        path = table_location(out_root, namespace, name)
        write_table(df, path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = [("clean_data", clean.count())] + list(pool.map(write, reports.items()))
    return spark.createDataFrame(written, "table string, rows bigint")
