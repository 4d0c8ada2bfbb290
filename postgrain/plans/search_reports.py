"""Reports of each search keyword over its own collected posts.

All keywords are reported on in one run, as groups of the same jobs.  A run adds
its tables under a folder of its own, split by keyword, and then notes in a ledger
which keywords it reported on.  Readers take each keyword's latest run, so a rerun
replaces the reports of its keywords and leaves those of others as they are.
Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.operators import clean as C
from postgrain.operators import cohashtags as H
from postgrain.operators import reports as R
from postgrain.operators.collection import logged_ids
from postgrain.operators.search import normalized_keyword
from postgrain.sources.sinks import unique_name, write_table


def collected_posts(searches: DataFrame, log: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw rows of valid posts with each keyword whose searches logged their id; a row counts once for a keyword."""
    keywords = searches.select("search_id", normalized_keyword().alias("keyword"))
    wanted = logged_ids(log).join(keywords, "search_id").select("keyword", "id").distinct()
    return C.posts(raw).join(wanted, "id")


class SearchReports:
    """The reports under a folder: ``run`` adds those of some searches, ``read`` gives the latest of each keyword."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def run(self, searches: DataFrame, log: DataFrame, raw: DataFrame,
            key_topics: Callable[[SparkSession, DataFrame, list[str]], DataFrame]) -> None:
        run = unique_name("")

        def write(name: str, df: DataFrame) -> DataFrame:
            path = write_table(df, f"{self.path}/{name}/run={run}", partition_by=["keyword"])
            return self.spark.read.schema(df.schema).parquet(path)

        clean = write("clean_data", C.clean_posts(collected_posts(searches, log, raw)))
        write("leaderboards", R.leaderboards(clean, ["keyword"]))
        write("key_topics", key_topics(self.spark, clean, ["keyword"]))
        write("co_hashtags_pairs", H.cohashtag_pairs(clean, corpus=["keyword"]))
        write("co_hashtags_matrix", H.cohashtag_matrices(clean, ["keyword"]))
        write("tweets_sorted_by_retweets", clean.select(
            "keyword", "user_screen_name", "date", "full_text", "retweet_count", "favorite_count")
            .orderBy("keyword", F.desc_nulls_last("retweet_count")))
        done = searches.select(normalized_keyword().alias("keyword"), F.lit(run).alias("run")).distinct()
        done.write.mode("append").parquet(f"{self.path}/_runs")

    def read(self, name: str) -> DataFrame:
        latest = self.spark.read.parquet(f"{self.path}/_runs").groupBy("keyword").agg(F.max("run").alias("run"))
        path = f"{self.path}/{name}"
        stored = self.spark.read.parquet(path).drop("keyword", "run").schema
        # Declared, as a keyword or a run may look like a number.
        rows = self.spark.read.schema(stored.add("keyword", "string").add("run", "string")).parquet(path)
        return rows.join(latest, ["keyword", "run"]).drop("run")
