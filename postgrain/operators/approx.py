"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``),
which keep exact hash lists for small groups and switch to HLL registers for
large ones, so a date with nine authors is counted as nine; HyperLogLog++
(``approx_count_distinct``) can be off by one or two there, which is more
than 5% of a small count.  Quantiles use Spark's mergeable percentile sketch
(``percentile_approx``).  All are partial aggregates: each task builds a small
sketch and only sketches cross the shuffle, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.functions import time as TM
from postgrain.operators.activity import tag_occurrences

# log2 of the HLL sketch size: relative standard error about 1.04 / 2^(14/2),
# 0.8%, so the 5% bound is some six standard errors away.
LG_CONFIG_K = 14
# Quantile sketch accuracy: rank error about n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_daily_authors(timed: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    t = timed.withColumn("author", E.author_name("user")).where(
        F.col("ts").isNotNull() & F.col("author").isNotNull())
    return (t.groupBy("date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k)).alias("authors"), F.count(F.lit(1)).alias("posts")))


def approx_engagement_quantiles(timed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    t = timed.where(F.col("ts").isNotNull() & F.col("retweet_count").isNotNull())
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy(TM.month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_monthly_distinct_hashtags(timed: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    occ = tag_occurrences(timed.where(F.col("ts").isNotNull()))
    return (occ.groupBy(TM.month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", lg_config_k)).alias("distinct_hashtags")))
