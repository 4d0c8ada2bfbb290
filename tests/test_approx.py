"""Approximate estimates stay within their stated bounds of the exact values."""

import math

from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.functions import entities as E
from postgrain.operators import activity as A


def test_daily_authors_within_5_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r["date"]: (r["authors"], r["posts"]) for r in jobs.approx_daily_authors(spark, root).collect()}
    timed = A.timed_posts(spark.read.parquet(f"{root}/posts_raw.parquet"))
    exact = (timed.withColumn("a", E.author_name("user")).where(F.col("ts").isNotNull() & F.col("a").isNotNull())
             .groupBy("date").agg(F.countDistinct("a").alias("n"), F.count(F.lit(1)).alias("p")).collect())
    assert len(est) == len(exact)
    for r in exact:
        authors, posts = est[r["date"]]
        assert posts == r["p"] and abs(authors - r["n"]) <= 0.05 * r["n"]


def test_monthly_distinct_hashtags_within_5_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r["month"]: r for r in jobs.approx_monthly_distinct_hashtags(spark, root).collect()}
    occ = A.tag_occurrences(A.timed_posts(spark.read.parquet(f"{root}/posts_raw.parquet")).where(F.col("ts").isNotNull()))
    exact = occ.groupBy(F.trunc("date", "month").alias("m")).agg(
        F.countDistinct("hashtag").alias("n"), F.count(F.lit(1)).alias("o")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert est[r["m"]]["occurrences"] == r["o"]
        assert abs(est[r["m"]]["distinct_hashtags"] - r["n"]) <= 0.05 * r["n"]


def test_engagement_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r["month"]: r for r in jobs.approx_engagement_quantiles(spark, root).collect()}
    timed = A.timed_posts(spark.read.parquet(f"{root}/posts_raw.parquet"))
    values = {}
    for r in (timed.where(F.col("ts").isNotNull() & F.col("retweet_count").isNotNull())
              .select(F.trunc("date", "month").alias("m"), "retweet_count").collect()):
        values.setdefault(r["m"], []).append(r["retweet_count"])
    assert set(values) == set(est)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[m]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = est[m][col]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
