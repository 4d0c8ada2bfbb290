"""How far posts spread: retweets predicted from earlier posts.

A prediction is the median of the retweets of earlier posts like it.  Posts are alike if
the same author wrote them with an audience of the same magnitude; where there are too few
of these, if the audience alone is of that magnitude; and else all posts are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.functions import entities as E

CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)
#: Earlier posts from which an author's own median counts.
OWN_POSTS = 10


def predict_retweets(timed: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """(id, retweet_count, predicted) for every post from the cut-off on.  No numbers of these are used."""
    magnitude = F.floor(F.log1p(F.greatest(F.max("user.followers_count"), F.lit(0))) * 2)
    posts = timed.groupBy("id").agg(
        F.min("ts").alias("ts"), F.max("retweet_count").alias("retweet_count"), F.min(E.author_name("user")).alias("author"),
        F.coalesce(magnitude, F.lit(-1)).alias("magnitude")).where(F.col("ts").isNotNull())
    earlier = posts.where((F.col("ts") < F.lit(cutoff)) & (F.col("retweet_count") >= 0))
    median = F.percentile_approx("retweet_count", 0.5, 10_000).cast("double")
    own = earlier.where(F.col("author").isNotNull()).groupBy("author", "magnitude").agg(
        median.alias("own"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= OWN_POSTS).drop("n")
    alike = earlier.groupBy("magnitude").agg(median.alias("alike"))
    overall = F.broadcast(earlier.agg(F.coalesce(median, F.lit(0.0)).alias("overall")))  # one row
    return (posts.where(F.col("ts") >= F.lit(cutoff)).join(own, ["author", "magnitude"], "left").join(alike, "magnitude", "left")
            .crossJoin(overall).select("id", "retweet_count", F.coalesce("own", "alike", "overall").alias("predicted")))
