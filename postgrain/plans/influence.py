"""Influence of accounts in the mention network, as PageRank.

An account's score is a base value, the same for all, plus 0.85 of the scores of
those that mention it, each divided among the accounts that it mentions by how often.
Scores sum to 1, which alone fixes the base; so the equations are solved with a base of
1 and scaled afterwards, and accounts that mention nobody need no special care.

Only accounts that both mention others and are mentioned pass scores on.  They are
solved by rounds of one join each, in which every account's growth is compared with its
growth in the round before.  All later growth lies between the smallest and the largest
of these ratios continued, so the rest is added at once when both are close enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.operators.graphs import mention_edges
from postgrain.session import run_folder

PASSED_ON = 0.85
#: Largest relative error of a score.
TOLERANCE = 2e-5


def _written(df: DataFrame) -> DataFrame:
    """The rows written once, so that rounds neither repeat earlier ones nor depend on lost executors."""
    path = run_folder(df.sparkSession, "influence")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _received(edges: DataFrame, scores: DataFrame, value: str) -> DataFrame:
    """(user, received): what accounts get from the `value` of those that mention them; others have 1."""
    given = F.col("share") * F.coalesce(value, F.lit(1.0)) * PASSED_ON
    return edges.join(scores.select(F.col("user").alias("source"), value), "source", "left").groupBy(
        F.col("target").alias("user")).agg(F.sum(given).alias("received"))


def _solved(inner: DataFrame, start: DataFrame) -> DataFrame:
    """(user, score) where score = start + what the account receives along `inner`."""
    state = _written(start.select("user", F.col("start").alias("score"), F.col("start").alias("step")))
    while True:
        moved = _received(inner, state, "step")
        state = _written(state.join(moved, "user", "left").select(
            "user", F.col("step").alias("before"), F.coalesce("received", F.lit(0.0)).alias("step"), "score").withColumn(
            "score", F.col("score") + F.col("step")))
        ratio = F.col("step") / F.nullif("before", F.lit(0.0))
        low, high, largest = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("step") / F.col("score"))).first()
        if not largest:
            return state.select("user", "score")
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * largest <= TOLERANCE:
                return state.select("user", (F.col("score") + F.col("step") * (least + most) / 2).alias("score"))


def account_influence(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """(user, score) of every author and mentioned account of `posts`."""
    mentioned = F.transform("entities.user_mentions", lambda m: F.lower(m.getField("screen_name")))
    accounts = posts.select(F.explode(F.concat(F.array(E.author_name("user")), F.coalesce(mentioned, F.array()))).alias("user"))
    accounts = accounts.where(F.col("user").isNotNull()).distinct()
    weight = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    edges = _written(mention_edges(posts).where("source != target").select("source", "target", weight.alias("share")))
    core = edges.select(F.col("source").alias("user")).intersect(edges.select(F.col("target").alias("user")))
    core = _written(core)
    into = edges.join(core.withColumnRenamed("user", "target"), "target", "left_semi")
    inner = into.join(core.withColumnRenamed("user", "source"), "source", "left_semi")
    outer = into.join(core.withColumnRenamed("user", "source"), "source", "left_anti")
    given = outer.groupBy(F.col("target").alias("user")).agg((F.sum("share") * PASSED_ON).alias("given"))
    start = core.join(given, "user", "left").select("user", (1 + F.coalesce("given", F.lit(0.0))).alias("start"))
    scores = _solved(_written(inner), start)
    every = _written(accounts.join(_received(edges, scores, "score"), "user", "left").select(
        "user", (1 + F.coalesce("received", F.lit(0.0))).alias("score")))
    total = every.agg(F.sum("score")).first()[0]
    return every.select("user", (F.col("score") / F.lit(total)).alias("score"))
