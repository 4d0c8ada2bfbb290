"""Hashtag co-occurrence.

``cohashtag_pairs`` computes XᵀX of the post × hashtag count matrix:
weight(a, b) = Σ over posts of n(p, a) · n(p, b), both orders and the
diagonal included.  Repeats inside a post are collapsed to counts first, so a
post with d distinct tags emits d² partial weights, which Spark sums map-side
before the shuffle.  ``cohashtag_occurrence_pairs`` is the variant where every
occurrence is its own one-tag row, so only the diagonal is filled.
``cohashtag_matrix`` lays the weights out as a square table over a bounded
list of top tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.operators.common_sql import HASHTAG_OCCURRENCES_CTE, POSTS_CTE


def _per_post_counts(clean: DataFrame, corpus: list[str] | None = None) -> DataFrame:
    return clean.select(*(corpus or []), E.hashtag_counts("hashtags").alias("h")).where(F.size("h") > 0)


def cohashtag_pairs(clean: DataFrame, scope: str = "post", corpus: list[str] | None = None) -> DataFrame:
    """Co-occurrence weights per ordered tag pair, within each corpus if its columns are
    given; ``scope='occurrence'`` treats each occurrence as its own row."""
    if scope == "occurrence":
        return cohashtag_occurrence_pairs(clean)
    if scope != "post":
        raise ValueError("scope must be 'post' or 'occurrence'")
    pairs = F.flatten(F.transform("h", lambda a: F.transform(
        "h", lambda b: F.struct(a.getField("hashtag").alias("a"), b.getField("hashtag").alias("b"),
                                (a.getField("n") * b.getField("n")).alias("w")))))
    corpus = corpus or []
    return (_per_post_counts(clean, corpus).select(*corpus, F.explode(pairs).alias("p"))
            .groupBy(*corpus, F.col("p.a").alias("hashtag_a"), F.col("p.b").alias("hashtag_b"))
            .agg(F.sum("p.w").alias("weight")))


def cohashtag_occurrence_pairs(clean: DataFrame) -> DataFrame:
    occ = clean.select(F.explode("hashtags").alias("hashtag_a")).where(F.col("hashtag_a").isNotNull())
    return (occ.groupBy("hashtag_a").agg(F.count(F.lit(1)).alias("weight"))
            .select("hashtag_a", F.col("hashtag_a").alias("hashtag_b"), "weight"))


def cohashtag_top_pairs(clean: DataFrame, k: int = 50) -> DataFrame:
    """The k strongest unordered pairs of different tags (a < b)."""
    pairs = F.flatten(F.transform("h", lambda a: F.transform(
        F.filter("h", lambda b: b.getField("hashtag") > a.getField("hashtag")),
        lambda b: F.struct(a.getField("hashtag").alias("a"), b.getField("hashtag").alias("b"),
                           (a.getField("n") * b.getField("n")).alias("w")))))
    weights = (_per_post_counts(clean).select(F.explode(pairs).alias("p"))
               .groupBy(F.col("p.a").alias("hashtag_a"), F.col("p.b").alias("hashtag_b"))
               .agg(F.sum("p.w").alias("weight")))
    order = [F.desc("weight"), F.asc("hashtag_a"), F.asc("hashtag_b")]
    top = weights.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "hashtag_a", "hashtag_b", "weight"))


def top_hashtag_labels(clean: DataFrame, n: int) -> list[str]:
    """The n most used tags (ties by name), sorted by name.  Bounded by n."""
    counts = (clean.select(F.explode("hashtags").alias("t")).where(F.col("t").isNotNull())
              .groupBy("t").count().orderBy(F.desc("count"), "t").limit(n))
    return sorted(r["t"] for r in counts.collect())


def cohashtag_matrix(clean: DataFrame, n: int = 20, scope: str = "post",
                     labels: list[str] | None = None) -> DataFrame:
    """A zero-filled square table over ``labels`` (default: the n most used
    tags), with labels in sorted order and a ``hashtag`` label column."""
    labels = sorted(labels) if labels is not None else top_hashtag_labels(clean, n)
    # Only the labels' tags are paired.
    labelled = clean.withColumn("hashtags", F.filter("hashtags", lambda tag: tag.isin(labels)))
    weights = cohashtag_pairs(labelled, scope)
    grid = F.broadcast(clean.sparkSession.createDataFrame([(x,) for x in labels], "hashtag string"))
    wide = weights.groupBy(F.col("hashtag_a").alias("hashtag")).pivot("hashtag_b", labels).agg(F.sum("weight"))
    out = grid.join(wide, "hashtag", "left")
    names = {x: "`" + x.replace("`", "``") + "`" for x in labels}
    return out.select("hashtag", *[F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(x)
                                   for x, name in names.items()]).orderBy("hashtag")


def cohashtag_matrices(clean: DataFrame, corpus: list[str], n: int = 20) -> DataFrame:
    """(corpus..., hashtag, weights): for each corpus the square table over its n most used tags, a row for
    each tag with the weights of all of them, zeros included, in the order of their names."""
    used = clean.select(*corpus, F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    order = Window.partitionBy(*corpus).orderBy(F.desc("count"), "hashtag")
    labels = (used.groupBy(*corpus, "hashtag").count().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n)
              .groupBy(*corpus).agg(F.array_sort(F.collect_list("hashtag")).alias("labels")))
    # One row for each corpus: joined by shuffling, all posts of a corpus would meet in one task.
    labels = F.broadcast(labels)
    # Only the labels' tags are paired.
    labelled = clean.select(*corpus, "hashtags").join(labels, corpus).withColumn(
        "hashtags", F.filter("hashtags", lambda tag: F.array_contains("labels", tag)))
    found = (cohashtag_pairs(labelled, corpus=corpus).groupBy(*corpus, F.col("hashtag_a").alias("hashtag"))
             .agg(F.map_from_entries(F.collect_list(F.struct("hashtag_b", "weight"))).alias("found")))
    weights = F.map_from_arrays("labels", F.transform("labels", lambda tag: F.coalesce(
        F.element_at("found", tag), F.lit(0).cast("bigint"))))
    return found.join(labels, corpus).select(*corpus, "hashtag", weights.alias("weights"))


COHASHTAG_PAIRS_SQL = POSTS_CTE + """
, numbered as (select *, row_number() over () as row_key from timed),
occ as (select row_key, '#' || lower(u.tag.text) as hashtag
        from numbered n, unnest(n.entities.hashtags) as u(tag) where u.tag.text is not null),
per as (select row_key, hashtag, count(*) as n from occ group by 1, 2)
select a.hashtag as hashtag_a, b.hashtag as hashtag_b, cast(sum(a.n * b.n) as bigint) as weight
from per a join per b on a.row_key = b.row_key group by 1, 2
"""

COHASHTAG_OCCURRENCE_PAIRS_SQL = HASHTAG_OCCURRENCES_CTE + """
select hashtag as hashtag_a, hashtag as hashtag_b, count(*) as weight from tag_occ group by 1
"""

COHASHTAG_TOP_PAIRS_SQL = POSTS_CTE + """
, numbered as (select *, row_number() over () as row_key from timed),
occ as (select row_key, '#' || lower(u.tag.text) as hashtag
        from numbered n, unnest(n.entities.hashtags) as u(tag) where u.tag.text is not null),
per as (select row_key, hashtag, count(*) as n from occ group by 1, 2),
w as (select a.hashtag as hashtag_a, b.hashtag as hashtag_b, cast(sum(a.n * b.n) as bigint) as weight
      from per a join per b on a.row_key = b.row_key and a.hashtag < b.hashtag group by 1, 2)
select rank::int as rank, hashtag_a, hashtag_b, weight from (
  select *, row_number() over (order by weight desc, hashtag_a, hashtag_b) as rank from w)
where rank <= 50
"""
