"""Engagement and posting-pattern aggregates over valid posts.

These read the post rows (raw rows with a valid id) with their post time, so
they see raw fields the clean table drops, such as the language code and the
fetch time.  All are single ``groupBy`` aggregations with map-side partial
aggregation; windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.functions import time as TM
from postgrain.operators.clean import posts, with_post_time
from postgrain.operators.common_sql import HASHTAG_OCCURRENCES_CTE, POSTS_CTE

def _zero():
    return F.lit(0).cast("bigint")


def _sum0(c: str):
    return F.coalesce(F.sum(F.coalesce(F.col(c), _zero())), _zero())


def timed_posts(raw: DataFrame, zone: str = TM.LOCAL_ZONE) -> DataFrame:
    """Valid post rows with ts, ts_local and the local date."""
    return with_post_time(posts(raw), zone).withColumn("date", F.to_date("ts_local"))


def tag_occurrences(timed: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with non-null text, other columns kept."""
    return (timed.withColumn("hashtag", F.explode(E.entity_hashtags("entities")))
            .where(F.col("hashtag").isNotNull()))


def author_engagement(timed: DataFrame) -> DataFrame:
    return (timed.withColumn("user", E.author_name("user")).where(F.col("user").isNotNull())
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("posts"), _sum0("retweet_count").alias("retweets"),
                 _sum0("favorite_count").alias("favorites"))
            .withColumn("avg_retweets", F.col("retweets") / F.col("posts")))


def hourly_weekday_activity(timed: DataFrame) -> DataFrame:
    return (timed.where(F.col("ts").isNotNull())
            .groupBy(F.weekday("ts_local").alias("weekday_num"), F.hour("ts_local").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), _sum0("retweet_count").alias("retweets")))


def language_mix_daily(timed: DataFrame) -> DataFrame:
    """Posts per local date and stored language code, with each code's share
    of the date.  The window runs over the aggregated rows of one date."""
    per = (timed.where(F.col("ts").isNotNull()).groupBy("date", "lang")
           .agg(F.count(F.lit(1)).alias("posts")))
    return per.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("date")))


def country_activity(timed: DataFrame) -> DataFrame:
    c = timed.where(F.col("place.country_code").isNotNull())
    return (c.groupBy(F.col("place.country_code").alias("country"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct(E.author_name("user")).alias("authors"),
                 _sum0("retweet_count").alias("retweets")))


def hashtag_daily_counts(timed: DataFrame) -> DataFrame:
    """Per local date and tag: occurrences and posts carrying it."""
    per_post = (timed.where(F.col("ts").isNotNull())
                .select("date", F.explode(E.hashtag_counts(E.entity_hashtags("entities"))).alias("h")))
    return (per_post.groupBy("date", F.col("h.hashtag").alias("hashtag"))
            .agg(F.sum("h.n").alias("occurrences"), F.count(F.lit(1)).alias("posts")))


def top_hashtags_per_month(timed: DataFrame, k: int = 10) -> DataFrame:
    """The k most used tags of each local month.  The rank filter lets Spark
    keep only k rows per month in each task before the window's shuffle."""
    occ = (tag_occurrences(timed.where(F.col("ts").isNotNull()))
           .groupBy(TM.month_start("date").alias("month"), "hashtag")
           .agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("month").orderBy(F.desc("occurrences"), F.asc("hashtag"))
    return (occ.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "hashtag", "occurrences"))


def hashtag_author_reach(timed: DataFrame) -> DataFrame:
    per_post = timed.select(E.author_name("user").alias("author"),
                            F.explode(E.hashtag_counts(E.entity_hashtags("entities"))).alias("h"))
    return (per_post.groupBy(F.col("h.hashtag").alias("hashtag"))
            .agg(F.sum("h.n").alias("occurrences"), F.count(F.lit(1)).alias("posts"),
                 F.countDistinct("author").alias("authors")))


def latest_profile_snapshots(timed: DataFrame) -> DataFrame:
    """Each author's counts from the most recently fetched post; among rows
    fetched at the same time, the largest followers, friends, statuses
    (nulls lowest).  Struct ordering compares field by field, nulls first,
    so one ``max`` picks the snapshot."""
    snap = F.struct(F.col("fetched_at").alias("as_of"),
                    F.col("user.followers_count").alias("followers"),
                    F.col("user.friends_count").alias("friends"),
                    F.col("user.statuses_count").alias("statuses"))
    return (timed.withColumn("u", E.author_name("user")).where(F.col("u").isNotNull())
            .groupBy(F.col("u").alias("user")).agg(F.max(snap).alias("s"))
            .select("user", "s.as_of", "s.followers", "s.friends", "s.statuses"))


def follower_growth(rows: DataFrame, zone: str = TM.LOCAL_ZONE) -> DataFrame:
    """Per author and local month of fetching, the followers last seen and the change since the
    author's previous month with posts (null in the first)."""
    seen = rows.select(E.author_name("user").alias("user"), "fetched_at", F.col("user.followers_count").alias("followers"))
    months = (seen.where(F.col("user").isNotNull() & F.col("followers").isNotNull())
              .groupBy("user", F.trunc(TM.local_time("fetched_at", zone), "month").alias("month"))
              .agg(F.max(F.struct("fetched_at", "followers"))["followers"].alias("followers")))
    before = F.lag("followers").over(Window.partitionBy("user").orderBy("month"))
    return months.withColumn("change", F.col("followers") - before)


def late_arrivals(timed: DataFrame) -> DataFrame:
    """Per local month of posting: posts fetched more than 7 and 90 days late,
    and the largest lag in days."""
    lag_days = (F.unix_micros("fetched_at") - F.unix_micros("ts")) / F.lit(86_400_000_000.0)
    t = timed.where(F.col("ts").isNotNull()).withColumn("lag_days", lag_days)
    return (t.groupBy(TM.month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("lag_days") > 7, 1)).alias("late_7d"),
                 F.count(F.when(F.col("lag_days") > 90, 1)).alias("late_90d"),
                 F.max("lag_days").alias("max_lag_days")))


AUTHOR_ENGAGEMENT_SQL = POSTS_CTE + """
select lower(user.screen_name) as "user", count(*) as posts,
  cast(sum(coalesce(retweet_count, 0)) as bigint) as retweets,
  cast(sum(coalesce(favorite_count, 0)) as bigint) as favorites,
  sum(coalesce(retweet_count, 0)) / count(*) as avg_retweets
from timed where user.screen_name is not null group by 1
"""

HOURLY_WEEKDAY_ACTIVITY_SQL = POSTS_CTE + """
select (isodow(ts_local) - 1)::int as weekday_num, hour(ts_local)::int as hour, count(*) as posts,
  cast(sum(coalesce(retweet_count, 0)) as bigint) as retweets
from timed where ts is not null group by 1, 2
"""

LANGUAGE_MIX_DAILY_SQL = POSTS_CTE + """
select date, lang, posts, posts / sum(posts) over (partition by date) as share
from (select cast(ts_local as date) as date, lang, count(*) as posts from timed where ts is not null group by 1, 2)
"""

COUNTRY_ACTIVITY_SQL = POSTS_CTE + """
select place.country_code as country, count(*) as posts, count(distinct lower(user.screen_name)) as authors,
  cast(sum(coalesce(retweet_count, 0)) as bigint) as retweets
from timed where place.country_code is not null group by 1
"""

HASHTAG_DAILY_COUNTS_SQL = POSTS_CTE + """
, numbered as (select *, row_number() over () as row_key from timed where ts is not null),
occ as (select row_key, cast(ts_local as date) as date, '#' || lower(u.tag.text) as hashtag
        from numbered n, unnest(n.entities.hashtags) as u(tag) where u.tag.text is not null)
select date, hashtag, count(*) as occurrences, count(distinct row_key) as posts from occ group by 1, 2
"""

TOP_HASHTAGS_PER_MONTH_SQL = HASHTAG_OCCURRENCES_CTE + """
select month, rank::int as rank, hashtag, occurrences from (
  select month, hashtag, occurrences,
    row_number() over (partition by month order by occurrences desc, hashtag) as rank
  from (select date_trunc('month', cast(ts_local as date))::date as month, hashtag, count(*) as occurrences
        from tag_occ where ts is not null group by 1, 2))
where rank <= 10
"""

HASHTAG_AUTHOR_REACH_SQL = POSTS_CTE + """
, numbered as (select *, row_number() over () as row_key from timed),
occ as (select row_key, lower(n.user.screen_name) as author, '#' || lower(u.tag.text) as hashtag
        from numbered n, unnest(n.entities.hashtags) as u(tag) where u.tag.text is not null)
select hashtag, count(*) as occurrences, count(distinct row_key) as posts, count(distinct author) as authors
from occ group by 1
"""

LATEST_PROFILE_SNAPSHOTS_SQL = POSTS_CTE + """
select "user", as_of, followers, friends, statuses from (
  select lower(user.screen_name) as "user", fetched_at as as_of, user.followers_count as followers,
    user.friends_count as friends, user.statuses_count as statuses,
    row_number() over (partition by lower(user.screen_name) order by fetched_at desc,
      user.followers_count desc nulls last, user.friends_count desc nulls last,
      user.statuses_count desc nulls last) as rn
  from timed where user.screen_name is not null)
where rn = 1
"""

LATE_ARRIVALS_SQL = POSTS_CTE + """
select date_trunc('month', cast(ts_local as date))::date as month, count(*) as posts,
  count(*) filter (where epoch_us(fetched_at) - epoch_us(ts) > 7 * 86400000000) as late_7d,
  count(*) filter (where epoch_us(fetched_at) - epoch_us(ts) > 90 * 86400000000) as late_90d,
  max((epoch_us(fetched_at) - epoch_us(ts)) / 86400000000.0) as max_lag_days
from timed where ts is not null group by 1
"""


def hashtag_weekly_trend(timed: DataFrame) -> DataFrame:
    """Per hashtag and US Eastern week (Monday start): occurrences, the
    previous week's occurrences (0 when the tag was not used that week) and
    the growth between them.  The lag window runs over one tag's weekly rows,
    which are at most one per week."""
    weekly = (tag_occurrences(timed.where(F.col("ts").isNotNull()))
              .groupBy("hashtag", F.date_trunc("week", "date").cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("hashtag").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev = F.when(prev_week == F.date_sub("week", 7), F.lag("occurrences").over(w)).otherwise(F.lit(0))
    out = weekly.withColumn("previous_occurrences", prev.cast("bigint"))
    growth = F.when(F.col("previous_occurrences") > 0,
                    F.col("occurrences") / F.col("previous_occurrences") - 1.0)
    return out.withColumn("growth", growth).select("hashtag", "week", "occurrences", "previous_occurrences", "growth")


def top_posts_per_day(timed: DataFrame, k: int = 3) -> DataFrame:
    """The k most retweeted posts of each US Eastern date (ties by id), with
    author and engagement.  A post fetched several times counts once, with
    the highest counts seen.  The rank filter keeps k rows per date in each
    task before the shuffle."""
    per_post = (timed.where(F.col("ts").isNotNull())
                .groupBy("date", "id")
                .agg(F.max(E.author_name("user")).alias("user"),
                     F.max(F.coalesce("retweet_count", _zero())).alias("retweets"),
                     F.max(F.coalesce("favorite_count", _zero())).alias("favorites")))
    w = Window.partitionBy("date").orderBy(F.desc("retweets"), F.asc("id"))
    return (per_post.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "id", "user", "retweets", "favorites"))


HASHTAG_WEEKLY_TREND_SQL = HASHTAG_OCCURRENCES_CTE + """
, weekly as (select hashtag, date_trunc('week', cast(ts_local as date))::date as week, count(*) as occurrences
             from tag_occ where ts is not null group by 1, 2)
select w.hashtag, w.week, w.occurrences, coalesce(p.occurrences, 0) as previous_occurrences,
  case when p.occurrences > 0 then w.occurrences / p.occurrences - 1.0 end as growth
from weekly w left join weekly p on p.hashtag = w.hashtag and p.week = w.week - interval 7 day
"""

TOP_POSTS_PER_DAY_SQL = POSTS_CTE + """
, per_post as (select cast(ts_local as date) as date, id, max(lower(user.screen_name)) as "user",
    max(coalesce(retweet_count, 0)) as retweets, max(coalesce(favorite_count, 0)) as favorites
  from timed where ts is not null group by 1, 2)
select date, rank::int as rank, id, "user", retweets, favorites from (
  select *, row_number() over (partition by date order by retweets desc, id) as rank from per_post)
where rank <= 3
"""

FOLLOWER_GROWTH_SQL = POSTS_CTE + """
, seen as (select lower("user".screen_name) as "user", fetched_at, "user".followers_count as followers,
    date_trunc('month', timezone('America/New_York', timezone('UTC', fetched_at::timestamp)))::date as month from posts
  where "user".screen_name is not null and "user".followers_count is not null),
months as (select "user", month, arg_max(followers, (fetched_at, followers)) as followers from seen group by all)
select "user", month, followers, followers - lag(followers) over (partition by "user" order by month) as change from months
"""
