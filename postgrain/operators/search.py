"""Searches over the stored archive.

A search is ``(search_id, keyword, keyword_type, start, end)``: an account, a
hashtag or ``_``-joined words, over the period ``[start, end)``.  Searches run
as equi-joins, never as a cross product of posts and searches:

* account: the lower-cased author name joined to the normalised keyword;
* hashtag: the post's distinct lower-cased tags joined to the keyword;
* query: the post's distinct tokens joined to the search's words, then the
  matched words are counted per (search, post row) and compared with the
  number of words;
* period: the search is split into its days (``search_days``) and joined to
  the post's UTC calendar date, which is the same as
  ``start 00:00 UTC <= ts < end 00:00 UTC``.

Search tables are usually small, and Spark broadcasts a side only when its
measured size is below the broadcast threshold; otherwise the joins shuffle,
and adaptive execution splits a hot key such as a very active account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.operators.common_sql import POSTS_CTE

SEARCH_URL_PREFIX = "https://twitter.com/search?f=tweets&vertical=default&q="


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def normalized_keyword(keyword: str | Column = "keyword") -> Column:
    """Lower-cased, every ``#`` removed, surrounding white space trimmed."""
    k = F.col(keyword) if isinstance(keyword, str) else keyword
    return trimmed(F.replace(F.lower(k), F.lit("#"), F.lit("")))


def query_words(keyword: str | Column = "keyword") -> Column:
    """The distinct non-empty words of a query keyword (split on ``_``)."""
    words = F.transform(F.split(normalized_keyword(keyword), "_"), trimmed)
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def text_tokens(text: str | Column = "full_text") -> Column:
    """Lower-cased text split on runs of characters that are not letters or digits."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def utc_date(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), t))


def _days(searches: DataFrame, *keep: str) -> DataFrame:
    s = searches.where(F.col("start") < F.col("end"))
    return (s.select("search_id", *keep, F.explode(F.sequence("start", F.date_sub("end", 1))).alias("since"))
            .withColumn("until", F.date_add("since", 1)))


def search_days(searches: DataFrame) -> DataFrame:
    """One ``[since, until)`` window per day of each search period."""
    return _days(searches).select("search_id", "since", "until")


def search_urls(searches: DataFrame) -> DataFrame:
    """One search-page address per search and day; unknown types give a null url."""
    kw = F.replace(F.lower("keyword"), F.lit("#"), F.lit(""))
    days = _days(searches.withColumns({"keyword": kw, "keyword_type": F.lower("keyword_type")}),
                 "keyword", "keyword_type")
    # Search-page address: prefix, the typed keyword, then the day window.
    suffix = F.concat(F.lit("%20since%3A"), F.date_format("since", "yyyy-MM-dd"),
                      F.lit("%20until%3A"), F.date_format("until", "yyyy-MM-dd"), F.lit("&src=typed_query"))
    kt = F.col("keyword_type")
    body = (F.when(kt == "account", F.concat(F.lit("(from%3A"), "keyword", F.lit(")")))
            .when(kt == "hashtag", F.concat(F.lit("(%23"), "keyword", F.lit(")")))
            .when(kt == "query", F.replace("keyword", F.lit("_"), F.lit("%20"))))
    url = F.when(body.isNotNull(), F.concat(F.lit(SEARCH_URL_PREFIX), body, suffix))
    return days.select("search_id", "since", "until", "keyword", "keyword_type", url.alias("url"))


def _typed(searches: DataFrame, kind: str) -> DataFrame:
    return searches.where(F.lower("keyword_type") == kind)


_ROW_FIELDS = ["id", "ts", "retweet_count", "favorite_count"]


def _with_row_key(posts_df: DataFrame) -> DataFrame:
    # A key per post row: repeated rows are separate matches.  It is computed
    # in the same stage as the explode that uses it.
    return posts_df.withColumn("_row", F.monotonically_increasing_id())


def account_matches(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    """(search_id, post row) for account searches: author name equals the keyword."""
    s = _typed(searches, "account").select("search_id", normalized_keyword().alias("k"))
    p = posts_df.select(*_ROW_FIELDS, E.author_name("user").alias("k")).where(F.col("k").isNotNull())
    return p.join(s, "k").select("search_id", *_ROW_FIELDS)


def hashtag_matches(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    """(search_id, post row) for hashtag searches: some entity tag equals the keyword."""
    s = _typed(searches, "hashtag").select("search_id", normalized_keyword().alias("k"))
    tags = F.array_distinct(F.transform("entities.hashtags", lambda h: F.lower(h.getField("text"))))
    p = posts_df.select(*_ROW_FIELDS, F.explode(tags).alias("k")).where(F.col("k").isNotNull())
    return p.join(s, "k").select("search_id", *_ROW_FIELDS)


def query_search_words(searches: DataFrame) -> DataFrame:
    """(search_id, n_words, token): each word of the query searches, with how many words its search has."""
    s = _typed(searches, "query").select("search_id", query_words().alias("words"))
    return s.where(F.size("words") > 0).select("search_id", F.size("words").alias("n_words"),
                                               F.explode("words").alias("token"))


def query_matches(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    """(search_id, post row) for query searches: every word is a token of the text."""
    s = query_search_words(searches)
    p = _with_row_key(posts_df).select("_row", *_ROW_FIELDS,
                                       F.explode(F.array_distinct(text_tokens("full_text"))).alias("token"))
    hits = p.join(s, "token").groupBy("search_id", "_row", "n_words", *_ROW_FIELDS).agg(
        F.count(F.lit(1)).alias("hits"))
    return hits.where(F.col("hits") == F.col("n_words")).select("search_id", *_ROW_FIELDS)


def period_matches(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    """(search_id, post row) for posts whose time falls in the search period.
    Posts may bring their UTC day as ``d``, so that a table stored by day is read in part."""
    days = search_days(searches).select("search_id", F.col("since").alias("d"))
    p = posts_df if "d" in posts_df.columns else posts_df.withColumn("d", utc_date("ts"))
    p = p.select(*_ROW_FIELDS, "d").where(F.col("d").isNotNull())
    return p.join(days, "d").select("search_id", *_ROW_FIELDS)


def count_rows(matches: DataFrame) -> DataFrame:
    return matches.groupBy("search_id", "id").agg(F.count(F.lit(1)).alias("rows"))


def search_account(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    return count_rows(account_matches(searches, posts_df.withColumn("ts", F.lit(None).cast("timestamp"))))


def search_hashtag(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    return count_rows(hashtag_matches(searches, posts_df.withColumn("ts", F.lit(None).cast("timestamp"))))


def search_query(searches: DataFrame, posts_df: DataFrame) -> DataFrame:
    return count_rows(query_matches(searches, posts_df.withColumn("ts", F.lit(None).cast("timestamp"))))


def search_period(searches: DataFrame, timed: DataFrame) -> DataFrame:
    """Ids of valid posts are 64-bit numbers, and move as such: as text they take several times the space
    in every match that is shuffled and counted."""
    numbered = timed.withColumn("id", F.col("id").cast("bigint"))
    return count_rows(period_matches(searches, numbered)).withColumn("id", F.col("id").cast("string"))


def matching_rows(searches: DataFrame, timed: DataFrame) -> DataFrame:
    """Every (search, post row) where the post matches the search's type and
    its time lies in the search period; start >= end matches nothing."""
    valid = searches.where(F.col("start") < F.col("end"))
    # Posts outside all periods are left out before their text is read.
    span = F.broadcast(valid.agg(F.min("start").alias("_start"), F.max("end").alias("_end")))  # one row
    day = utc_date("ts")
    in_period = timed.crossJoin(span).where((day >= F.col("_start")) & (day < F.col("_end"))).drop("_start", "_end")
    rows = (account_matches(valid, in_period)
            .unionByName(hashtag_matches(valid, in_period))
            .unionByName(query_matches(valid, in_period)))
    bounds = valid.select("search_id", "start", "end")
    d = utc_date("ts")
    return rows.join(bounds, "search_id").where((d >= F.col("start")) & (d < F.col("end"))).drop("start", "end")


def search_matches(searches: DataFrame, timed: DataFrame) -> DataFrame:
    return (matching_rows(searches, timed).groupBy("search_id", "id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts")))


def search_daily_activity(searches: DataFrame, timed: DataFrame, zone: str = "America/New_York") -> DataFrame:
    zero = F.lit(0).cast("bigint")
    m = matching_rows(searches, timed).withColumn("date", F.to_date(F.convert_timezone(None, F.lit(zone), F.col("ts"))))
    return (m.groupBy("search_id", "date")
            .agg(F.coalesce(F.sum(F.coalesce("retweet_count", zero)), zero).alias("retweet_count"),
                 F.coalesce(F.sum(F.coalesce("favorite_count", zero)), zero).alias("favorite_count"),
                 F.count(F.lit(1)).alias("tweets_published")))


SEARCH_DAYS_SQL = """
select search_id, since::date as since, (since + interval 1 day)::date as until
from (select search_id, unnest(generate_series(start, "end" - interval 1 day, interval 1 day)) as since
      from searches where start < "end")
"""

SEARCH_URLS_SQL = """
with s as (select search_id, replace(lower(keyword), '#', '') as keyword, lower(keyword_type) as keyword_type,
                  start, "end" from searches where start < "end"),
d as (select search_id, keyword, keyword_type,
             unnest(generate_series(start, "end" - interval 1 day, interval 1 day))::date as since from s)
select search_id, since, (since + interval 1 day)::date as until, keyword, keyword_type,
  'https://twitter.com/search?f=tweets&vertical=default&q=' ||
  case keyword_type when 'account' then '(from%3A' || keyword || ')'
                    when 'hashtag' then '(%23' || keyword || ')'
                    when 'query' then replace(keyword, '_', '%20') end ||
  '%20since%3A' || strftime(since, '%Y-%m-%d') || '%20until%3A' ||
  strftime(since + interval 1 day, '%Y-%m-%d') || '&src=typed_query' as url
from d
"""

_SEARCH_ROWS_CTE = POSTS_CTE + r"""
, s as (select search_id, trim(replace(lower(keyword), '#', '')) as k, lower(keyword_type) as kt, start, "end"
        from searches),
numbered as (select *, row_number() over () as row_key from timed),
acc as (select s.search_id, p.row_key from s join numbered p on s.kt = 'account' and lower(p.user.screen_name) = s.k),
tag as (select distinct s.search_id, p.row_key from s join
        (select row_key, lower(u.h.text) as t from numbered, unnest(entities.hashtags) as u(h)) p
        on s.kt = 'hashtag' and p.t = s.k),
qw as (select search_id, list_distinct(list_filter(list_transform(string_split(k, '_'), lambda w: trim(w)),
                                                   lambda w: w <> '')) as words from s where kt = 'query'),
qt as (select row_key, list_distinct(list_filter(regexp_split_to_array(lower(full_text), '[^\p{L}\p{N}]+'),
                                                 lambda w: w <> '')) as toks from numbered where full_text is not null),
qry as (select qw.search_id, qt.row_key from qw join qt on len(qw.words) > 0
        and len(list_intersect(qw.words, qt.toks)) = len(qw.words)),
all_rows as (select * from acc union all select * from tag union all select * from qry)
"""

SEARCH_ACCOUNT_SQL = _SEARCH_ROWS_CTE + """
select a.search_id, p.id, count(*) as "rows" from acc a join numbered p using (row_key) group by 1, 2
"""

SEARCH_HASHTAG_SQL = _SEARCH_ROWS_CTE + """
select a.search_id, p.id, count(*) as "rows" from tag a join numbered p using (row_key) group by 1, 2
"""

SEARCH_QUERY_SQL = _SEARCH_ROWS_CTE + """
select a.search_id, p.id, count(*) as "rows" from qry a join numbered p using (row_key) group by 1, 2
"""

SEARCH_PERIOD_SQL = POSTS_CTE + """
select s.search_id, t.id, count(*) as "rows" from searches s join timed t
  on s.start < s."end" and t.ts >= timezone('UTC', s.start::timestamp) and t.ts < timezone('UTC', s."end"::timestamp)
group by 1, 2
"""

SEARCH_MATCHES_SQL = _SEARCH_ROWS_CTE + """
select a.search_id, p.id, count(*) as "rows", min(p.ts) as first_ts
from all_rows a join numbered p using (row_key) join s using (search_id)
where s.start < s."end" and p.ts >= timezone('UTC', s.start::timestamp) and p.ts < timezone('UTC', s."end"::timestamp)
group by 1, 2
"""

SEARCH_DAILY_ACTIVITY_SQL = _SEARCH_ROWS_CTE + """
select a.search_id, cast(p.ts_local as date) as date,
  cast(sum(coalesce(p.retweet_count, 0)) as bigint) as retweet_count,
  cast(sum(coalesce(p.favorite_count, 0)) as bigint) as favorite_count, count(*) as tweets_published
from all_rows a join numbered p using (row_key) join s using (search_id)
where s.start < s."end" and p.ts >= timezone('UTC', s.start::timestamp) and p.ts < timezone('UTC', s."end"::timestamp)
group by 1, 2
"""
