"""From raw statuses to the clean post table.

``posts`` keeps raw rows with a valid id (rewritten as plain digits); the
field operators each derive one group of clean columns; ``clean_posts``
derives all of them in one narrow projection, with no shuffle, and drops the
raw nested columns.  ``quarantine_invalid_posts`` sets aside the rows that
cannot be cleaned, with the first reason each fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.functions import entities as E
from postgrain.functions import text as X
from postgrain.functions import time as TM
from postgrain.functions.ids import valid_id
from postgrain.operators.common_sql import MONTHS_SQL, POSTS_CTE, with_id_check

# Raw columns that the clean table leaves out, when present.
CLEAN_DROPPED_COLUMNS = (
    "contributors", "favorited", "geo", "date_time", "tokenize", "date_weekday_num",
    "in_reply_to_screen_name", "in_reply_to_status_id", "in_reply_to_status_id_str",
    "in_reply_to_user_id", "in_reply_to_user_id_str", "is_quote_status", "lang", "place",
    "possibly_sensitive", "quoted_status_id", "quoted_status_id_str", "retweeted", "source",
    "truncated", "user", "entities", "extended_entities", "coordinates", "id_str",
)


def posts(raw: DataFrame) -> DataFrame:
    """Raw rows whose id is valid, with the id rewritten; repeats kept."""
    return raw.withColumn("id", valid_id("id")).where(F.col("id").isNotNull())


def valid_ids(raw: DataFrame) -> DataFrame:
    """id (rewritten), raw_id (as stored), fetched_at and batch_id of every valid row."""
    return (raw.select(valid_id("id").alias("id"), F.col("id").alias("raw_id"), "fetched_at", "batch_id")
            .where(F.col("id").isNotNull()))


def with_post_time(df: DataFrame, zone: str = TM.LOCAL_ZONE) -> DataFrame:
    """Adds ts (the post instant) and ts_local (its wall clock in ``zone``)."""
    return (df.withColumn("ts", TM.parse_post_time("created_at"))
              .withColumn("ts_local", TM.local_time("ts", zone)))


def post_calendar(posts_df: DataFrame, zone: str = TM.LOCAL_ZONE) -> DataFrame:
    t = with_post_time(posts_df.select("id", "created_at"), zone)
    return t.withColumns(TM.calendar_fields("ts_local"))


def post_flags(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", E.flag("is_quote_status").alias("is_quote"),
                           E.flag("truncated").alias("is_truncated"))


def geo_point(posts_df: DataFrame) -> DataFrame:
    g = E.geo_point("coordinates")
    return posts_df.select("id", g["lon"].alias("lon"), g["lat"].alias("lat"))


def post_url(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", E.post_url("id").alias("url"))


def entity_hashtags(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", E.entity_hashtags("entities").alias("hashtags"))


def entity_mentions(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", E.entity_mentions("entities").alias("user_mentions"))


def reply_target(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", E.reply_target("in_reply_to_screen_name").alias("reply_to_user"))


def language_label(posts_df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    return posts_df.select("id", "lang", E.language_label("lang", labels).alias("label"))


def place_fields(posts_df: DataFrame) -> DataFrame:
    p = E.place_fields("place")
    return posts_df.select("id", *[c.alias(n) for n, c in p.items()])


def author_fields(posts_df: DataFrame) -> DataFrame:
    a = E.author_fields("user")
    return posts_df.select("id", *[c.alias(n) for n, c in a.items()])


def quoted_fields(posts_df: DataFrame) -> DataFrame:
    q = E.quoted_fields("quoted_status")
    order = ["retweeted_dummy", "retweeted_retweet_count", "retweeted_user_screen_name",
             "retweeted_user_followers_count", "retweeted_user_friends_count",
             "retweeted_user_statuses_count", "retweeted_user_location"]
    return posts_df.select("id", *[q[n].alias(n) for n in order])


def tokenize_text(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", X.tokenize_text("full_text").alias("tokens"))


def fold_ascii(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("id", X.fold_tokens(X.tokenize_text("full_text")).alias("tokens"))


def clean_text(posts_df: DataFrame, stop_words=None, extra_stop_words=()) -> DataFrame:
    return posts_df.select("id", "full_text",
                           X.clean_text("full_text", stop_words, extra_stop_words).alias("text_clean"))


def clean_posts(raw: DataFrame, zone: str = TM.LOCAL_ZONE, language_labels: dict[str, str] | None = None,
                stop_words=None, extra_stop_words=()) -> DataFrame:
    """The one clean table that feeds every report.

    Keeps rows with a valid id, derives local calendar fields, flags, point,
    url, entity lists, reply target, place, author and quoted-post columns and
    the cleaned text, then drops the raw nested columns.  Extra input
    columns (such as fetched_at and batch_id) pass through.  The language
    label is computed by ``language_label`` but, as in the clean table's
    layout, not kept.  One projection: no exchange.
    """
    df = with_post_time(posts(raw), zone)
    derived = {}
    derived.update(TM.calendar_fields("ts_local"))
    derived["is_quote"] = E.flag("is_quote_status")
    derived["is_truncated"] = E.flag("truncated")
    derived.update(E.geo_point("coordinates"))
    derived["url"] = E.post_url("id")
    derived["hashtags"] = E.entity_hashtags("entities")
    derived["user_mentions"] = E.entity_mentions("entities")
    derived["reply_to_user"] = E.reply_target("in_reply_to_screen_name")
    derived.update(E.place_fields("place"))
    derived.update(E.author_fields("user"))
    q = E.quoted_fields("quoted_status")
    for name in ["retweeted_dummy", "retweeted_user_screen_name", "retweeted_retweet_count",
                 "retweeted_user_followers_count", "retweeted_user_friends_count",
                 "retweeted_user_statuses_count", "retweeted_user_location"]:
        derived[name] = q[name]
    derived["text_clean"] = X.clean_text("full_text", stop_words, extra_stop_words)
    out = df.withColumns(derived)
    return out.drop(*[c for c in CLEAN_DROPPED_COLUMNS if c in out.columns])


QUARANTINE_REASONS = ("invalid_id", "no_entities", "bad_time")


def quarantine_invalid_posts(raw: DataFrame) -> DataFrame:
    """Rows that cannot be cleaned, each with the first reason it fails:
    ``invalid_id``, then ``no_entities``, then ``bad_time``."""
    reason = (F.when(valid_id("id").isNull(), "invalid_id")
              .when(F.col("entities").isNull(), "no_entities")
              .when(TM.parse_post_time("created_at").isNull(), "bad_time"))
    return (raw.select(F.col("id").alias("raw_id"), "fetched_at", "batch_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Raw rows whose entities record is present, unchanged."""
    return raw.where(F.col("entities").isNotNull())


VALID_IDS_SQL = with_id_check(r"""
select cast(cast(d as bigint) as varchar) as id, id as raw_id, fetched_at, batch_id
from (select *, try_cast(id as decimal(38,19)) as d from posts_raw)
where VALID_ID(d, id)
""")

POST_CALENDAR_SQL = POSTS_CTE + f"""
select id, created_at, ts, ts_local, cast(ts_local as date) as date, year(ts_local)::int as year,
  month(ts_local)::int as month_number, {MONTHS_SQL}[month(ts_local)] as month_name,
  day(ts_local)::int as day, (isodow(ts_local) - 1)::int as weekday_num,
  dayname(ts_local) as date_weekday, strftime(ts_local, '%H:%M:%S') as time, hour(ts_local)::int as hour
from timed
"""

POST_FLAGS_SQL = POSTS_CTE + """
select id, coalesce(is_quote_status, false) as is_quote, coalesce(truncated, false) as is_truncated from timed
"""

GEO_POINT_SQL = POSTS_CTE + """
select id, coordinates.coordinates[1] as lon, coordinates.coordinates[2] as lat from timed
"""

POST_URL_SQL = POSTS_CTE + """
select id, 'https://twitter.com/i/web/status/' || id as url from timed
"""

ENTITY_HASHTAGS_SQL = POSTS_CTE + """
select id, coalesce(list_transform(entities.hashtags, lambda h: '#' || lower(h.text)), []::varchar[]) as hashtags
from timed
"""

ENTITY_MENTIONS_SQL = POSTS_CTE + """
select id, coalesce(list_transform(entities.user_mentions, lambda m: '@' || lower(m.screen_name)), []::varchar[])
  as user_mentions
from timed
"""

REPLY_TARGET_SQL = POSTS_CTE + """
select id, coalesce('@' || in_reply_to_screen_name, '') as reply_to_user from timed
"""

LANGUAGE_LABEL_SQL = POSTS_CTE + """
select id, lang, case when lang = 'en' then 'english' when lang = 'sp' then 'spanish' else 'other' end as label
from timed
"""

PLACE_FIELDS_SQL = POSTS_CTE + """
select id, place.country_code as country, place.full_name as city_state, place.name as city from timed
"""

AUTHOR_FIELDS_SQL = POSTS_CTE + r"""
select id, lower(user.screen_name) as user_screen_name,
  coalesce(user.followers_count, 0) as user_followers_count,
  coalesce(user.friends_count, 0) as user_friends_count,
  coalesce(user.statuses_count, 0) as user_statuses_count,
  user.location as user_location,
  case
    when regexp_full_match(user.created_at, '[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
      then try_strptime(substr(user.created_at, 5), '%b %d %H:%M:%S %z %Y')
    when regexp_full_match(user.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
      then try_cast(case when regexp_matches(user.created_at, '(Z|[+-]\d{2}:\d{2})$') then user.created_at
                    else user.created_at || 'Z' end as timestamptz)
  end as user_ts
from timed
"""

QUOTED_FIELDS_SQL = POSTS_CTE + """
select id, quoted_status is not null as retweeted_dummy,
  quoted_status.retweet_count as retweeted_retweet_count,
  quoted_status.user.screen_name as retweeted_user_screen_name,
  quoted_status.user.followers_count as retweeted_user_followers_count,
  quoted_status.user.friends_count as retweeted_user_friends_count,
  quoted_status.user.statuses_count as retweeted_user_statuses_count,
  quoted_status.user.location as retweeted_user_location
from timed
"""

QUARANTINE_INVALID_POSTS_SQL = with_id_check(r"""
select id as raw_id, fetched_at, batch_id,
  case
    when not coalesce(VALID_ID(d, id), false)
      then 'invalid_id'
    when entities is null then 'no_entities'
    when not coalesce(
      regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
        and try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') is not null
      or regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
        and try_cast(case when regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') then created_at
                     else created_at || 'Z' end as timestamptz) is not null, false)
      then 'bad_time'
  end as reason
from (select *, try_cast(id as decimal(38,19)) as d from posts_raw)
where reason is not null
""")

DROP_INCOMPLETE_SQL = "select * from posts_raw where entities is not null"
