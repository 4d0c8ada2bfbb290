"""Flattening of the nested parts of a status: entities, reply target,
language, place, author and quoted post."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postgrain.functions.time import parse_post_time

# Prefixes of the web addresses built for posts and accounts.
POST_URL_PREFIX = "https://twitter.com/i/web/status/"
PROFILE_URL_PREFIX = "https://twitter.com/"

# Language codes with a label of their own; every other code is "other".
# Spanish is tested as "sp", so the ISO code "es" maps to "other".
LANGUAGE_LABELS = {"en": "english", "sp": "spanish"}
OTHER_LANGUAGE = "other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_hashtags(entities: str | Column = "entities") -> Column:
    """``#`` + lower-cased text per hashtag entity, in order, repeats kept.
    A null text gives a null element; null entities give an empty array."""
    tags = _col(entities).getField("hashtags")
    return F.coalesce(
        F.transform(tags, lambda h: F.concat(F.lit("#"), F.lower(h.getField("text")))),
        F.array().cast("array<string>"))


def entity_mentions(entities: str | Column = "entities") -> Column:
    """``@`` + lower-cased screen name per mention, in order, repeats kept."""
    names = _col(entities).getField("user_mentions")
    return F.coalesce(
        F.transform(names, lambda m: F.concat(F.lit("@"), F.lower(m.getField("screen_name")))),
        F.array().cast("array<string>"))


def reply_target(name: str | Column = "in_reply_to_screen_name") -> Column:
    """``@`` + the replied-to name as written, or an empty string."""
    return F.coalesce(F.concat(F.lit("@"), _col(name)), F.lit(""))


def language_label(lang: str | Column = "lang", labels: dict[str, str] | None = None,
                   other: str = OTHER_LANGUAGE) -> Column:
    labels = LANGUAGE_LABELS if labels is None else labels
    c = _col(lang)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def geo_point(coordinates: str | Column = "coordinates") -> dict[str, Column]:
    """Longitude and latitude of a point stored longitude first."""
    arr = _col(coordinates).getField("coordinates")
    return {"lon": F.get(arr, 0), "lat": F.get(arr, 1)}


def post_url(id_col: str | Column = "id") -> Column:
    return F.concat(F.lit(POST_URL_PREFIX), _col(id_col))


def profile_link(name: str | Column) -> Column:
    return F.concat(F.lit(PROFILE_URL_PREFIX), _col(name))


def place_fields(place: str | Column = "place") -> dict[str, Column]:
    p = _col(place)
    return {
        "country": p.getField("country_code"),
        "city_state": p.getField("full_name"),
        "city": p.getField("name"),
    }


def author_name(user: str | Column = "user") -> Column:
    """The author's screen name, lower-cased."""
    return F.lower(_col(user).getField("screen_name"))


def author_fields(user: str | Column = "user") -> dict[str, Column]:
    """The author snapshot: lower-cased name, three counts defaulting to 0,
    location and account creation time."""
    u = _col(user)
    return {
        "user_screen_name": author_name(u),
        "user_followers_count": F.coalesce(u.getField("followers_count"), F.lit(0).cast("bigint")),
        "user_friends_count": F.coalesce(u.getField("friends_count"), F.lit(0).cast("bigint")),
        "user_statuses_count": F.coalesce(u.getField("statuses_count"), F.lit(0).cast("bigint")),
        "user_location": u.getField("location"),
        "user_ts": parse_post_time(u.getField("created_at")),
    }


def quoted_fields(quoted: str | Column = "quoted_status") -> dict[str, Column]:
    """The quoted post: presence flag, its retweet count, its author's name
    (case kept), counts and location; missing values stay null."""
    q = _col(quoted)
    qu = q.getField("user")
    return {
        "retweeted_dummy": q.isNotNull(),
        "retweeted_retweet_count": q.getField("retweet_count"),
        "retweeted_user_screen_name": qu.getField("screen_name"),
        "retweeted_user_followers_count": qu.getField("followers_count"),
        "retweeted_user_friends_count": qu.getField("friends_count"),
        "retweeted_user_statuses_count": qu.getField("statuses_count"),
        "retweeted_user_location": qu.getField("location"),
    }


def flag(c: str | Column) -> Column:
    """A stored flag as a boolean where a missing flag means false."""
    return F.coalesce(_col(c).cast("string").try_cast("boolean"), F.lit(False))


def hashtag_counts(tags: str | Column = "hashtags") -> Column:
    """Per post, one ``struct(hashtag, n)`` per distinct non-null tag, where n
    counts its occurrences in the list.  Collapsing repeats inside the row
    keeps later shuffles at one row per (post, tag)."""
    t = F.filter(_col(tags), lambda x: x.isNotNull())
    return F.transform(
        F.array_distinct(t),
        lambda h: F.struct(h.alias("hashtag"),
                           F.size(F.filter(t, lambda x: x == h)).cast("bigint").alias("n")))
