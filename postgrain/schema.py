"""Declared schemas of raw statuses and the tables around them.

A status carries nested records; their keys are fixed, so they are structs
rather than maps.  Declaring the schema (instead of inferring it per file)
keeps every reader stable when a field is absent from a batch.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORDINATES = T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([T.StructField("screen_name", T.StringType())]))),
])

PLACE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

USER = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

QUOTED_USER = T.StructType([f for f in USER.fields if f.name != "created_at"])

QUOTED_STATUS = T.StructType([
    T.StructField("retweet_count", T.LongType()),
    T.StructField("user", QUOTED_USER),
])

# The fields of one status, in the order the raw tables store them.
RAW_STATUS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("is_quote_status", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("coordinates", COORDINATES),
    T.StructField("entities", ENTITIES),
    T.StructField("place", PLACE),
    T.StructField("user", USER),
    T.StructField("quoted_status", QUOTED_STATUS),
])

RAW_COLUMNS = [f.name for f in RAW_STATUS.fields]
NESTED_COLUMNS = ["coordinates", "entities", "place", "user", "quoted_status"]

# The stored raw archive: a status plus when and in which lookup batch it was fetched.
RAW_ARCHIVE = T.StructType(RAW_STATUS.fields + [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("keyword_type", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
])

ID_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
    T.StructField("logged_at", T.TimestampType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("scroll", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STATUS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
