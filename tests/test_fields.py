"""Ids, times, calendar fields and flattened entities on hand-made rows."""

import datetime as dt


from postgrain.functions import entities as E
from postgrain.functions import time as TM
from postgrain.functions.ids import valid_id
from postgrain.operators import clean as C
from postgrain.schema import RAW_ARCHIVE
from tests.rows import row as _row


def test_valid_id(spark):
    rows = [("1200000000000000001",), ("12.0",), ("1.2e18",), ("junk",), (None,), ("",), ("nan",), ("ID_12",),
            ("12.5",), ("9223372036854775807",), ("9223372036854775808",), ("-7",)]
    df = spark.createDataFrame(rows, "id string")
    got = [r["v"] for r in df.select(valid_id("id").alias("v")).collect()]
    assert got == ["1200000000000000001", "12", "1200000000000000000", None, None, None, None, None,
                   None, "9223372036854775807", None, "-7"]


def _calendar(spark, created):
    df = spark.createDataFrame([(c,) for c in created], "created_at string")
    t = df.select(TM.parse_post_time("created_at").alias("ts"))
    t = t.withColumn("ts_local", TM.local_time("ts"))
    return t.withColumns(TM.calendar_fields("ts_local")).collect()


def test_local_calendar_fields(spark):
    r = _calendar(spark, ["Mon Jan 01 04:59:59 +0000 2024"])[0]
    assert r["ts_local"] == dt.datetime(2023, 12, 31, 23, 59, 59)
    assert (r["month_name"], r["weekday_num"], r["date_weekday"], r["time"], r["hour"]) == ("DEC", 6, "Sunday",
                                                                                            "23:59:59", 23)
    assert r["date"] == dt.date(2023, 12, 31) and r["year"] == 2023 and r["day"] == 31


def test_clock_changes(spark):
    rows = _calendar(spark, ["Sun Mar 10 06:59:59 +0000 2024", "Sun Mar 10 07:00:00 +0000 2024",
                             "2024-11-03T05:30:00Z", "2024-11-03T06:30:00.000Z"])
    assert [r["time"] for r in rows] == ["01:59:59", "03:00:00", "01:30:00", "01:30:00"]


def test_bad_times_are_null(spark):
    rows = _calendar(spark, ["0000-00-00 00:00:00", "junk", None, "", "Wed Oct 10 20:19:24 +0100 2018"])
    assert all(r["ts"] is None and r["date"] is None for r in rows[:4])
    assert rows[4]["ts_local"] == dt.datetime(2018, 10, 10, 15, 19, 24)


def test_language_labels(spark):
    df = spark.createDataFrame([("en",), ("sp",), ("es",), (None,), ("EN",)], "lang string")
    got = [r[0] for r in df.select(E.language_label("lang")).collect()]
    assert got == ["english", "spanish", "other", "other", "other"]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_ARCHIVE)


def test_clean_posts_keeps_odd_row(spark):
    raw = _raw(spark, [_row("12.0", created_at="junk", full_text=None, user=None),
                       _row("junk"),
                       _row("5", entities={"hashtags": [{"text": "Cats"}, {"text": None}, {"text": "cats"}],
                                           "user_mentions": [{"screen_name": "Bob"}]},
                            coordinates={"coordinates": [1.5]}, in_reply_to_screen_name="Ann",
                            user={"screen_name": "Zed", "followers_count": None, "friends_count": 3,
                                  "statuses_count": 4, "location": "x", "created_at": "2012-01-01T00:00:00Z"})])
    out = {r["id"]: r for r in C.clean_posts(raw).collect()}
    assert set(out) == {"12", "5"}
    odd = out["12"]
    assert odd["date"] is None and odd["text_clean"] == "" and odd["is_quote"] is False
    assert odd["user_followers_count"] == 0 and odd["user_screen_name"] is None and odd["retweeted_dummy"] is False
    r = out["5"]
    assert r["hashtags"] == ["#cats", None, "#cats"] and r["user_mentions"] == ["@bob"]
    assert (r["lon"], r["lat"]) == (1.5, None) and r["reply_to_user"] == "@Ann"
    assert r["user_screen_name"] == "zed" and r["user_followers_count"] == 0
    assert r["user_ts"] == dt.datetime(2012, 1, 1)
    assert "entities" not in C.clean_posts(raw).columns and "lang" not in C.clean_posts(raw).columns


def test_quarantine_reasons(spark):
    raw = _raw(spark, [_row(None), _row("1", entities=None), _row("2", created_at="junk"), _row("3"),
                       _row("nan", entities=None)])
    got = sorted((r["raw_id"] or "", r["reason"]) for r in C.quarantine_invalid_posts(raw).collect())
    assert got == [("", "invalid_id"), ("1", "no_entities"), ("2", "bad_time"), ("nan", "invalid_id")]


def test_clean_posts_has_no_exchange_or_python(spark):
    raw = _raw(spark, [_row("1")])
    plan = C.clean_posts(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
