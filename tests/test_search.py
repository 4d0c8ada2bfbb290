"""Search windows, addresses and selections on hand-made searches."""

import datetime as dt
import re

from postgrain.operators import activity as A
from postgrain.operators import clean as C
from postgrain.operators import search as S
from postgrain.schema import RAW_ARCHIVE, SEARCHES
from tests.rows import row as _row, tags as _tags, user as _user

D = dt.date


def _searches(spark, rows):
    return spark.createDataFrame(rows, SEARCHES)


def test_search_days(spark):
    s = _searches(spark, [(1, "x", "account", D(2024, 2, 28), D(2024, 3, 1)),
                          (2, "x", "account", D(2024, 3, 1), D(2024, 3, 1)),
                          (3, "x", "account", D(2024, 3, 5), D(2024, 3, 1))])
    got = [tuple(r) for r in S.search_days(s).orderBy("since").collect()]
    assert got == [(1, D(2024, 2, 28), D(2024, 2, 29)), (1, D(2024, 2, 29), D(2024, 3, 1))]


def test_search_urls(spark):
    s = _searches(spark, [(1, "#Big_Cat", "hashtag", D(2024, 1, 1), D(2024, 1, 2)),
                          (2, "#Big_Cat", "Query", D(2024, 1, 1), D(2024, 1, 2)),
                          (3, "#Big_Cat", "user", D(2024, 1, 1), D(2024, 1, 2))])
    got = {r["search_id"]: r["url"] for r in S.search_urls(s).collect()}
    suffix = "%20since%3A2024-01-01%20until%3A2024-01-02&src=typed_query"
    prefix = "https://twitter.com/search?f=tweets&vertical=default&q="
    assert got == {1: prefix + "(%23big_cat)" + suffix, 2: prefix + "big%20cat" + suffix, 3: None}


def test_selections(spark):
    raw = spark.createDataFrame([
        _row("1", user=_user("LanternOwl", 1, 1, 1), entities=_tags("NapTime"), full_text="Coffee, then a NAP!"),
        _row("1", user=_user("lanternowl", 1, 1, 1), entities=_tags(), full_text="nap time"),
        _row("2", user=None, entities=None, full_text="café time", created_at="Fri Mar 01 00:00:00 +0000 2024"),
        _row("3", user=_user("other", 1, 1, 1), entities=_tags("naptime"), full_text=None),
    ], RAW_ARCHIVE)
    s = _searches(spark, [(1, " LanternOwl ", "ACCOUNT", D(2020, 1, 1), D(2030, 1, 1)),
                          (2, "#NapTime", "hashtag", D(2020, 1, 1), D(2030, 1, 1)),
                          (3, "nap_time", "query", D(2020, 1, 1), D(2030, 1, 1)),
                          (4, "cafe", "query", D(2020, 1, 1), D(2030, 1, 1)),
                          (5, "x", "account", D(2024, 1, 1), D(2024, 3, 1))])
    posts = C.posts(raw)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(S.search_account(s, posts)) == [(1, "1", 2)]
    assert rows(S.search_hashtag(s, posts)) == [(2, "1", 1), (2, "3", 1)]
    assert rows(S.search_query(s, posts)) == [(3, "1", 1)]
    period = rows(S.search_period(s, A.timed_posts(raw)))
    assert (5, "2", 1) not in period and (5, "1", 2) in period
    matches = rows(S.search_matches(s, A.timed_posts(raw)))
    assert [m[:3] for m in matches] == [(1, "1", 2), (2, "1", 1), (2, "3", 1), (3, "1", 1)]


def test_period_matches_move_with_numeric_ids(spark):
    """Ids at both ends of the 64-bit range, in exponent notation and on several days; other ids and times match nothing."""
    march = "Fri Mar 01 00:00:00 +0000 2024"
    raw = spark.createDataFrame([
        _row("9223372036854775807"), _row("9223372036854775807", created_at=march), _row("-9223372036854775808"),
        _row("1.2e18"), _row("1200000000000000000"), _row("9223372036854775808"), _row("x"), _row(None),
        _row("5", created_at=None)], RAW_ARCHIVE)
    s = _searches(spark, [(1, "x", "account", D(2024, 1, 1), D(2024, 4, 1)), (2, "x", "query", D(2024, 3, 1), D(2024, 3, 2)),
                          (3, "x", "account", D(2024, 1, 1), D(2024, 1, 2)), (3, "x", "account", D(2024, 1, 1), D(2024, 1, 2))])
    found = S.search_period(s, A.timed_posts(raw))
    assert dict(found.dtypes) == {"search_id": "bigint", "id": "string", "rows": "bigint"}
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "-9223372036854775808", 1), (1, "1200000000000000000", 2), (1, "9223372036854775807", 2),
        (2, "9223372036854775807", 1),
        (3, "-9223372036854775808", 2), (3, "1200000000000000000", 4), (3, "9223372036854775807", 2)]
    # The plan marks 64-bit columns with an L.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(search_id#\d+L, id#\d+L,", plan)
