"""Builders of made-up raw rows for tests."""

import datetime as dt

from postgrain.schema import RAW_ARCHIVE


def row(id_, **kw):
    base = dict(id=id_, created_at="Mon Jan 01 04:59:59 +0000 2024", full_text="hello world", retweet_count=1,
                favorite_count=2, is_quote_status=None, truncated=None, in_reply_to_screen_name=None, lang="en",
                coordinates=None, entities={"hashtags": [], "user_mentions": []}, place=None,
                user=None, quoted_status=None, fetched_at=dt.datetime(2024, 2, 1), batch_id=1)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_ARCHIVE.fields)


def user(name, followers, friends, statuses):
    return {"screen_name": name, "followers_count": followers, "friends_count": friends,
            "statuses_count": statuses, "location": None, "created_at": None}


def tags(*names):
    return {"hashtags": [{"text": n} for n in names], "user_mentions": []}


def quoted(name, followers):
    return {"retweet_count": 1, "user": {"screen_name": name, "followers_count": followers, "friends_count": 1,
                                         "statuses_count": 1, "location": None}}
