"""Pseudonyms for account names, so that an archive can be handed on for study.

A pseudonym is made of a secret key and the lower-cased name: the same name has the
same one wherever it stands and in every run with that key, and without the key none
can be worked out from a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An account name, right after an ``@``.
_NAME = r"^[\p{L}\p{N}_]+"


def pseudonym(name: str | Column, key: str) -> Column:
    """``u_`` and 32 hexadecimal digits; null for null."""
    name = F.lower(F.col(name) if isinstance(name, str) else name)
    # The key is hashed in twice, as in an HMAC, so that no longer name can be made to fit a known hash.
    inner = F.sha2(F.concat(F.lit(f"{key}/name/"), name), 256)
    return F.concat(F.lit("u_"), F.substring(F.sha2(F.concat(F.lit(f"{key}/pseudonym/"), inner), 256), 1, 32))


def pseudonymize_text(text: str | Column, key: str) -> Column:
    """The text with each name after an ``@`` replaced by its pseudonym."""

    def replaced(part: Column, place: Column) -> Column:
        name = F.regexp_extract(part, _NAME, 0)
        rest = F.substring(part, F.char_length(name) + 1, F.char_length(part))
        return F.when((place == 0) | (name == ""), part).otherwise(F.concat(pseudonym(name, key), rest))

    text = F.col(text) if isinstance(text, str) else text
    return F.array_join(F.transform(F.split(text, "@"), replaced), "@")


def pseudonymize_archive(raw: DataFrame, key: str) -> DataFrame:
    """Every raw row with its time, counts, language and text, and pseudonyms for all accounts."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    mentions = F.transform("entities.user_mentions", lambda m: pseudonym(m.getField("screen_name"), key))
    return raw.select(
        "created_at", "retweet_count", "favorite_count", "lang",
        pseudonym("user.screen_name", key).alias("author"),
        pseudonym("in_reply_to_screen_name", key).alias("reply_to"),
        pseudonym("quoted_status.user.screen_name", key).alias("quoted"),
        F.coalesce(F.filter(mentions, lambda m: m.isNotNull()), F.array().cast("array<string>")).alias("mentions"),
        pseudonymize_text("full_text", key).alias("full_text"))
