"""Account influence, retweet predictions and pseudonyms."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.operators import pseudonyms, spread
from postgrain.operators.activity import timed_posts
from postgrain.plans.influence import account_influence
from postgrain.schema import RAW_ARCHIVE
from tests.rows import row, user


def _mentions(*names):
    return {"hashtags": [], "user_mentions": [{"screen_name": n} for n in names]}


def _exact(posts):
    """Scores by solving the equations as they are stated."""
    names = sorted({n.lower() for u, mentioned in posts for n in (u, *mentioned) if n})
    at = {n: i for i, n in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for u, mentioned in posts:
        for n in mentioned:
            if u and n and n.lower() != u.lower():
                weights[at[u.lower()], at[n.lower()]] += 1
    totals = weights.sum(axis=1)
    shares = np.where(totals[:, None] > 0, weights / np.maximum(totals, 1)[:, None], 1 / len(names))
    system = np.eye(len(names)) - 0.85 * shares.T
    return dict(zip(names, np.linalg.solve(system, np.full(len(names), 0.15 / len(names))), strict=True))


@pytest.mark.parametrize("seed", [0, 1])
def test_influence_solves_its_equations(spark, seed):
    rng = np.random.default_rng(seed)
    # Made up for the test: a random network, a circle that only keeps scores moving, and odd rows.
    posts = [(f"U{rng.integers(0, 25)}", [f"u{n}" for n in rng.integers(0, 40, rng.integers(0, 4))]) for _ in range(150 * seed)]
    posts += [("ring1", ["ring2"]), ("ring2", ["ring1", "RING1"]), ("self", ["Self"]), (None, ["lonely", None]), ("ring1", ["end"])]
    rows = [row(str(i), user=user(u, 1, 1, 1) if u else None, entities=_mentions(*m)) for i, (u, m) in enumerate(posts)]
    got = dict(account_influence(spark, timed_posts(spark.createDataFrame(rows, RAW_ARCHIVE))).collect())
    assert got == pytest.approx(_exact(posts), rel=1e-4)


def test_influence_of_nobody(spark):
    assert account_influence(spark, timed_posts(spark.createDataFrame([], RAW_ARCHIVE))).count() == 0


def test_predictions_beat_the_overall_median(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/posts_raw.parquet")
    timed = timed_posts(raw)
    rows = spread.predict_retweets(timed).where("retweet_count >= 0").collect()
    earlier = timed.groupBy("id").agg(F.min("ts").alias("ts"), F.max("retweet_count").alias("r")).where(
        (F.col("ts") < F.lit(spread.CUTOFF)) & (F.col("r") >= 0)).select("r").toPandas()["r"].median()
    actual = np.log1p([r.retweet_count for r in rows])
    error = np.abs(np.log1p([r.predicted for r in rows]) - actual).mean()
    assert len(rows) > 100 and error <= 0.8 * np.abs(np.log1p(earlier) - actual).mean()
    hidden = timed.withColumn("retweet_count", F.when(F.col("ts") < F.lit(spread.CUTOFF), F.col("retweet_count")))
    changed = dict(spread.predict_retweets(hidden).select("id", "predicted").collect())
    assert all(changed[r.id] == r.predicted for r in rows)


def test_pseudonyms(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/posts_raw.parquet").withColumn("n", F.monotonically_increasing_id())
    out = pseudonyms.pseudonymize_archive(raw, "a key made up for the test")
    names = {}

    def known(name, pseudonym):
        assert (name is None) == (pseudonym is None)
        if name is not None:
            assert names.setdefault(name.lower(), pseudonym) == pseudonym and re.fullmatch("[A-Za-z0-9_]+", pseudonym)

    before, after = raw.orderBy("n").collect(), out.collect()
    assert len(before) == len(after)
    for a, b in zip(before, after, strict=True):
        known(a.user and a.user.screen_name, b.author)
        known(a.in_reply_to_screen_name, b.reply_to)
        known(a.quoted_status and a.quoted_status.user and a.quoted_status.user.screen_name, b.quoted)
        mentions = [m.screen_name for m in (a.entities and a.entities.user_mentions) or [] if m.screen_name is not None]
        for name, pseudonym in zip(mentions, b.mentions, strict=True):
            known(name, pseudonym)
        parts = re.split(r"(?<=@)(\w+)", a.full_text or "")
        new = re.split(r"(?<=@)(\w+)", b.full_text or "")
        assert parts[::2] == new[::2] and (a.full_text is None) == (b.full_text is None)
        for name, pseudonym in zip(parts[1::2], new[1::2], strict=True):
            known(name, pseudonym)
    assert len(set(names.values())) == len(names) > 50
    other = pseudonyms.pseudonymize_archive(raw, "another key").select("author").distinct().collect()
    assert not {r.author for r in other} - {None} & set(names.values())


def test_runs_with_one_key_agree(spark, data_dir):
    one, two = (jobs.pseudonymize_archive(spark, f"{data_dir}/sf0.001").select("author").distinct().collect() for _ in range(2))
    assert set(one) == set(two)
