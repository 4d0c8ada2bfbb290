"""Property checks on generated inputs against plain Python."""

import decimal
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postgrain.functions.ids import valid_id
from postgrain.operators import clean as C
from postgrain.operators import cohashtags as H
from postgrain.schema import RAW_ARCHIVE
from tests.rows import row

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

numbers = st.one_of(
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1).map(lambda i: f"{i}.0"),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.text(alphabet="0123456789.eE-+x ", max_size=8),
    st.tuples(st.integers(min_value=0, max_value=10 ** 6), st.integers(min_value=-40, max_value=25)).map(
        lambda t: f"{t[0]}e{t[1]}"),
)


def _python_valid(s):
    try:
        d = decimal.Decimal(s.strip())
    except (decimal.InvalidOperation, ValueError):
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return str(i) if -(2 ** 63) <= i < 2 ** 63 else None


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=20))
def test_valid_id_matches_decimal_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "id string")
    got = [r[0] for r in df.select(valid_id("id")).collect()]
    assert got == [_python_valid(v) for v in values]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["A", "a", "b", "B", "c", None]), max_size=6), max_size=6))
def test_cohashtag_pairs_match_brute_force(spark, posts):
    rows = [row(str(i), entities={"hashtags": [{"text": t} for t in tags], "user_mentions": []})
            for i, tags in enumerate(posts)]
    clean = C.clean_posts(spark.createDataFrame(rows, RAW_ARCHIVE))
    got = {(r[0], r[1]): r[2] for r in H.cohashtag_pairs(clean).collect()}
    want = Counter()
    for tags in posts:
        n = Counter("#" + t.lower() for t in tags if t is not None)
        for a, x in n.items():
            for b, y in n.items():
                want[(a, b)] += x * y
    assert got == dict(want)
    total = clean.select(F.size(F.filter("hashtags", lambda x: x.isNotNull())).alias("s")).agg(
        F.sum(F.col("s") * F.col("s"))).first()[0] or 0
    assert sum(got.values()) == total
