from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.operators import cohashtags as H
from postgrain.plans.search_reports import SearchReports
from postgrain.operators.clean import clean_posts


def test_a_rerun_replaces_only_its_own_keywords(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    searches, log, raw = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("searches", "id_log", "posts_raw"))
    reports = SearchReports(spark, scratch)
    reports.run(searches, log, raw, jobs.topics_of_clean_text)
    before = {tuple(r) for r in reports.read("leaderboards").collect()}
    columns = reports.read("leaderboards").columns
    first = min(r[columns.index("keyword")] for r in before)
    one = searches.where(F.trim(F.lower(F.replace("keyword", F.lit("#"), F.lit("")))) == first)
    reports.run(one, log, raw.limit(0), jobs.topics_of_clean_text)
    assert {tuple(r) for r in reports.read("leaderboards").collect()} == {r for r in before if first not in r}
    assert reports.read("key_topics").count() > 0


def test_matrices_equal_those_of_each_keyword(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clean = clean_posts(spark.read.parquet(f"{root}/posts_raw.parquet")).withColumn("half", F.col("retweet_count") % 2).cache()
    rows = H.cohashtag_matrices(clean, ["half"], n=6).where("half = 1").orderBy("hashtag").collect()
    want = H.cohashtag_matrix(clean.where("half = 1"), n=6)
    assert [{"hashtag": r.hashtag, **r.weights} for r in rows] == [r.asDict() for r in want.collect()]


def test_no_task_gets_all_posts_of_a_keyword(spark):
    clean = spark.createDataFrame([("cats", ["#a", "#b"]), ("dogs", ["#a"])], "keyword string, hashtags array<string>")
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = H.cohashtag_matrices(clean, ["keyword"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "BroadcastHashJoin [keyword" in plan and "SortMergeJoin" not in plan
