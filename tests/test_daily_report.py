import datetime as dt

from postgrain import jobs
from postgrain.plans.daily_report import DailyReport
from postgrain.schema import RAW_ARCHIVE
from postgrain.sources import status_json
from tests.compare import spark_rows
from tests.rows import row

T = dt.datetime


def test_each_post_counts_once_with_its_latest_numbers(spark, scratch):
    report = DailyReport(spark, scratch)
    first = [row("1", fetched_at=T(2024, 2, 1)), row("1.0", fetched_at=T(2024, 2, 3), retweet_count=9, favorite_count=None),
             row("1", fetched_at=T(2024, 2, 3), retweet_count=7, favorite_count=4), row("2", created_at="2024-01-05T12:00:00Z"),
             row("3", created_at="?"), row("x"), row("4", entities=None)]
    report.update(spark.createDataFrame(first, RAW_ARCHIVE))
    assert spark_rows(report.read()) == spark_rows(spark.createDataFrame(
        [(dt.date(2023, 12, 31), 9, 4, 1), (dt.date(2024, 1, 5), 1, 2, 1)], "date date, a long, b long, c long"))
    # An earlier creation time moves a post, and its old date has none left.
    later = [row("2", created_at="2024-01-03T12:00:00Z", fetched_at=T(2024, 1, 1), retweet_count=50), row("1")]
    changed = report.update(spark.createDataFrame(later, RAW_ARCHIVE))
    assert sorted(r.date.day for r in changed.collect()) == [3, 5]
    assert sorted((r.date.day, r.retweet_count) for r in report.read().collect()) == [(3, 1), (31, 9)]
    assert report.update(spark.createDataFrame(later + first, RAW_ARCHIVE)).count() == 0


def test_updates_equal_one_report_of_all_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    got = jobs.refresh_daily_report(spark, root)
    raw = spark.read.parquet(f"{root}/posts_raw.parquet")
    received = status_json.as_raw_rows(status_json.status_rows(spark.read.parquet(f"{root}/post_json.parquet")))
    at_once, before = DailyReport(spark, f"{scratch}/all"), DailyReport(spark, f"{scratch}/raw")
    at_once.update(raw.unionByName(received.drop("line_id")))
    before.update(raw)
    assert spark_rows(got.drop("changed")) == spark_rows(at_once.read())
    assert spark_rows(got.where("not changed").drop("changed")) == spark_rows(at_once.read().intersect(before.read()))
