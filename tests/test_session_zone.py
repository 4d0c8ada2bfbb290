"""Results do not depend on the session time zone."""

import pytest

from postgrain import jobs
from tests.compare import spark_rows

ZONE_JOBS = ["daily_activity", "post_calendar", "author_fields", "search_period", "late_arrivals",
             "hourly_weekday_activity", "new_ids", "monthly_activity_series"]


@pytest.mark.parametrize("name", ZONE_JOBS)
def test_same_rows_in_another_session_zone(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    utc = spark_rows(getattr(jobs, name)(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        other = spark_rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
