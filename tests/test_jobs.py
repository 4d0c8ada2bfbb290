"""Jobs that write tables: report runs, snapshot merges and JSON ingest."""

from pyspark.sql import functions as F

from postgrain import jobs
from postgrain.operators import archive as AR
from postgrain.plans import report_run
from postgrain.schema import RAW_ARCHIVE
from postgrain.sources import status_json


def test_run_reports_writes_every_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    written = {r["table"]: r["rows"] for r in jobs.run_reports(spark, root).collect()}
    assert set(written) == {"clean_data"} | set(report_run.REPORT_TABLES)
    assert written["clean_data"] == jobs.clean_posts(spark, root).count()
    assert written["grouped_date"] == jobs.daily_activity(spark, root).count()
    assert written["most_active_users"] == jobs.most_active_users(spark, root).count()
    assert written["co_hashtags_pairs"] == jobs.cohashtag_pairs(spark, root).count()
    assert written["key_topics"] == 40 and written["co_hashtags_matrix"] == 20


def test_run_reports_on_empty_input_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], RAW_ARCHIVE)
    assert report_run.run_reports(spark, empty, scratch, "empty", jobs.topics_of_clean_text).count() == 0


def test_merge_post_snapshots_counts_every_source_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    merged = jobs.merge_post_snapshots(spark, root)
    raw = spark.read.parquet(f"{root}/posts_raw.parquet")
    lines = spark.read.parquet(f"{root}/post_json.parquet")
    sources = (AR.snapshots(raw, "fetched_at")
               .unionByName(AR.snapshots(status_json.status_rows(lines), "received_at")))
    assert merged.count() == sources.select("id").distinct().count()
    assert merged.agg(F.sum("n_snapshots")).first()[0] == sources.count()
    latest = sources.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    assert merged.select("id", "fetched_at").exceptAll(latest).count() == 0


def test_ingest_status_json_keeps_well_formed_lines_with_entities(spark, data_dir):
    root = f"{data_dir}/odd"
    out = jobs.ingest_status_json(spark, root)
    lines = spark.read.parquet(f"{root}/post_json.parquet")
    parsed = status_json.parse_status_lines(lines)
    assert out.count() == parsed.where(~F.col("malformed") & F.col("entities").isNotNull()).count()
    assert out.select("line_id").distinct().count() == out.count()
