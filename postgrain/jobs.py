"""Jobs bound to a folder of stored tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns the job's result as a DataFrame.  Jobs
that must leave a table behind (a quarantine, an id log, a converted archive,
a merged table) write it under a fresh folder in the session's checkpoint
root and return the table read back, so the work is done once.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.operators import activity as A
from postgrain.operators import approx as AP
from postgrain.operators import archive as AR
from postgrain.operators import clean as C
from postgrain.operators import cohashtags as H
from postgrain.operators import collection as CO
from postgrain.operators import graphs as G
from postgrain.operators import pseudonyms, spread
from postgrain.operators import reports as R
from postgrain.operators import search as S
from postgrain.operators import topics as TP
from postgrain.plans import influence, report_run, series
from postgrain.plans.daily_report import DailyReport
from postgrain.plans.post_store import PostStore
from postgrain.plans.search_reports import SearchReports
from postgrain.plans.snapshot_table import SnapshotTable
from postgrain.schema import RAW_COLUMNS
from postgrain.session import run_folder
from postgrain.sources import csv_archive, status_json
from postgrain.sources import tables as T
from postgrain.sources.raw_table import append_status_lines, read_raw_table
from postgrain.sources.sinks import write_append, write_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return T.posts_raw(spark, root)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return C.posts(_raw(spark, root))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_posts(_raw(spark, root))


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return A.timed_posts(_raw(spark, root))


def _materialize(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing the rows once as a Parquet table in the shared
    checkpoint folder; every later branch reads that table."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Cleaning and field extraction.

def valid_ids(spark, root):
    return C.valid_ids(_raw(spark, root))


def drop_incomplete(spark, root):
    return C.drop_incomplete(_raw(spark, root))


def post_calendar(spark, root):
    return C.post_calendar(_posts(spark, root))


def post_flags(spark, root):
    return C.post_flags(_posts(spark, root))


def geo_point(spark, root):
    return C.geo_point(_posts(spark, root))


def post_url(spark, root):
    return C.post_url(_posts(spark, root))


def entity_hashtags(spark, root):
    return C.entity_hashtags(_posts(spark, root))


def entity_mentions(spark, root):
    return C.entity_mentions(_posts(spark, root))


def reply_target(spark, root):
    return C.reply_target(_posts(spark, root))


def language_label(spark, root):
    return C.language_label(_posts(spark, root))


def place_fields(spark, root):
    return C.place_fields(_posts(spark, root))


def author_fields(spark, root):
    return C.author_fields(_posts(spark, root))


def quoted_fields(spark, root):
    return C.quoted_fields(_posts(spark, root))


def tokenize_text(spark, root):
    return C.tokenize_text(_posts(spark, root))


def fold_ascii(spark, root):
    return C.fold_ascii(_posts(spark, root))


def clean_text(spark, root):
    return C.clean_text(_posts(spark, root))


def clean_posts(spark, root):
    return _clean(spark, root)


def quarantine_invalid_posts(spark, root):
    """Writes the failing rows to a quarantine table and returns it."""
    path = run_folder(spark, "quarantine")
    write_table(C.quarantine_invalid_posts(_raw(spark, root)), path)
    return spark.read.parquet(path)


# Reports.

def daily_activity(spark, root):
    return R.daily_activity(_clean(spark, root))


def hashtag_occurrences(spark, root):
    return R.hashtag_occurrences(_clean(spark, root))


def most_mentioned_users(spark, root):
    return R.most_mentioned_users(_clean(spark, root))


def most_mentioned_hashtags(spark, root):
    return R.most_mentioned_hashtags(_clean(spark, root))


def most_active_users(spark, root):
    return R.most_active_users(_clean(spark, root))


def most_retweeted_users(spark, root):
    return R.most_retweeted_users(_clean(spark, root))


def users_by_followers(spark, root):
    return R.users_by_followers(_clean(spark, root))


def quoted_user_snapshots(spark, root):
    return R.quoted_user_snapshots(_clean(spark, root))


def posts_by_retweets(spark, root):
    return R.posts_by_retweets(_clean(spark, root))


def cohashtag_pairs(spark, root):
    return H.cohashtag_pairs(_clean(spark, root))


def cohashtag_occurrence_pairs(spark, root):
    return H.cohashtag_occurrence_pairs(_clean(spark, root))


def cohashtag_top_pairs(spark, root):
    return H.cohashtag_top_pairs(_clean(spark, root))


def cohashtag_matrix(spark, root):
    return H.cohashtag_matrix(_clean(spark, root))


def activity_series(spark, root):
    return series.activity_series(R.daily_activity(_clean(spark, root)), "day")


def monthly_activity_series(spark, root):
    return series.activity_series(R.daily_activity(_clean(spark, root)), "month")


def leaderboard_series(spark, root):
    # Few rows, written so that the series don't compute the topics anew.
    k = 40
    topics = _materialize(spark, key_topics(spark, root, k)).limit(k)
    return series.leaderboard_series(R.leaderboards(_clean(spark, root)), topics)


# Topics.

def _documents(spark, root):
    # Partitioned by document before the terms are made: whole texts move instead of their terms.
    return T.read_table(spark, root, "documents").select("doc_id", "text").repartition("doc_id")


def term_counts(spark, root):
    return TP.term_counts(_documents(spark, root), "doc_id", TP.document_tokens("text"))


def _weights(docs: DataFrame, doc_col: str, text: str, tokens, parts: int, corpus: list[str] | None = None) -> DataFrame:
    """Tf-idf weights of stored documents, dealt into parts."""
    counts = TP.term_counts(TP.in_parts(docs, doc_col, parts), doc_col, tokens, corpus)
    return TP.tfidf_weights(counts, TP.corpus_sizes(docs, corpus), doc_col, corpus, parts)


def _document_weights(spark, root):
    """Tf-idf weights of the documents, and the number of parts by the length of their texts."""
    docs = T.read_table(spark, root, "documents").select("doc_id", "text")
    parts = TP.part_count(docs, "text")
    return _weights(docs, "doc_id", "text", TP.document_tokens("text"), parts), parts


def tfidf_weights(spark, root):
    return _document_weights(spark, root)[0].select("doc_id", "term", "weight")


def topic_weights(spark, root):
    weights, parts = _document_weights(spark, root)
    return TP.topic_weights(weights, parts=parts)


def normalize_weights(spark, root):
    return TP.normalize_weights(topic_weights(spark, root))


def _key_topics(spark, docs: DataFrame, text: str, tokens, k: int, corpus: list[str] | None = None) -> DataFrame:
    """Top topics of ``docs`` (corpus..., text columns); every row is a document of its own."""
    docs = _materialize(spark, docs.withColumn("_doc", F.monotonically_increasing_id()))
    parts = TP.part_count(docs, text)
    weights = _weights(docs, "_doc", text, tokens, parts, corpus)
    return TP.top_topics(TP.normalize_weights(TP.topic_weights(weights, corpus, parts), corpus), k, corpus)


def topics_of_clean_text(spark, clean: DataFrame, corpus: list[str] | None = None, k: int = 40) -> DataFrame:
    """Key topics of a clean table, from each post's cleaned text (noise words, stop words, single
    letters and digit tokens removed, accents folded)."""
    return _key_topics(spark, clean.select(*(corpus or []), "text_clean"), "text_clean",
                       TP.document_tokens("text_clean"), k, corpus)


def key_topics(spark, root, k: int = 40):
    return topics_of_clean_text(spark, _clean(spark, root), k=k)


def key_topics_by_month(spark, root, k: int = 10):
    posts = _timed(spark, root).where(F.col("ts").isNotNull()).select(F.trunc("date", "month").alias("month"), "full_text")
    return _key_topics(spark, posts, "full_text", TP.post_topic_tokens("full_text"), k, ["month"])


# Added activity reports.

def author_engagement(spark, root):
    return A.author_engagement(_timed(spark, root))


def hourly_weekday_activity(spark, root):
    return A.hourly_weekday_activity(_timed(spark, root))


def language_mix_daily(spark, root):
    return A.language_mix_daily(_timed(spark, root))


def country_activity(spark, root):
    return A.country_activity(_timed(spark, root))


def hashtag_daily_counts(spark, root):
    return A.hashtag_daily_counts(_timed(spark, root))


def top_hashtags_per_month(spark, root):
    return A.top_hashtags_per_month(_timed(spark, root))


def hashtag_author_reach(spark, root):
    return A.hashtag_author_reach(_timed(spark, root))


def latest_profile_snapshots(spark, root):
    return A.latest_profile_snapshots(_timed(spark, root))


def follower_growth(spark, root):
    return A.follower_growth(_posts(spark, root))


def late_arrivals(spark, root):
    return A.late_arrivals(_timed(spark, root))


def hashtag_weekly_trend(spark, root):
    return A.hashtag_weekly_trend(_timed(spark, root))


def top_posts_per_day(spark, root):
    return A.top_posts_per_day(_timed(spark, root))


def mention_edges(spark, root):
    return G.mention_edges(_timed(spark, root))


def reply_edges(spark, root):
    return G.reply_edges(_timed(spark, root))


def quote_edges(spark, root):
    return G.quote_edges(_timed(spark, root))


def related_accounts(spark, root):
    return G.related_accounts(_timed(spark, root))


def account_influence(spark, root):
    return influence.account_influence(spark, _timed(spark, root))


def predict_retweets(spark, root):
    return spread.predict_retweets(_timed(spark, root))


def approx_daily_authors(spark, root):
    return AP.approx_daily_authors(_timed(spark, root))


def approx_engagement_quantiles(spark, root):
    return AP.approx_engagement_quantiles(_timed(spark, root))


def approx_monthly_distinct_hashtags(spark, root):
    return AP.approx_monthly_distinct_hashtags(_timed(spark, root))


# Searches.

def search_days(spark, root):
    return S.search_days(T.searches(spark, root))


def search_urls(spark, root):
    return S.search_urls(T.searches(spark, root))


def search_account(spark, root):
    return S.search_account(T.searches(spark, root), _posts(spark, root))


def search_hashtag(spark, root):
    return S.search_hashtag(T.searches(spark, root), _posts(spark, root))


def search_query(spark, root):
    return S.search_query(T.searches(spark, root), _posts(spark, root))


def search_period(spark, root):
    return S.search_period(T.searches(spark, root), _timed(spark, root))


def search_matches(spark, root):
    return S.search_matches(T.searches(spark, root), _timed(spark, root))


def search_daily_activity(spark, root):
    return S.search_daily_activity(T.searches(spark, root), _timed(spark, root))


# Searches over posts stored for them.

def _post_store(spark):
    return PostStore(spark, run_folder(spark, "post_store"))


def search_stored_periods(spark, root):
    """Stores the archive by UTC day and answers every search's period from its days."""
    store = _post_store(spark)
    store.write_posts(_raw(spark, root))
    return store.in_periods(T.searches(spark, root))


def lookup_stored_ids(spark, root):
    """Stores the archive with Bloom filters of its ids and looks up the logged ids."""
    store = _post_store(spark)
    store.write_posts(_raw(spark, root))
    return store.with_ids(CO.distinct_ids(T.id_log(spark, root))).select("id", "fetched_at", "batch_id")


def search_word_index(spark, root):
    """Stores which posts have each word and answers every query search from that."""
    store = _post_store(spark)
    store.write_words(_raw(spark, root))
    return store.with_words(T.searches(spark, root))


def most_retweeted_posts(spark, root, n: int = 100):
    """Stores the posts by their retweets and reads the ``n`` most retweeted ones."""
    store = _post_store(spark)
    store.write_reach(_clean(spark, root).drop("text_clean"))
    return R.posts_by_retweets(store.most_retweeted(n)).limit(n)


# Collection bookkeeping.

def extract_status_ids(spark, root):
    return CO.extract_status_ids(T.search_pages(spark, root))


def collect_page_ids(spark, root):
    """Writes the per-day id log and returns it."""
    path = run_folder(spark, "id_log")
    write_table(CO.collect_page_ids(T.search_pages(spark, root)), path)
    return spark.read.parquet(path)


def scroll_until_no_new_ids(spark, root):
    return CO.scroll_until_no_new_ids(T.search_pages(spark, root))


def collect_search_posts(spark, root):
    """Appends the matched raw rows to each search's raw table (one folder
    per search id) and returns the per-(search, id) summary."""
    pages, raw = T.search_pages(spark, root), _raw(spark, root)
    path = run_folder(spark, "search_raw")
    rows = CO.search_raw_rows(pages, raw)
    write_append(rows, path, partition_by=["search_id"])
    # The folder names' types are declared, and so an archive without matches can be read.
    stored = spark.read.schema(rows.schema).parquet(path)
    return (stored.groupBy("search_id", "id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_fetched_at")))


def page_harvest_yield(spark, root):
    return CO.page_harvest_yield(T.search_pages(spark, root), _raw(spark, root))


def distinct_ids(spark, root):
    return CO.distinct_ids(T.id_log(spark, root))


def new_ids(spark, root):
    return CO.new_ids(T.id_log(spark, root))


def hydrate_ids(spark, root):
    return CO.hydrate_ids(T.id_log(spark, root), _raw(spark, root))


def ids_missing_from_archive(spark, root):
    return CO.ids_missing_from_archive(T.id_log(spark, root), _raw(spark, root))


def resume_collection(spark, root):
    return CO.resume_collection(T.searches(spark, root), T.id_log(spark, root))


def search_coverage(spark, root):
    return CO.search_coverage(T.searches(spark, root), T.id_log(spark, root))


# Archive maintenance.

def duplicate_fetches(spark, root):
    return AR.duplicate_fetches(_raw(spark, root))


def ingest_status_json(spark, root):
    """Quarantines malformed lines, appends statuses with entities to a raw
    table and returns the appended rows."""
    lines = T.post_json(spark, root)
    base = run_folder(spark, "ingest")
    parsed = _materialize(spark, status_json.parse_status_lines(lines))
    quarantine = parsed.where(F.col("malformed")).select("line_id", "received_at").join(
        lines.select("line_id", "line"), "line_id")
    write_table(quarantine, f"{base}/quarantine")
    keep = parsed.where(~F.col("malformed") & F.col("entities").isNotNull())
    write_append(keep.select("line_id", *RAW_COLUMNS, "received_at"), f"{base}/raw")
    return spark.read.parquet(f"{base}/raw")


def convert_csv_archive(spark, root):
    """Decodes the CSV-cell archive into typed raw statuses, writes them and
    returns the written table."""
    path = run_folder(spark, "typed_archive")
    write_table(csv_archive.decode_cells(T.post_cells(spark, root)), path)
    return spark.read.parquet(path)


def merge_post_snapshots(spark, root):
    """Merges raw rows and JSON statuses into a table keyed by id."""
    table = SnapshotTable(spark, run_folder(spark, "post_snapshots"))
    table.merge(AR.snapshots(_raw(spark, root), "fetched_at"))
    table.merge(AR.snapshots(status_json.status_rows(T.post_json(spark, root)), "received_at"))
    return table.read()


def union_batches(spark, root):
    """Appends the received JSON statuses to the archive as a batch of its own and returns both."""
    batch = run_folder(spark, "received_batch")
    append_status_lines(T.post_json(spark, root), batch)
    return read_raw_table(spark, T.table_path(root, "posts_raw"), batch)


def refresh_daily_report(spark, root):
    """Stores the daily report of the archive, takes in the received statuses, and returns the
    report with the dates that these changed."""
    report = DailyReport(spark, run_folder(spark, "daily_report"))
    report.update(_raw(spark, root))
    changed = report.update(status_json.as_raw_rows(status_json.status_rows(T.post_json(spark, root)))).select(
        "date", F.lit(True).alias("changed"))
    return report.read().join(changed, "date", "left").select(
        "date", "retweet_count", "favorite_count", "tweets_published", F.coalesce("changed", F.lit(False)).alias("changed"))


def pseudonymize_archive(spark, root, key: str | None = None):
    """Writes a copy of the archive with pseudonyms for all accounts and returns it.  The secret key is
    ``key`` or the environment variable PSEUDONYM_KEY; without either, one is drawn for this process."""
    path = run_folder(spark, "pseudonymized")
    write_table(pseudonyms.pseudonymize_archive(_raw(spark, root), key or os.environ.get("PSEUDONYM_KEY") or _process_key()), path)
    return spark.read.parquet(path)


@functools.cache
def _process_key() -> str:
    return secrets.token_hex(32)


def run_reports(spark, root):
    """Writes the clean table and the reports of the whole archive; returns (table, rows)."""
    return report_run.run_reports(spark, _raw(spark, root), run_folder(spark, "reports"), "archive", topics_of_clean_text)


def search_reports(spark, root):
    """Writes the reports of every search keyword over its collected posts; returns their leaderboards."""
    reports = SearchReports(spark, run_folder(spark, "search_reports"))
    reports.run(T.searches(spark, root), T.id_log(spark, root), _raw(spark, root), topics_of_clean_text)
    return reports.read("leaderboards").select("keyword", "report", "category", "value")
