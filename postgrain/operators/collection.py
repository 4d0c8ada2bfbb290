"""Collection bookkeeping: from harvested result pages to id logs, and from
id logs to archived posts.

Pages hold status links; ``extract_status_ids`` reads them, one row per link.
``collect_page_ids`` is the per-day id log of a harvest, and
``scroll_until_no_new_ids`` replays the scroll loop of each harvest run (stop
at the first scroll that adds no new id) with windows and aggregates instead
of a loop: a page adds a new id exactly when some id on it is first seen in
the run on that page, so the stopping page is the first page where no id is
first seen.  The remaining operators compare id logs with the archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgrain.operators.common_sql import with_id_check

from postgrain.functions import links as L
from postgrain.functions.ids import valid_id
from postgrain.operators.clean import posts
from postgrain.operators.search import search_days

# Default cut-off between ids already seen and the newest batch of the log.
NEW_IDS_CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)


def extract_status_ids(pages: DataFrame) -> DataFrame:
    """One row per status link of each page: page_id, search_id, day, href, id."""
    links = (pages.where(F.col("html").isNotNull())
             .select("page_id", "search_id", "day", F.explode(L.status_hrefs("html")).alias("href")))
    return links.withColumn("id", L.status_id("href")).where(F.col("id") != "")


def collect_page_ids(pages: DataFrame) -> DataFrame:
    """Per (search_id, day) with a loaded page: the sorted distinct ids of all
    its pages, their number and the number of loaded pages."""
    loaded = pages.where(F.col("html").isNotNull())
    counts = loaded.groupBy("search_id", "day").agg(F.count(F.lit(1)).alias("pages"))
    ids = (extract_status_ids(loaded).select("search_id", "day", "id").distinct()
           .groupBy("search_id", "day").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    out = counts.join(ids, ["search_id", "day"], "left")
    out = out.withColumn("ids", F.coalesce("ids", F.array().cast("array<string>")))
    return out.select("search_id", "day", "ids", F.size("ids").cast("bigint").alias("n_ids"), "pages")


def scroll_until_no_new_ids(pages: DataFrame) -> DataFrame:
    """One row per harvest run (a scroll-0 page and the pages after it, up to
    the next scroll-0 page, in (fetched_at, page_id) order within a search
    day): the ids kept before the run stopped and the pages read."""
    day = Window.partitionBy("search_id", "day").orderBy("fetched_at", "page_id")
    # The pages' text goes before rows are shuffled.
    pages = pages.select("page_id", "search_id", "day", "scroll", "fetched_at",
                         F.array_distinct(L.status_ids("html")).alias("page_ids"))
    runs = (pages.withColumn("run_page_id", F.last(F.when(F.col("scroll") == 0, F.col("page_id")), True)
                             .over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("run_page_id").isNotNull()))
    runs = runs.withColumn("step", F.row_number().over(
        Window.partitionBy("run_page_id").orderBy("fetched_at", "page_id")))
    ids = runs.select("run_page_id", "step", F.explode("page_ids").alias("id"))
    first = ids.groupBy("run_page_id", "id").agg(F.min("step").alias("first_step"))
    new_per_step = first.groupBy("run_page_id", F.col("first_step").alias("step")).agg(
        F.count(F.lit(1)).alias("new_ids"))
    steps = runs.select("run_page_id", "search_id", "day", "step").join(new_per_step, ["run_page_id", "step"], "left")
    stop = steps.groupBy("run_page_id", "search_id", "day").agg(
        F.min(F.when(F.coalesce("new_ids", F.lit(0)) == 0, F.col("step"))).alias("stop_step"),
        F.count(F.lit(1)).alias("n_pages"))
    kept = (first.join(stop.select("run_page_id", "stop_step"), "run_page_id")
            .where(F.col("stop_step").isNull() | (F.col("first_step") < F.col("stop_step")))
            .groupBy("run_page_id").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    out = stop.join(kept, "run_page_id", "left")
    return out.select("run_page_id", "search_id", "day",
                      F.coalesce("ids", F.array().cast("array<string>")).alias("ids"),
                      F.coalesce("stop_step", "n_pages").cast("int").alias("pages_read"))


def logged_ids(log: DataFrame) -> DataFrame:
    """One row per non-null id element of the log, with its row's columns."""
    return log.select("*", F.explode("ids").alias("id")).where(F.col("id").isNotNull())


def distinct_ids(log: DataFrame) -> DataFrame:
    return logged_ids(log).select("id").distinct()


def new_ids(log: DataFrame, cutoff: dt.datetime = NEW_IDS_CUTOFF) -> DataFrame:
    """Distinct ids logged at or after ``cutoff`` that were never logged before it."""
    ids = logged_ids(log).select("id", "logged_at")
    seen = ids.where(F.col("logged_at") < F.lit(cutoff)).select("id")
    batch = ids.where(F.col("logged_at") >= F.lit(cutoff)).select("id").distinct()
    return batch.join(seen, "id", "left_anti")


def archive_ids(raw: DataFrame) -> DataFrame:
    """Distinct rewritten ids of the valid raw rows."""
    return raw.select(valid_id("id").alias("id")).where(F.col("id").isNotNull()).distinct()


def hydrate_ids(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Every archived post row whose id was logged (ids logged many times count once)."""
    return posts(raw).select("id", "fetched_at", "batch_id").join(distinct_ids(log), "id", "left_semi")


def ids_missing_from_archive(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Logged ids the archive does not hold, with the number of log rows naming each."""
    per_row = log.select(F.explode(F.array_distinct("ids")).alias("id")).where(F.col("id").isNotNull())
    counts = per_row.groupBy("id").agg(F.count(F.lit(1)).alias("n_logs"))
    return counts.join(archive_ids(raw), "id", "left_anti")


def resume_collection(searches: DataFrame, log: DataFrame) -> DataFrame:
    """Days of each search period that have no id-log entry yet."""
    done = log.select("search_id", F.col("day").alias("since"))
    return (search_days(searches).join(done, ["search_id", "since"], "left_anti")
            .select("search_id", F.col("since").alias("day")))


def search_coverage(searches: DataFrame, log: DataFrame) -> DataFrame:
    """Per search: period days, days logged, days with ids, distinct ids and pending days."""
    s = searches.select("search_id", "start", "end")
    inside = (log.join(s, "search_id")
              .where((F.col("day") >= F.col("start")) & (F.col("day") < F.col("end"))))
    day_stats = (inside.groupBy("search_id", "day")
                 .agg(F.max(F.exists("ids", lambda i: i.isNotNull()).cast("int")).alias("has_ids"))
                 .groupBy("search_id")
                 .agg(F.count(F.lit(1)).alias("logged_days"), F.sum("has_ids").cast("bigint").alias("days_with_ids")))
    id_stats = (logged_ids(inside.select("search_id", "ids")).select("search_id", "id").distinct()
                .groupBy("search_id").agg(F.count(F.lit(1)).alias("distinct_ids")))
    zero = F.lit(0).cast("bigint")
    days = F.greatest(F.datediff("end", "start"), F.lit(0)).cast("bigint")
    out = s.join(day_stats, "search_id", "left").join(id_stats, "search_id", "left")
    return out.select("search_id", days.alias("days"),
                      F.coalesce("logged_days", zero).alias("logged_days"),
                      F.coalesce("days_with_ids", zero).alias("days_with_ids"),
                      F.coalesce("distinct_ids", zero).alias("distinct_ids"),
                      (days - F.coalesce("logged_days", zero)).alias("pending_days"))


def harvested_ids(pages: DataFrame) -> DataFrame:
    """Distinct (search_id, id) pairs harvested from the pages."""
    return extract_status_ids(pages).select("search_id", "id").distinct()


def collect_search_posts(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (search, harvested id) held by the archive: its raw rows and first fetch."""
    per_id = (posts(raw).groupBy("id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_fetched_at")))
    return harvested_ids(pages).join(per_id, "id").select("search_id", "id", "n_rows", "first_fetched_at")


def search_raw_rows(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """The raw rows (id rewritten) of every post harvested for each search,
    tagged with the search, for appending to the search's raw table."""
    return posts(raw).join(harvested_ids(pages), "id")


def page_harvest_yield(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per search: pages, failed loads, status links, distinct ids and archived ids."""
    page_stats = pages.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("html").isNull(), 1)).alias("failed_pages"))
    links = extract_status_ids(pages)
    link_stats = links.groupBy("search_id").agg(F.count(F.lit(1)).alias("links"))
    ids = links.select("search_id", "id").distinct()
    ids = ids.join(archive_ids(raw).withColumn("archived", F.lit(1)), "id", "left")
    id_stats = ids.groupBy("search_id").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                            F.count("archived").alias("archived_ids"))
    zero = F.lit(0).cast("bigint")
    out = page_stats.join(link_stats, "search_id", "left").join(id_stats, "search_id", "left")
    return out.select("search_id", "pages", "failed_pages", F.coalesce("links", zero).alias("links"),
                      F.coalesce("distinct_ids", zero).alias("distinct_ids"),
                      F.coalesce("archived_ids", zero).alias("archived_ids"))


# Status links of pages, as (page_id, search_id, day, href, id).
_LINKS_CTE = r"""
with hrefs as (
  select page_id, search_id, day, fetched_at,
    unnest(regexp_extract_all(html, '(?is)<a\s[^>]*?\bhref\s*=\s*"([^"]*)"', 1)
        || regexp_extract_all(html, '(?is)<a\s[^>]*?\bhref\s*=\s*''([^'']*)''', 1)) as href
  from search_pages where html is not null),
links as (
  select page_id, search_id, day, fetched_at, href, split_part(string_split(href, 'status/')[-1], '/', 1) as id
  from hrefs where contains(href, '/status/')),
good_links as (select * from links where id <> '')
"""

_ARCHIVE_IDS_CTE = with_id_check(r"""
, archive as (
  select distinct cast(cast(d as bigint) as varchar) as id
  from (select id, try_cast(id as decimal(38,19)) as d from posts_raw)
  where VALID_ID(d, id))
""")

EXTRACT_STATUS_IDS_SQL = _LINKS_CTE + "select page_id, search_id, day, href, id from good_links"

COLLECT_PAGE_IDS_SQL = _LINKS_CTE + """
, loaded as (select search_id, day, count(*) as pages from search_pages where html is not null group by 1, 2),
ids as (select search_id, day, list_sort(list(distinct id)) as ids from good_links group by 1, 2)
select l.search_id, l.day, coalesce(i.ids, []::varchar[]) as ids, len(coalesce(i.ids, []))::bigint as n_ids, l.pages
from loaded l left join ids i using (search_id, day)
"""

DISTINCT_IDS_SQL = """
select distinct id from (select unnest(ids) as id from id_log) where id is not null
"""

NEW_IDS_SQL = """
with ids as (select unnest(ids) as id, logged_at from id_log)
select distinct id from ids where id is not null and logged_at >= timestamptz '2022-07-01 00:00:00+00'
except
select id from ids where id is not null and logged_at < timestamptz '2022-07-01 00:00:00+00'
"""

HYDRATE_IDS_SQL = with_id_check(r"""
with p as (
  select cast(cast(d as bigint) as varchar) as id, fetched_at, batch_id
  from (select *, try_cast(id as decimal(38,19)) as d from posts_raw)
  where VALID_ID(d, id))
select id, fetched_at, batch_id from p where id in (select unnest(ids) from id_log)
""")

IDS_MISSING_FROM_ARCHIVE_SQL = "with x as (select 1)" + _ARCHIVE_IDS_CTE + """
, per_row as (select unnest(list_distinct(ids)) as id from id_log)
select id, count(*) as n_logs from per_row where id is not null and id not in (select id from archive) group by 1
"""

RESUME_COLLECTION_SQL = """
with d as (select search_id, unnest(generate_series(start, "end" - interval 1 day, interval 1 day))::date as day
           from searches where start < "end")
select search_id, day from d
where not exists (select 1 from id_log l where l.search_id = d.search_id and l.day = d.day)
"""

SEARCH_COVERAGE_SQL = """
with inside as (select l.* from id_log l join searches s using (search_id) where l.day >= s.start and l.day < s."end"),
days as (select search_id, count(distinct day) as logged_days,
           count(distinct day) filter (where len(list_filter(ids, lambda i: i is not null)) > 0) as days_with_ids
         from inside group by 1),
ids as (select search_id, count(distinct id) as distinct_ids
        from (select search_id, unnest(ids) as id from inside) where id is not null group by 1)
select s.search_id, greatest(s."end" - s.start, 0)::bigint as days, coalesce(logged_days, 0) as logged_days,
  coalesce(days_with_ids, 0) as days_with_ids, coalesce(distinct_ids, 0) as distinct_ids,
  greatest(s."end" - s.start, 0)::bigint - coalesce(logged_days, 0) as pending_days
from searches s left join days using (search_id) left join ids using (search_id)
"""

COLLECT_SEARCH_POSTS_SQL = with_id_check(_LINKS_CTE + r"""
, p as (
  select cast(cast(d as bigint) as varchar) as id, fetched_at
  from (select *, try_cast(id as decimal(38,19)) as d from posts_raw)
  where VALID_ID(d, id)),
per_id as (select id, count(*) as n_rows, min(fetched_at) as first_fetched_at from p group by 1)
select h.search_id, h.id, per_id.n_rows, per_id.first_fetched_at
from (select distinct search_id, id from good_links) h join per_id using (id)
""")

PAGE_HARVEST_YIELD_SQL = _LINKS_CTE + _ARCHIVE_IDS_CTE + """
, ps as (select search_id, count(*) as pages, count(*) filter (where html is null) as failed_pages
         from search_pages group by 1),
ls as (select search_id, count(*) as links, count(distinct id) as distinct_ids,
         count(distinct id) filter (where id in (select id from archive)) as archived_ids
       from good_links group by 1)
select search_id, pages, failed_pages, coalesce(links, 0) as links, coalesce(distinct_ids, 0) as distinct_ids,
  coalesce(archived_ids, 0) as archived_ids
from ps left join ls using (search_id)
"""

SCROLL_UNTIL_NO_NEW_IDS_SQL = r"""
with runs0 as (
  select *, last_value(case when scroll = 0 then page_id end ignore nulls) over (
      partition by search_id, day order by fetched_at, page_id rows between unbounded preceding and current row)
    as run_page_id
  from search_pages),
runs as (select *, row_number() over (partition by run_page_id order by fetched_at, page_id) as step
         from runs0 where run_page_id is not null),
hrefs as (
  select run_page_id, step,
    unnest(regexp_extract_all(coalesce(html, ''), '(?is)<a\s[^>]*?\bhref\s*=\s*"([^"]*)"', 1)
        || regexp_extract_all(coalesce(html, ''), '(?is)<a\s[^>]*?\bhref\s*=\s*''([^'']*)''', 1)) as href
  from runs),
ids as (select distinct run_page_id, step, split_part(string_split(href, 'status/')[-1], '/', 1) as id
        from hrefs where contains(href, '/status/')),
first as (select run_page_id, id, min(step) as first_step from ids where id <> '' group by 1, 2),
newc as (select run_page_id, first_step as step, count(*) as new_ids from first group by 1, 2),
stop as (select r.run_page_id, any_value(r.search_id) as search_id, any_value(r.day) as day,
           min(case when coalesce(n.new_ids, 0) = 0 then r.step end) as stop_step, count(*) as n_pages
         from runs r left join newc n on r.run_page_id = n.run_page_id and r.step = n.step group by 1)
select s.run_page_id, s.search_id, s.day,
  coalesce((select list_sort(list(f.id)) from first f where f.run_page_id = s.run_page_id
            and (s.stop_step is null or f.first_step < s.stop_step)), []::varchar[]) as ids,
  coalesce(s.stop_step, s.n_pages)::int as pages_read
from stop s
"""
