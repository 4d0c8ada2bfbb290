"""postgrain: Spark jobs for archives and streams of social-media posts.

The package turns raw statuses (as collected from a post API or harvested
result pages) into one flat clean table and a family of reports: daily
engagement, leaderboards of authors, mentions, hashtags and quoted accounts,
hashtag co-occurrence, TF-IDF key topics, search selections and collection
bookkeeping.  Every operator is a lazy function ``DataFrame -> DataFrame``
built from Spark's own expressions, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions``  column expressions (ids, times, entities, text, links)
* ``operators``  DataFrame operators (cleaning, reports, topics, search, ...)
* ``sources``    readers and writers (Parquet tables, JSON lines, CSV cells)
* ``plans``      multi-report runs and chart series
* ``streaming``  restartable Structured Streaming jobs
* ``jobs``       every job bound to a folder of stored tables
"""

__version__ = "0.1.0"
