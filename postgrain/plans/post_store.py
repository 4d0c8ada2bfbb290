"""Posts stored for repeated searches.

A search over the raw archive reads all of it.  ``PostStore`` keeps copies laid
out so that a search reads little more than it returns:

* ``write_posts``: posts by UTC day, in the order of their ids, with Bloom filters
  of the ids.  Searches for a period read its days (``in_periods``), and lookups
  of a few ids skip the row groups without them (``with_ids``).
* ``write_words``: which posts have a word, in the order of the words, so that a
  query search reads its words' part of the index and no text (``with_words``).
* ``write_reach``: posts by the magnitude of their retweets, so that the most
  retweeted ones are read without the many that have few (``most_retweeted``).

Each is a new table under the store's folder, spread over tasks by ranges, so that
a busy day or a frequent word is several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.operators.clean import posts, with_post_time
from postgrain.operators.search import count_rows, period_matches, query_search_words, text_tokens, utc_date

#: Keys that are looked up by a filter; more are joined.
FILTER_KEYS = 1000


def rows_with(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose `column` is among `keys` (one column).  A few keys become a filter,
    which Parquet checks against ranges and Bloom filters before it reads a row group."""
    keys = keys.toDF(column).where(F.col(column).isNotNull()).distinct()
    few = [row[0] for row in keys.limit(FILTER_KEYS + 1).collect()]
    if len(few) <= FILTER_KEYS:
        return table.where(F.col(column).isin(few))
    return table.join(keys, column, "left_semi")


class PostStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write_posts(self, raw: DataFrame, row_group_bytes: int = 128 << 20) -> None:
        """Store the valid posts of `raw`, all columns, with their time (ts) and its UTC day."""
        rows = with_post_time(posts(raw)).drop("ts_local").withColumn("day", utc_date("ts"))
        (rows.repartitionByRange("day", "id").sortWithinPartitions("day", "id").write.partitionBy("day")
         .option("parquet.bloom.filter.enabled#id", "true").option("parquet.bloom.filter.adaptive.enabled", "true").option("parquet.block.size", row_group_bytes)
         .parquet(f"{self.path}/posts"))

    def in_periods(self, searches: DataFrame) -> DataFrame:
        """(search_id, id, rows): posts whose time falls in each search's period."""
        return count_rows(period_matches(searches, self._read("posts").withColumnRenamed("day", "d")))

    def with_ids(self, ids: DataFrame) -> DataFrame:
        """The stored rows of the posts named in `ids` (one column)."""
        return rows_with(self._read("posts"), "id", ids)

    def write_words(self, raw: DataFrame) -> None:
        """Store (word, id, version, rows): the posts with each word.  A version is one text of a post."""
        version = F.xxhash64("full_text").alias("version")
        texts = posts(raw).groupBy("id", version).agg(F.first("full_text").alias("text"), F.count(F.lit(1)).alias("rows"))
        index = texts.select(F.explode(F.array_distinct(text_tokens("text"))).alias("word"), "id", "version", "rows")
        index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{self.path}/words")

    def with_words(self, searches: DataFrame) -> DataFrame:
        """(search_id, id, rows): posts with every word of each query search."""
        words = query_search_words(searches)
        found = rows_with(self._read("words"), "word", words.select("token")).join(words.withColumnRenamed("token", "word"), "word")
        whole = found.groupBy("search_id", "id", "version", "n_words").agg(
            F.count(F.lit(1)).alias("found"), F.first("rows").alias("rows")).where("found = n_words")
        return whole.groupBy("search_id", "id").agg(F.sum("rows").alias("rows"))

    def write_reach(self, clean: DataFrame) -> None:
        """Store clean posts by the number of binary digits of their retweets; null counts as -1."""
        retweets = F.coalesce("retweet_count", F.lit(-1))
        magnitude = F.when(retweets < 0, -1).when(retweets == 0, 0).otherwise(F.length(F.bin(retweets)))
        rows = clean.withColumn("magnitude", magnitude)
        rows.repartitionByRange("magnitude", "retweet_count", "id").write.partitionBy("magnitude").parquet(f"{self.path}/reach")

    def most_retweeted(self, n: int) -> DataFrame:
        """At least the `n` most retweeted posts, or all; order them by retweets for the first ones."""
        rows = self._read("reach")
        least, held = None, 0
        for magnitude, count in sorted(rows.groupBy("magnitude").count().collect(), reverse=True):  # 65 at most
            least, held = magnitude, held + count
            if held >= n:
                break
        return rows.where(F.col("magnitude") >= (-1 if least is None else least)).drop("magnitude")
