"""A keyed table fed by a streaming query's micro-batches.

Aggregations in update mode emit, per micro-batch, the current value of
every key the batch touched.  ``ChangelogSink`` writes each micro-batch
attempt to a folder of its own (``epoch=<n>/attempt=<id>``).  A micro-batch
replayed after a failure writes a second attempt with the same rows, and
readers keep only the last attempt of each epoch, so a replay never counts
twice.  The table's current content is the row of each key from its latest
epoch.  Writes only add folders; ``compact`` writes the current rows as a new
plain table when a reader wants one file set.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.sources.sinks import unique_name, write_table


def write_attempt(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch attempt to a folder of its own."""
    write_table(batch, f"{path}/epoch={epoch_id}/attempt={unique_name('a')}")


def committed_attempts(log: DataFrame) -> DataFrame:
    """Rows of the last attempt of each epoch (attempt names sort by time)."""
    last = log.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return log.join(last, ["epoch", "attempt"], "left_semi").drop("attempt")


class ChangelogSink:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        write_attempt(batch, self.path, epoch_id)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        try:
            log = committed_attempts(spark.read.parquet(self.path))
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("epoch"))
        # Rows of one key: one per epoch that touched it.
        return (log.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
                .drop("_n", "epoch"))

    def compact(self, spark: SparkSession, path: str) -> DataFrame:
        write_table(self.read(spark), path)
        return spark.read.parquet(path)


def run_available(query_writer, checkpoint: str, timeout_s: float | None = None):
    """Start a streaming writer on everything available now and wait for it."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
