"""A table keyed by id, upserted batch by batch.

Each merge writes the merged table to a new version folder and then records
the batch and that folder in a small append-only ledger.  Merging a batch
that the ledger already holds does nothing, so re-running a merge with the
same input changes nothing; a merge that stopped before its ledger entry
leaves a folder that is never read.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.operators.archive import empty_snapshot_table, merge_snapshots
from postgrain.sources.sinks import unique_name, write_table


def _content_name(rows: DataFrame) -> str:
    """A name that equal rows share in any order."""
    number = F.conv(F.substring(F.md5(F.to_json(F.struct("*"))), 1, 15), 16, 10).cast("decimal(38,0)")
    count, total = rows.agg(F.count(F.lit(1)), F.sum(number)).first()
    return f"{count}-{total or 0}"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _ledger(self) -> list[tuple[str, int, str]]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/_ledger").collect()
        except AnalysisException:
            return []
        # One row per merge ever made: small by construction.
        return [(r["batch"], r["version"], r["folder"]) for r in rows]

    def read(self) -> DataFrame:
        ledger = self._ledger()
        if not ledger:
            return empty_snapshot_table(self.spark)
        folder = max(ledger, key=lambda e: e[1])[2]
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def merge(self, updates: DataFrame, batch: str | None = None) -> bool:
        """Merge ``updates``; False if already merged.  A batch is known by its rows, or by ``batch`` if given."""
        batch = batch or _content_name(updates)
        ledger = self._ledger()
        if any(b == batch for b, _, _ in ledger):
            return False
        version = max((v for _, v, _ in ledger), default=0) + 1
        folder = unique_name(f"v{version}-")
        merged = merge_snapshots(self.read(), updates)
        write_table(merged, f"{self.path}/{folder}")
        entry = self.spark.createDataFrame([(batch, version, folder)], "batch string, version int, folder string")
        entry.withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(f"{self.path}/_ledger")
        return True
