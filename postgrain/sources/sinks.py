"""Table sinks.

Nothing here deletes data.  ``write_table`` creates a table and fails if the
path already holds one; ``write_append`` adds files to a table without
rewriting what is there, keeping duplicate rows.  ``VersionedTable`` gives
replace semantics by writing each new content as a version folder of its own
and recording it in an append-only ledger; readers see the newest recorded
version, and older versions stay until their owner removes them.  Tables live
under ``<root>/<namespace>/<table>`` so that each search keyword has its own
folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def namespace_for(keyword: str) -> str:
    """The folder name of a search keyword: lower-cased, ``#`` removed,
    trimmed, so every stage finds the same folder for ``#Cats`` and ``cats``."""
    return keyword.lower().replace("#", "").strip()


def table_location(root: str, namespace: str, table: str) -> str:
    return f"{root.rstrip('/')}/{namespace}/{table}"


def unique_name(prefix: str) -> str:
    """A folder name that sorts by creation time and never repeats."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet table at ``path``; fails if one is already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appended batches may differ in columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


class VersionedTable:
    """A named table replaced by writing new versions.

    ``replace`` writes the rows to a fresh version folder, then appends one
    ledger row naming it; a replace that stops before its ledger row leaves an
    unread folder and changes nothing.  ``read`` returns the newest version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/_versions"

    def ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.ledger_path)
        except AnalysisException:
            return None

    def current_version(self) -> str | None:
        ledger = self.ledger()
        if ledger is None:
            return None
        # One ledger row per replace: small by construction.
        row = ledger.orderBy(F.desc("version")).select("version").first()
        return None if row is None else row["version"]

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        version = unique_name("v-")
        write_table(df, f"{self.path}/{version}", partition_by)
        entry = self.spark.createDataFrame([(version,)], T.StructType([T.StructField("version", T.StringType())]))
        entry.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(self.ledger_path)
        return f"{self.path}/{version}"

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return self.spark.read.parquet(f"{self.path}/{version}")


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` as a new version; returns the
    version folder.  Read it back with ``read_current``."""
    return VersionedTable(df.sparkSession, path).replace(df, partition_by)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path).read()


def write_csv_table(df: DataFrame, path: str) -> str:
    """Write a new CSV table with a header; nested columns are written as
    JSON text and cells are quoted so that quotes and newlines survive."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("quoteAll", True).csv(path))
    return path
