"""Tables that corpus jobs read, and tables and binary files that they leave in
the cluster's shared folder.

Files go through Spark's own readers and writers, so they reach any file system
that Spark can, and a task that is run again leaves one copy of its output.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import postgrain
from postgrain.session import run_folder
from postgrain.sources import tables

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Spark give this package to the Python workers, which may not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        root = os.path.dirname(os.path.dirname(os.path.abspath(postgrain.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="postgrain-code-"), "postgrain")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "postgrain"))
        _sent_to.add(context.applicationId)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, for jobs whose tasks run this package's Python code."""
    send_package(spark)
    return tables.read_table(spark, root, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as a Parquet table and read back: later steps neither
    recompute them nor depend on the executors that made them."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_blobs(df: DataFrame, path: str, end: str, rows: int, compression: str = "none") -> None:
    """Write the rows of one binary column as files of at most `rows` of them, so that a file
    can be read as one row whatever the size of a partition; `end` follows every row."""
    (column,) = df.columns
    df.select(F.col(column).cast("string")).write.option("lineSep", end).option("maxRecordsPerFile", rows).text(path, compression=compression)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of the files under `path`, one row each."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
