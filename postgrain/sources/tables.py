"""Stored tables.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Readers select columns by name, so Catalyst prunes the scan to the columns
(and nested fields) a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def posts_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive: one row per status fetched, in fetch order."""
    return read_table(spark, root, "posts_raw")


def post_json(spark: SparkSession, root: str) -> DataFrame:
    """Status JSON lines as received: line_id, received_at, line."""
    return read_table(spark, root, "post_json")


def post_cells(spark: SparkSession, root: str) -> DataFrame:
    """The older archive with every cell stored as text."""
    return read_table(spark, root, "post_cells")


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches")


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_pages")


def id_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "id_log")
