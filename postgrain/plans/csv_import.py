"""Import of an older archive from CSV files into the raw archive.

Rows without a valid id or without entities are set aside.  Of the others, those
whose id the archive lacks are appended to it as a batch of their own, repeats
included, so importing the same files again adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.functions.ids import valid_id
from postgrain.operators.collection import archive_ids
from postgrain.schema import RAW_COLUMNS
from postgrain.sources.csv_archive import decode_cells, read_csv_table
from postgrain.sources.raw_table import read_raw_table
from postgrain.sources.sinks import read_appended, unique_name, write_append, write_replace, write_table


def imported_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """The rows that imports have added under ``out``, or None before the first."""
    try:
        return read_appended(spark, f"{out}/raw")
    except AnalysisException:
        return None


def import_csv_archive(spark: SparkSession, csv_path: str, archive_path: str, out: str) -> int:
    """Import the CSV files at ``csv_path``; returns the number of rows added.

    ``archive_path`` holds the raw archive, which is left as it is: new rows go to
    ``out/raw``, to be read together with it, and rejected ones replace ``out/rejected``."""
    typed_path = write_table(decode_cells(read_csv_table(spark, csv_path, RAW_COLUMNS)), f"{out}/typed/{unique_name('run-')}")
    typed = spark.read.parquet(typed_path).withColumn("_id", valid_id("id"))
    accepted = F.col("_id").isNotNull() & F.col("entities").isNotNull()
    write_replace(typed.where(~accepted).drop("_id"), f"{out}/rejected")
    held = archive_ids(read_raw_table(spark, archive_path))
    before = imported_rows(spark, out)
    if before is not None:
        held = held.unionByName(before.select("id").distinct())
    new = typed.where(accepted).withColumn("id", F.col("_id")).drop("_id").join(held, "id", "left_anti").select(RAW_COLUMNS)
    count = new.count()
    if count or before is None:
        write_append(new, f"{out}/raw")
    return count


def imported_posts(rows: DataFrame) -> DataFrame:
    """Per imported id, its rows and the highest counts among them."""
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("retweet_count").alias("retweet_count"),
        F.max("favorite_count").alias("favorite_count"), F.max("user.followers_count").alias("followers_count"))
