"""The raw post table as a growing folder of appended batches.

Appends only add files, so existing rows are never rewritten, and a batch
whose columns differ from earlier ones is read back by column name with the
missing columns null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.schema import RAW_ARCHIVE, RAW_COLUMNS
from postgrain.sources.sinks import read_appended, write_append
from postgrain.sources.status_json import as_raw_rows, status_rows

RAW_TABLE_COLUMNS = RAW_COLUMNS + ["fetched_at", "batch_id", "line_id"]


def append_status_lines(lines: DataFrame, path: str) -> str:
    """Parse well-formed JSON lines and append them, unvalidated and with
    duplicates kept, to the raw table at ``path``."""
    return write_append(as_raw_rows(status_rows(lines)), path)


def read_raw_table(spark: SparkSession, *paths: str) -> DataFrame:
    """The rows of one or more folders, by column name; missing columns are null."""
    types = {f.name: f.dataType for f in RAW_ARCHIVE.fields}
    tables = [read_appended(spark, path) for path in paths]
    return reduce(DataFrame.unionByName, [df.select(*[
        F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "bigint")).alias(c) for c in RAW_TABLE_COLUMNS])
        for df in tables])
