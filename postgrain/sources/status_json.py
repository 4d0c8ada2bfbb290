"""Status JSON lines.

Each line is one status object in the API's shape.  Lines are parsed with
the declared raw schema (field names matched exactly, extra fields ignored,
escapes decoded).  A JSON number id is kept as its exact digits: the parser
hands a number token to a string field as written, so no digit passes
through a double.  A line that is empty or not one complete JSON object is
malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrain.schema import RAW_COLUMNS, RAW_STATUS


def is_json_object(line: str = "line"):
    """True when the text is a complete JSON object."""
    c = F.col(line)
    # The parser stops at the end of the first value; text after it breaks the array or the object around the line.
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"line":'), c, F.lit("}")))) == 1))
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone, F.lit(False))


def parse_status_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the raw status columns parsed from each line, and ``malformed``."""
    parsed = F.from_json(F.col(line_col), RAW_STATUS, {"mode": "PERMISSIVE"})
    out = lines.withColumn("_status", parsed).withColumn("malformed", ~is_json_object(line_col))
    return out.select(*[c for c in lines.columns if c != line_col], "malformed",
                      *[F.when(~F.col("malformed"), F.col("_status")[c]).alias(c) for c in RAW_COLUMNS])


def status_rows(lines: DataFrame) -> DataFrame:
    """Statuses parsed from well-formed lines: line_id, the raw columns, received_at."""
    p = parse_status_lines(lines)
    return p.where(~F.col("malformed")).select("line_id", *RAW_COLUMNS, "received_at")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines, kept whole with their line_id for inspection."""
    return (parse_status_lines(lines).where(F.col("malformed"))
            .select("line_id", "received_at").join(lines.select("line_id", "line"), "line_id"))


def ingestible_statuses(lines: DataFrame) -> DataFrame:
    """Well-formed statuses that carry entities: the rows appended to the raw table."""
    return status_rows(lines).where(F.col("entities").isNotNull())


def as_raw_rows(statuses: DataFrame) -> DataFrame:
    """Parsed statuses in the raw archive's layout: fetched_at is the receive
    time and the lookup batch is unknown."""
    return statuses.select(*RAW_COLUMNS, F.col("received_at").alias("fetched_at"),
                           F.lit(None).cast("bigint").alias("batch_id"), "line_id")


def read_status_json_files(spark, path: str) -> DataFrame:
    """Status JSON Lines files (one object per line) read with the raw
    schema.  Malformed lines keep their text in ``_corrupt_record`` and null
    fields, so they can be quarantined instead of failing the read."""
    from pyspark.sql import types as T
    schema = T.StructType(RAW_STATUS.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
