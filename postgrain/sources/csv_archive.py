"""The older archive in CSV cell form, where every cell is text.

Nested cells hold Python literals (single quotes, ``None``, ``True``).  A
small vectorised helper turns each literal into JSON text with
``ast.literal_eval`` (never ``eval``), and Spark's ``from_json`` then reads it
into the struct of its column, keeping only the declared fields.  A cell that
is null or not one complete literal of the right shape becomes null; the row
is kept.  Counts read ``12`` and ``12.0`` as 12 and flags read True/False in
any case.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from postgrain.schema import NESTED_COLUMNS, RAW_STATUS

_FIELD_TYPES = {f.name: f.dataType for f in RAW_STATUS.fields}


def literal_to_json(cell: str | None) -> str | None:
    """JSON text of a Python dict literal, or None when the cell is not one."""
    if cell is None:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    try:
        return json.dumps(value, default=_jsonable)
    except (TypeError, ValueError):
        return None


def _jsonable(v):
    if isinstance(v, (set, frozenset, tuple)):
        return list(v)
    raise TypeError(type(v))


def _cells_to_json(cells: pd.Series) -> pd.Series:
    return cells.map(lambda c: literal_to_json(c) if isinstance(c, str) else None)


# The helper is shipped to the Python workers by value, so they need only the
# standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
literal_cells_to_json = pandas_udf(_cells_to_json, T.StringType())


def decode_nested(cell: str | Column, name: str) -> Column:
    """Decode one Python-literal cell into the struct of column ``name``."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.from_json(literal_cells_to_json(c), _FIELD_TYPES[name], {"mode": "PERMISSIVE"})


def count_text(c: str) -> Column:
    """``12`` or ``12.0`` as 12; anything else null."""
    return F.when(F.col(c).rlike(r"^-?[0-9]+(\.0+)?$"), F.substring_index(c, ".", 1).try_cast("bigint"))


def flag_text(c: str) -> Column:
    low = F.lower(F.col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Typed raw statuses from the CSV-cell archive, one row per input row."""
    cols = []
    for f in RAW_STATUS.fields:
        if f.name in NESTED_COLUMNS:
            cols.append(decode_nested(f.name, f.name).alias(f.name))
        elif f.name in ("retweet_count", "favorite_count"):
            cols.append(count_text(f.name).alias(f.name))
        elif f.name in ("is_quote_status", "truncated"):
            cols.append(flag_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return cells.select(*cols)


def read_csv_table(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """A CSV table with a header, possibly multi-line quoted cells, selected
    by column name (a supplied CSV schema would bind by position)."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .csv(path))
    return df.select(*columns) if columns else df
