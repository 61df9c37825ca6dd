"""Build small extract folders from rows written in a test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from salesmart.schemas import SOURCE_DDL, source_schema


def write_extract(spark, tables: dict[str, list[tuple]]) -> str:
    """Write every source table (empty unless given) into a new folder; return it."""
    folder = tempfile.mkdtemp(prefix="run-extract-")
    for name in SOURCE_DDL:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, source_schema(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def money(x):
    return None if x is None else Decimal(str(x))
