"""Helpers for tables with any further columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(table: DataFrame, value: Column, test: str) -> DataFrame:
    """The rows whose ``value`` (computed once) passes ``test``, an SQL condition on it; columns stay as they are."""
    rows = table.select(F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row"), value.alias("value"))
    return rows.where(test).select("row.*")


def remainder(doc_id: Column, parts: int) -> Column:
    """The CRC-32 of an id as text, modulo ``parts``: a fixed split into folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))
