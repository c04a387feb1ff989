"""The three landed input tables of a catalog change-data-capture load.

* ``load_contracts``: one row per feed contract (batch order, position order).
* ``catalog_baseline``: the catalog of every feed at takeover, as raw text.
* ``change_deliveries``: every delivered change row in landing order, as raw text.

Reads are plain Parquet scans; Catalyst prunes columns and pushes filters into
them, so later operators never need to select columns up front.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedTables:
    contracts: DataFrame
    baseline: DataFrame
    deliveries: DataFrame


def read_feed_tables(spark: SparkSession, folder: str) -> FeedTables:
    """Read ``load_contracts``, ``catalog_baseline`` and ``change_deliveries`` from ``folder``."""
    folder = folder.rstrip("/")
    return FeedTables(
        contracts=spark.read.parquet(f"{folder}/load_contracts.parquet"),
        baseline=spark.read.parquet(f"{folder}/catalog_baseline.parquet"),
        deliveries=spark.read.parquet(f"{folder}/change_deliveries.parquet"),
    )


def local_table(spark: SparkSession, **columns: list) -> DataFrame:
    """A small table of texts or whole numbers (INT) whose size Spark knows, so that joins with it need no shuffle."""
    arrays = [pa.array(v, pa.int32() if v and isinstance(v[0], int) else pa.string()) for v in columns.values()]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))
