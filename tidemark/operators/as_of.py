"""Joining facts to the version of a record that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_version(facts: DataFrame, versions: DataFrame, key: str, time: str) -> DataFrame:
    """Attach to each fact the latest version of its key at or before its time, as ``version``.

    ``versions`` has the key, the time since which each is valid (null: always) and a
    struct ``version``, with one row for each key and time. Facts without a
    version get null. All rows of a key meet in one sorted pass of a task, so sum up facts by key and
    time first: a busy key then has one row for each distinct time.
    """
    kept = F.struct(*facts.columns).alias("fact")
    rows = facts.select(key, time, kept).unionByName(versions.select(key, time, "version"), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first(), F.col("fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = rows.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return known.where(F.col("fact").isNotNull()).select("fact.*", "version")


def revenue_by_segment(sales: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly revenue by the segment that customers had when their goods were shipped.

    ``sales``: custkey, shipped (date or timestamp), amount. ``customers``: custkey, segment, valid
    before all changes. ``changes``: custkey, changed (date), orderkey, segment, finished (true
    for a delete); of changes at one time the one with the greatest orderkey counts, in
    whatever order they arrive. ``status`` is live, deleted or unknown (no version);
    only live customers have a segment. Amounts that are null or not finite add nothing.
    """
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    summed = sales.groupBy("custkey", "shipped").agg(F.count("*").alias("lines"), F.sum(amount).alias("revenue"))
    last = changes.groupBy("custkey", F.col("changed").alias("shipped")).agg(F.max_by(F.struct("segment", "finished"), "orderkey").alias("version"))
    first = customers.select("custkey", F.lit(None).cast(changes.schema["changed"].dataType).alias("shipped"), F.struct("segment", F.lit(False).alias("finished")).alias("version"))
    found = with_version(summed, last.unionByName(first), "custkey", "shipped")
    status = F.when(F.col("version").isNull(), "unknown").when(F.col("version.finished"), "deleted").otherwise("live")
    return (
        found.select(F.trunc("shipped", "month").alias("ship_month"), status.alias("status"), "version.segment", "lines", "revenue")
        .withColumn("segment", F.when(F.col("status") == "live", F.col("segment")))
        .groupBy("ship_month", "status", "segment")
        .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
