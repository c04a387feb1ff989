"""Row numbers within groups of a globally sorted table, without a one-task group.

``row_number()`` over ``Window.partitionBy(group)`` sends each whole group to
one task; a feed's full ledger or a product holding a third of all events
would not fit. Here the table is range-partitioned on the group and order
keys and sorted, so a large group spreads over several partitions. Rows are
stored with their place in their partition. A group's rows in one partition are a
slice; the sizes of its earlier slices, a running sum over one row per slice, turn
places into numbers, so the rows are shuffled only once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.storage import materialize


def ordinal(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str = "ordinal",
    keep: list[str] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    The group and order keys together must identify a row, so the numbering
    is deterministic. With ``keep``, only the group's and these columns are stored and returned.
    Set ``few_groups`` when a list of all groups fits in every task.
    """
    order = [*[F.col(c).asc() for c in group_cols], *order_cols]
    kept = df.columns if keep is None else [*group_cols, *keep]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(*kept, F.monotonically_increasing_id().alias("_at"))
    # The upper bits of these ids hold the partition.
    stored = materialize(ranged, "ordinal").withColumn("_part", F.shiftright("_at", 33))
    return number_slices(stored, group_cols, "_part", "_at", name, few_groups).drop("_part", "_at")


def number_slices(stored: DataFrame, group_cols: list[str], part: str, at: str, name: str, few_groups: bool) -> DataFrame:
    """Number each group's rows from 1 by ``part`` and ``at``; within a group's part, ``at`` has no gaps."""
    earlier = Window.partitionBy(*group_cols).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    slices = stored.groupBy(*group_cols, part).agg(F.min(at).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    keys = [*group_cols, part]
    shifts = slices.select(*[F.col(c).alias(f"_slice_{c}") for c in keys], (before - F.col("_first") + 1).alias("_shift"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_slice_{c}")) for c in keys])
    out = stored.join(F.broadcast(shifts) if few_groups else shifts, same)
    return out.withColumn(name, (F.col(at) + F.col("_shift")).cast("long")).select(*stored.columns, name)
