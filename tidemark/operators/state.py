"""Catalog state rows: seeding from the baseline, rows written by events, counts.

A state row holds the current payload of a key and the position of the
event that wrote it. A delete writes a tombstone (null payload,
``is_deleted``) that is never purged, so a late insert cannot revive it; only
a strictly newer insert or update does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import digits_to_long, parse_price
from tidemark.spec import BASE_PREFIX, EVENT, FEED, KEY, LSN, OP, OP_DELETE, SEQ, STATE_COLUMNS


def seed_state(baseline: DataFrame) -> DataFrame:
    """Live state rows at the takeover position ``(base_lsn, 0, 'BASE-' || product_id)``."""
    return baseline.select(
        FEED,
        KEY,
        F.col("name"),
        parse_price("price").alias("price"),
        F.lit(False).alias("is_deleted"),
        digits_to_long("base_lsn").alias("last_lsn"),
        F.lit(0).cast("int").alias("last_seq"),
        F.concat(F.lit(BASE_PREFIX), F.col(KEY)).alias("last_event_id"),
    )


def event_to_state(events: DataFrame) -> DataFrame:
    """The state row each event would write if applied; deletes become tombstones."""
    is_delete = F.col(OP) == F.lit(OP_DELETE)
    return events.select(
        FEED,
        KEY,
        F.when(~is_delete, F.col("name")).alias("name"),
        F.when(~is_delete, F.col("price")).alias("price"),
        is_delete.alias("is_deleted"),
        F.col(LSN).alias("last_lsn"),
        F.col(SEQ).alias("last_seq"),
        F.col(EVENT).alias("last_event_id"),
    )


def active_catalog(state: DataFrame) -> DataFrame:
    """State rows that are not tombstones, all columns."""
    return state.where(~F.col("is_deleted")).select(*STATE_COLUMNS)


def state_counts(state: DataFrame) -> DataFrame:
    """Per feed: all rows, live rows and tombstones (one partial aggregate)."""
    return state.groupBy(FEED).agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.count_if(~F.col("is_deleted")).alias("active_rows"),
        F.count_if(F.col("is_deleted")).alias("deleted_rows"),
    )
