"""Typing, first-arrival deduplication and batch selection of delivered events.

Delivery is at least once, so an ``event_id`` can land several times with a
different batch label, position or payload. The first arrival (least
``arrival_seq``) is the event; later copies are dropped. Deduplication is a
grouped ``min`` over a struct led by ``arrival_seq``: the partial aggregate
collapses copies on the map side, so even an event id copied millions of
times never reaches one task whole, and no arbitrary copy is kept (unlike
``dropDuplicates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import digits_to_int, digits_to_long, empty_to_null, parse_price
from tidemark.spec import ARRIVAL, BATCH, BATCH_ORD, EVENT, EVENT_COLUMNS, FEED, KEY, LSN, OP, OP_DELETE, SEQ


def type_events(deliveries: DataFrame, *keep: str) -> DataFrame:
    """Cast raw delivery text to typed change events, one row per delivery row.

    Empty text becomes null, positions become BIGINT/INT, prices
    DECIMAL(10,2) rounded half away from zero; deletes carry no payload.
    Columns named in ``keep`` stay as they are.
    """
    is_delete = F.coalesce(F.col(OP) == F.lit(OP_DELETE), F.lit(False))
    return deliveries.select(
        F.col(FEED),
        F.col(ARRIVAL).cast("bigint").alias(ARRIVAL),
        empty_to_null(EVENT).alias(EVENT),
        empty_to_null(BATCH).alias(BATCH),
        empty_to_null(KEY).alias(KEY),
        empty_to_null(OP).alias(OP),
        digits_to_long(LSN).alias(LSN),
        digits_to_int(SEQ).alias(SEQ),
        F.when(~is_delete, empty_to_null("name")).alias("name"),
        F.when(~is_delete, parse_price("price")).alias("price"),
        *keep,
    )


def first_arrivals(typed: DataFrame, *keep: str) -> DataFrame:
    """Keep the least-``arrival_seq`` row of each ``(contract_id, event_id)``, with the further columns ``keep``."""
    rest = [c for c in [*EVENT_COLUMNS, *keep] if c not in (FEED, EVENT, ARRIVAL)]
    first = typed.groupBy(FEED, EVENT).agg(F.min(F.struct(ARRIVAL, *rest)).alias("_r"))
    return first.select(FEED, EVENT, *[F.col(f"_r.{c}").alias(c) for c in [ARRIVAL, *rest]])


def last_arrivals(typed: DataFrame) -> DataFrame:
    """Keep the greatest-``arrival_seq`` row of each ``(contract_id, event_id)``."""
    rest = [c for c in EVENT_COLUMNS if c not in (FEED, EVENT, ARRIVAL)]
    last = typed.groupBy(FEED, EVENT).agg(F.max(F.struct(ARRIVAL, *rest)).alias("_r"))
    return last.select(FEED, EVENT, *[F.col(f"_r.{c}").alias(c) for c in [ARRIVAL, *rest]])


def dedupe_events(typed: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """First arrivals of events not already in ``seen`` (an earlier raw log)."""
    first = first_arrivals(typed)
    if seen is not None:
        first = first.join(seen.select(FEED, EVENT), [FEED, EVENT], "left_anti")
    return first


def with_batch_ord(events: DataFrame, batch_index: DataFrame) -> DataFrame:
    """Attach each event's 1-based batch position from the contract's batch order."""
    return events.join(batch_index.select(FEED, BATCH, BATCH_ORD), [FEED, BATCH], "inner")


def select_batch(events: DataFrame, label: str) -> DataFrame:
    """Events delivered under one exact batch label (no trimming, case kept)."""
    return events.where(F.col(BATCH) == F.lit(label))
