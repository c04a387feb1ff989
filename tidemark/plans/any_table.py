"""The replay rules for any keyed table.

A :class:`Layout` names the key, payload and position columns of a table and
its changes. The changes then go through the same steps as a catalog feed:
first arrivals, batch winners, one history of versions per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decide import batch_groups, decide_events, history_to_state, state_history, state_versions
from tidemark.operators.ingest import first_arrivals
from tidemark.operators.receipts import receipts_from_history
from tidemark.plans.incremental import Stored
from tidemark.spec import ARRIVAL, BATCH, BATCH_ORD, EVENT, FEED, KEY, LSN, OP, OP_DELETE, OP_UPDATE, PRICE_TYPE, SEQ
from tidemark.storage import materialize


@dataclass(frozen=True)
class Layout:
    """Column names of a table and its changes."""

    key: str
    payload: Sequence[str]
    #: Columns that order changes, compared left to right.
    position: Sequence[str]
    event: str
    batch: str
    #: True for a delete, false for an insert or update.
    deletes: str
    arrival: str


def _changes(changes: DataFrame, layout: Layout, batch_order: Sequence) -> DataFrame:
    nth = F.array_position(F.array(*map(F.lit, batch_order)), F.col(layout.batch)).cast("int")
    unknown = F.raise_error(F.concat(F.lit("change with an unknown batch: "), F.coalesce(F.col(layout.batch).cast("string"), F.lit("null"))))
    events = changes.select(
        F.lit("").alias(FEED),
        F.col(layout.event).alias(EVENT),
        F.col(layout.arrival).alias(ARRIVAL),
        F.when(nth > 0, F.col(layout.batch).cast("string")).otherwise(unknown).alias(BATCH),
        F.col(layout.key).alias(KEY),
        F.when(F.col(layout.deletes), F.lit(OP_DELETE)).otherwise(F.lit(OP_UPDATE)).alias(OP),
        F.struct(*layout.position).alias(LSN),
        F.lit(0).alias(SEQ),
        F.struct(*layout.payload).alias("name"),
        F.lit(None).cast(PRICE_TYPE).alias("price"),
    )
    labels = F.array(*[F.lit(str(b)) for b in batch_order])
    return first_arrivals(events).withColumn(BATCH_ORD, F.array_position(labels, F.col(BATCH)).cast("int"))


def replay_table(baseline: DataFrame, changes: DataFrame, layout: Layout, batch_order: Sequence) -> Stored:
    """Apply all changes to a table, batch by batch in the given order.

    ``baseline`` has the key and payload columns; its rows are older than every
    change. Of a change delivered several times the first arrival counts. In
    each batch the greatest position of a key wins, and it applies when it is
    greater than the one stored. Payload values may be null; a deleted key stays
    as a row with a null payload. A change of a batch outside ``batch_order``
    stops the run.

    Returns three tables, each written to shared storage: the state (key, payload,
    ``is_deleted``, ``last_change``: the event that wrote the row, null for an
    untouched one), the ledger (one row per event with its decision and winner)
    and the receipts (counts per batch, zeros for a batch without changes).
    """
    events = materialize(_changes(changes, layout, batch_order), "table-changes")
    seed = baseline.select(
        F.lit("").alias(FEED),
        F.col(layout.key).cast(events.schema[KEY].dataType).alias(KEY),
        F.struct(*layout.payload).cast(events.schema["name"].dataType).alias("name"),
        F.lit(None).cast(PRICE_TYPE).alias("price"),
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast(events.schema[LSN].dataType).alias("last_lsn"),
        F.lit(0).alias("last_seq"),
        F.lit(None).cast(events.schema[EVENT].dataType).alias("last_event_id"),
    )
    history = materialize(state_history(state_versions(seed, F.lit(0)), batch_groups(events)), "table-history")
    state = history_to_state(history).select(
        F.col(KEY).alias(layout.key),
        *[F.col(f"name.{c}").alias(c) for c in layout.payload],
        "is_deleted",
        F.col("last_event_id").alias("last_change"),
    )
    ledger = decide_events(events, history).select(
        F.col(EVENT).alias(layout.event),
        F.col(BATCH).alias(layout.batch),
        F.col(KEY).alias(layout.key),
        "decision",
        F.col("winner_event_id").alias("winner"),
    )
    spark = baseline.sparkSession
    labels = spark.createDataFrame([("", str(b), k + 1) for k, b in enumerate(batch_order)], f"{FEED} string, {BATCH} string, {BATCH_ORD} int")
    receipts = receipts_from_history(history, labels).drop(FEED, BATCH_ORD).withColumnRenamed(BATCH, layout.batch)
    return Stored(materialize(state, "table-state"), materialize(ledger, "table-ledger"), materialize(receipts, "table-receipts"))
