"""Batch-at-a-time application against stored state, ledger and receipts.

This is the daily-run path: the published result of the batches so far is
read back, one batch label per feed is applied, and the new state, the
appended ledger rows and the upserted receipts are written. It keeps three
guarantees that make any replay harmless:

* ledger rows are write-once: decisions are appended only for event ids
  not yet in the ledger;
* the merge source is the *stored* APPLY rows of the batch, and a matched
  state row is replaced only by a strictly greater position;
* a receipt is upserted, so replaying an older batch refreshes its state
  counts to the current ones while its decision counts stay the same.

Only the keys a batch touches take part in the decision join. The merge is one
outer join by key, so the state is shuffled once however large the batch is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.position import position
from tidemark.operators.decide import batch_groups, decide_events, state_history, state_versions
from tidemark.operators.receipts import upsert_receipt
from tidemark.operators.state import event_to_state, state_counts
from tidemark.spec import (
    APPLY,
    BATCH,
    BATCH_ORD,
    EVENT,
    EVENT_COLUMNS,
    FEED,
    FEED_KEY,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    RECEIPT_COLUMNS,
    RECEIPT_SCHEMA,
    STALE,
    STATE_COLUMNS,
    STATE_SCHEMA,
    SUPERSEDED,
)
from tidemark.storage import Files, clustered, materialize


@dataclass(frozen=True)
class Stored:
    """A result as stored between runs: state, ledger and receipts."""

    state: DataFrame
    ledger: DataFrame
    receipts: DataFrame


def empty_result(spark: SparkSession, state: DataFrame) -> Stored:
    """A result before any batch: the seeded state, no ledger rows, no receipts."""
    return Stored(
        state=state.select(*STATE_COLUMNS),
        ledger=spark.createDataFrame([], LEDGER_SCHEMA),
        receipts=spark.createDataFrame([], RECEIPT_SCHEMA),
    )


def batch_events(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Events of the raw log delivered under the given ``(contract_id, batch_id)`` labels."""
    if BATCH_ORD in raw.columns:
        return raw.join(labels.select(FEED, BATCH), [FEED, BATCH], "left_semi")
    return raw.join(labels.select(FEED, BATCH, BATCH_ORD), [FEED, BATCH], "inner")


def decide_batch(events: DataFrame, state: DataFrame) -> DataFrame:
    """Decisions for one batch per feed, judged against ``state`` (rows as :func:`decide_events`)."""
    groups = batch_groups(events)
    touched = state.join(groups.select(*FEED_KEY), FEED_KEY, "left_semi")
    history = state_history(state_versions(touched, F.lit(0)), groups)
    return decide_events(events, history)


def applied_events(raw: DataFrame, ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """The merge source of a batch: its events whose stored decision is APPLY (one per key)."""
    applied = ledger.where(F.col("decision") == APPLY).join(labels.select(FEED, BATCH), [FEED, BATCH], "left_semi")
    return raw.join(applied.select(FEED, EVENT), [FEED, EVENT], "left_semi").select(*EVENT_COLUMNS)


def merge_state(state: DataFrame, applied: DataFrame) -> DataFrame:
    """Upsert applied events: replace a matched row only with a strictly newer position.

    Unmatched keys are inserted (deletes as tombstones); rows of keys the
    batch does not touch pass through unchanged.
    """
    old = state.select(*FEED_KEY, F.struct(*[F.col(c) for c in STATE_COLUMNS[2:]]).alias("old"))
    new = event_to_state(applied).select(*FEED_KEY, F.struct(*[F.col(c) for c in STATE_COLUMNS[2:]]).alias("new"))
    newer = F.col("old").isNull() | (
        position("new.last_lsn", "new.last_seq", "new.last_event_id")
        > position("old.last_lsn", "old.last_seq", "old.last_event_id")
    )
    chosen = F.when(F.col("new").isNotNull() & newer, F.col("new")).otherwise(F.col("old"))
    merged = old.join(new, FEED_KEY, "full").select(*FEED_KEY, chosen.alias("s"))
    return merged.select(*FEED_KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[2:]])


def append_ledger(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """The ledger plus decisions whose ``(contract_id, event_id)`` is not present yet."""
    new = decisions.select(*LEDGER_COLUMNS).join(ledger.select(FEED, EVENT), [FEED, EVENT], "left_anti")
    return ledger.unionByName(new)


def batch_receipt(ledger: DataFrame, state: DataFrame, labels: DataFrame) -> DataFrame:
    """Receipts of the given labels: their ledger counts and the counts of ``state``."""
    d = F.col("decision")
    counts = (
        ledger.join(labels.select(FEED, BATCH), [FEED, BATCH], "left_semi")
        .groupBy(FEED, BATCH)
        .agg(
            F.count(F.lit(1)).alias("raw_events"),
            F.count_if(d == APPLY).alias("applied"),
            F.count_if(d == STALE).alias("stale"),
            F.count_if(d == SUPERSEDED).alias("superseded"),
        )
    )
    r = (
        labels.select(FEED, BATCH)
        .join(counts, [FEED, BATCH], "left")
        .join(state_counts(state), FEED, "left")
        .na.fill(0, [c for c in RECEIPT_COLUMNS[2:]])
    )
    return r.select(FEED, BATCH, *[F.col(c).cast("bigint").alias(c) for c in RECEIPT_COLUMNS[2:]])


def apply_batch(result: Stored, raw: DataFrame, labels: DataFrame) -> tuple[Stored, DataFrame]:
    """Decide, merge and write the receipt of one batch label per feed.

    ``labels`` holds ``(contract_id, batch_id, batch_ord)``, at most one row
    per feed. Returns the new result and the ledger rows appended by this
    step (empty when the batch was applied before). They and the new state are
    stored once for all that read them. An event id can only be in the ledger
    under the batch of its first arrival, so the rest of the ledger is not looked at.
    """
    events = batch_events(raw, labels)
    logged = result.ledger.join(F.broadcast(labels.select(FEED, BATCH)), [FEED, BATCH], "left_semi")
    decisions = decide_batch(events, result.state)
    appended = decisions.select(*LEDGER_COLUMNS).join(logged.select(FEED, EVENT), [FEED, EVENT], "left_anti")
    appended = materialize(appended, "decided")
    decided = logged.unionByName(appended)
    state = materialize(merge_state(result.state, applied_events(events, decided, labels)), "state")
    receipts = upsert_receipt(result.receipts, batch_receipt(decided, state, labels))
    return Stored(state=state, ledger=result.ledger.unionByName(appended), receipts=receipts), appended


class ResultStore:
    """Stored results in a shared folder.

    Layout: ``state/<step>/`` and ``receipts/<step>/`` are immutable
    snapshots, ``ledger/`` is append-only and partitioned by feed and batch,
    and ``steps/<step>`` marks a committed step. A step's files are written
    before its marker, so a reader that follows markers never sees a half
    written step, and a retried step appends no ledger row twice because
    appends skip event ids already present.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)

    def committed(self, step: str) -> bool:
        return self.files.exists(f"{self.root}/steps/{step}")

    def append_ledger(self, rows: DataFrame) -> None:
        clustered(rows).write.mode("append").partitionBy(FEED, BATCH).parquet(f"{self.root}/ledger")

    def ledger(self) -> DataFrame:
        path = f"{self.root}/ledger"
        if not self.files.exists(path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)

    def write_state(self, step: str, state: DataFrame) -> DataFrame:
        state.write.mode("overwrite").parquet(f"{self.root}/state/{step}")
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/state/{step}").select(*STATE_COLUMNS)

    def write_receipts(self, step: str, receipts: DataFrame) -> None:
        receipts.write.mode("overwrite").parquet(f"{self.root}/receipts/{step}")

    def mark(self, step: str) -> None:
        self.files.write_text(f"{self.root}/steps/{step}", step)

    def save(self, step: str, result: Stored) -> Stored:
        """Store a whole result (for example a backfill) as ``step``."""
        self.append_ledger(result.ledger)
        self.write_state(step, result.state)
        self.write_receipts(step, result.receipts)
        self.mark(step)
        return self.read(step)

    def read(self, step: str) -> Stored:
        spark = self.spark
        return Stored(
            state=spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/state/{step}").select(*STATE_COLUMNS),
            ledger=self.ledger(),
            receipts=spark.read.schema(RECEIPT_SCHEMA).parquet(f"{self.root}/receipts/{step}").select(*RECEIPT_COLUMNS),
        )


def apply_and_commit(store: ResultStore, step: str, prev: Stored, raw: DataFrame, labels: DataFrame) -> Stored:
    """:func:`apply_batch` with each table written before the next reads it.

    ``labels`` holds ``(contract_id, batch_id, batch_ord)``, at most one row per
    feed. ``raw`` and the stored ledger are partitioned by feed and batch, so
    joining them to the labels reads only the partitions of this step: an
    event id can only be in the ledger under the batch
    of its first arrival. The ledger rows are appended first, the merge reads
    the stored APPLY rows back, and the receipt counts the written state; the
    step marker is written last. A step already committed is not applied again.
    """
    if store.committed(step):
        return store.read(step)
    here = labels.select(FEED, BATCH)
    events = raw.join(here, [FEED, BATCH], "left_semi")
    decisions = decide_batch(events, prev.state)
    logged = prev.ledger.join(here, [FEED, BATCH], "left_semi").select(FEED, EVENT)
    store.append_ledger(decisions.select(*LEDGER_COLUMNS).join(logged, [FEED, EVENT], "left_anti"))
    ledger = store.ledger().join(here, [FEED, BATCH], "left_semi")
    applied = events.join(ledger.where(F.col("decision") == APPLY).select(FEED, EVENT), [FEED, EVENT], "left_semi")
    state = store.write_state(step, merge_state(prev.state, applied.select(*EVENT_COLUMNS)))
    store.write_receipts(step, upsert_receipt(prev.receipts, batch_receipt(ledger, state, labels)))
    store.mark(step)
    return store.read(step)
