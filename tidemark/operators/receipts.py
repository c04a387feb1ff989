"""Per-batch reconciliation receipts and decision counts.

A receipt pairs a batch's decision counts with the state counts right after
that batch. Decision counts come from the batch groups (one row per key and
batch, already pre-aggregated), never from a second pass over the events:
``superseded`` is the sum of ``n - 1`` over the groups. State counts are
running totals of per-batch deltas: an applied version adds a row when the
key had no state, and moves the tombstone count by the change of its
``is_deleted`` flag. Labels with no events get zero decision counts and the
carried-forward state counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import APPLY, BATCH, BATCH_ORD, DECISIONS, FEED, STALE, SUPERSEDED


def batch_decision_counts(ledger: DataFrame) -> DataFrame:
    """Per ``(feed, batch)`` with ledger rows: all, applied, stale and superseded counts."""
    d = F.col("decision")
    return ledger.groupBy(FEED, BATCH).agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.count_if(d == APPLY).alias("applied"),
        F.count_if(d == STALE).alias("stale"),
        F.count_if(d == SUPERSEDED).alias("superseded"),
    )


def decision_distribution(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Events per decision for each feed, all three decisions listed (zero when absent)."""
    counts = ledger.groupBy(FEED, "decision").agg(F.count(F.lit(1)).alias("events"))
    grid = feeds.select(FEED, F.explode(F.array(*[F.lit(d) for d in DECISIONS])).alias("decision"))
    return grid.join(counts, [FEED, "decision"], "left").select(
        FEED, "decision", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def receipts_from_history(history: DataFrame, batch_index: DataFrame, start_ord: DataFrame | None = None) -> DataFrame:
    """Receipts for every label of ``batch_index`` after the seed of ``history``.

    ``start_ord`` (``contract_id, start_ord``) limits receipts to labels after
    a feed's already-applied batches; absent, all labels are covered.
    """
    seed = history.where(F.col("decision").isNull())
    base = seed.groupBy(FEED).agg(
        F.count(F.lit(1)).alias("base_state"),
        F.count_if(F.col("v.is_deleted")).alias("base_deleted"),
    )
    groups = history.where(F.col("decision").isNotNull())
    applied = F.col("decision") == APPLY
    no_prior = F.col("prior").isNull()
    deleted_now = F.col("v.is_deleted").cast("long")
    deleted_before = F.coalesce(F.col("prior.is_deleted").cast("long"), F.lit(0))
    per_batch = groups.groupBy(FEED, BATCH_ORD).agg(
        F.sum("n").alias("raw_events"),
        F.count_if(applied).alias("applied"),
        F.count_if(F.col("decision") == STALE).alias("stale"),
        F.sum(F.col("n") - 1).alias("superseded"),
        F.count_if(applied & no_prior).alias("d_state"),
        F.sum(F.when(applied, deleted_now - deleted_before).otherwise(0)).alias("d_deleted"),
    )
    labels = batch_index.select(FEED, BATCH, BATCH_ORD)
    if start_ord is not None:
        labels = labels.join(start_ord, FEED).where(F.col(BATCH_ORD) > F.col("start_ord")).drop("start_ord")
    r = labels.join(per_batch, [FEED, BATCH_ORD], "left").na.fill(
        0, ["raw_events", "applied", "stale", "superseded", "d_state", "d_deleted"]
    )
    upto = Window.partitionBy(FEED).orderBy(BATCH_ORD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.join(base, FEED, "left").na.fill(0, ["base_state", "base_deleted"])
    state_rows = F.col("base_state") + F.sum("d_state").over(upto)
    deleted_rows = F.col("base_deleted") + F.sum("d_deleted").over(upto)
    r = r.select(
        FEED,
        BATCH,
        BATCH_ORD,
        *[F.col(c).cast("bigint").alias(c) for c in ["raw_events", "applied", "stale", "superseded"]],
        state_rows.cast("bigint").alias("state_rows"),
        (state_rows - deleted_rows).cast("bigint").alias("active_rows"),
        deleted_rows.cast("bigint").alias("deleted_rows"),
    )
    return r


def upsert_receipt(receipts: DataFrame, receipt: DataFrame) -> DataFrame:
    """Insert or replace receipts by ``(contract_id, batch_id)``; the new counts win."""
    keep = receipts.join(receipt.select(FEED, BATCH), [FEED, BATCH], "left_anti")
    return keep.unionByName(receipt.select(*keep.columns))
