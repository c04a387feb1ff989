"""Batch winners, prior positions and APPLY / STALE / SUPERSEDED decisions.

Within one batch, each ``(feed, key)`` group has one winner: the event with
the greatest position. The winner applies when the key has no state row yet
or its position is strictly greater than the stored one; otherwise it is
stale. Every other event of the group is superseded.

Scale notes. Winners come from a grouped ``max`` over a position-led struct,
a partial aggregate, so a product receiving a third of all events is
collapsed on the map side before any shuffle. The prior state of a key only
needs one row per (key, batch), so the per-key window that carries it forward
holds at most one row per batch label, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordinal import ordinal
from tidemark.functions.position import position
from tidemark.sources.tables import local_table
from tidemark.spec import (
    APPLY,
    ARRIVAL,
    BATCH,
    BATCH_ORD,
    EVENT,
    FEED,
    KEY,
    LEDGER_COLUMNS,
    LSN,
    OP,
    OP_DELETE,
    SEQ,
    STALE,
    SUPERSEDED,
)


def version(pos: Column, ord_: Column, is_deleted: Column, name: Column, price: Column) -> Column:
    """A state version: ordered by position, then earlier batch first on a tie.

    ``neg_ord`` makes the earlier of two identical positions the greater
    version, so a re-delivered equal position never replaces the state.
    """
    return F.struct(
        pos.alias("pos"),
        (-ord_).alias("neg_ord"),
        is_deleted.alias("is_deleted"),
        name.alias("name"),
        price.alias("price"),
    )


def batch_groups(events: DataFrame) -> DataFrame:
    """One row per ``(feed, key, batch_ord)``: the winner and the group size.

    Columns: ``contract_id, product_id, batch_ord, batch_id, n, winner``
    where ``winner`` holds position, op and payload of the greatest position.
    """
    w = F.max(
        F.struct(
            position(LSN, SEQ, EVENT).alias("pos"),
            F.col(OP).alias("op"),
            F.col("name").alias("name"),
            F.col("price").alias("price"),
            F.col(BATCH).alias("batch"),
        )
    )
    return events.groupBy(FEED, KEY, BATCH_ORD).agg(w.alias("winner"), F.count(F.lit(1)).alias("n")).select(
        FEED, KEY, BATCH_ORD, F.col("winner.batch").alias(BATCH), "n", "winner"
    )


def state_versions(state: DataFrame, ord_: Column) -> DataFrame:
    """Stored state rows as versions at batch position ``ord_`` (0 for a baseline)."""
    is_deleted = F.col("is_deleted")
    return state.select(
        FEED,
        KEY,
        ord_.cast("int").alias(BATCH_ORD),
        F.lit(None).cast("string").alias(BATCH),
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("string").alias("winner_op"),
        F.lit(None).cast("string").alias("winner_event_id"),
        version(position("last_lsn", "last_seq", "last_event_id"), ord_, is_deleted, F.col("name"), F.col("price")).alias("v"),
    )


def group_versions(groups: DataFrame) -> DataFrame:
    """Each batch group's winner as the version it would write."""
    wo = F.col("winner.op")
    is_delete = wo == F.lit(OP_DELETE)
    return groups.select(
        FEED,
        KEY,
        F.col(BATCH_ORD).cast("int").alias(BATCH_ORD),
        BATCH,
        "n",
        wo.alias("winner_op"),
        F.col("winner.pos.eid").alias("winner_event_id"),
        version(
            F.col("winner.pos"),
            F.col(BATCH_ORD),
            is_delete,
            F.when(~is_delete, F.col("winner.name")),
            F.when(~is_delete, F.col("winner.price")),
        ).alias("v"),
    )


def state_history(seed: DataFrame, groups: DataFrame) -> DataFrame:
    """Every state version of every key in batch order, with its prior version.

    ``seed`` is state rows as versions (:func:`state_versions`), ``groups``
    the batch winners (:func:`batch_groups`). Because state only changes to a
    strictly greater position, the state before batch *k* is the greatest
    version among the seed and all winners of earlier batches; one window
    computes it for any number of batches, so the shuffle count does not
    grow with the number of batches.

    Adds ``prior`` (null when the key had no state row) and ``decision``
    (``APPLY`` or ``STALE`` for batch groups, null for seed rows).
    """
    return _judged(seed.unionByName(group_versions(groups)))


def _judged(h: DataFrame) -> DataFrame:
    before = Window.partitionBy(FEED, KEY).orderBy(BATCH_ORD).rangeBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("prior", F.max("v").over(before))
    applies = F.col("prior").isNull() | (F.col("v.pos") > F.col("prior.pos"))
    decision = F.when(F.col(BATCH).isNull(), F.lit(None).cast("string")).when(applies, F.lit(APPLY)).otherwise(F.lit(STALE))
    return h.withColumn("decision", decision)


def stored_history(seed: DataFrame, events: DataFrame) -> DataFrame:
    """:func:`state_history` of a stored event log, with one shuffle for nearly all products.

    Versions and groups of a product are found in the task that gets all its
    rows. Products that may hold more than a thousandth of the events are kept
    apart; their groups are formed before the shuffle by key.
    """
    frequent = events.select(F.struct(FEED, KEY).alias("k")).freqItems(["k"], 0.001).first()[0]
    busy = F.broadcast(local_table(events.sparkSession, **{FEED: [k[FEED] for k in frequent], KEY: [k[KEY] for k in frequent]}))
    calm = group_versions(
        events.join(busy, [FEED, KEY], "left_anti").select(
            FEED, KEY, BATCH_ORD, BATCH, F.lit(1).cast("long").alias("n"), F.struct(position(LSN, SEQ, EVENT).alias("pos"), OP, "name", "price").alias("winner")
        )
    )
    rows = seed.join(busy, [FEED, KEY], "left_anti").unionByName(calm).repartition(FEED, KEY)
    best = F.max(F.struct("v", BATCH, "winner_op", "winner_event_id")).alias("best")
    groups = rows.groupBy(FEED, KEY, BATCH_ORD).agg(F.sum("n").alias("n"), best).select(FEED, KEY, BATCH_ORD, "n", "best.*")
    rest = state_history(seed.join(busy, [FEED, KEY], "left_semi"), batch_groups(events.join(busy, [FEED, KEY], "left_semi")))
    return rest.unionByName(_judged(groups))


def history_to_state(history: DataFrame, upto: Column | int | None = None) -> DataFrame:
    """State after all versions (or after batch position ``upto``): the greatest version per key."""
    h = history if upto is None else history.where(F.col(BATCH_ORD) <= upto)
    s = h.groupBy(FEED, KEY).agg(F.max("v").alias("v"))
    return s.select(
        FEED,
        KEY,
        F.col("v.name").alias("name"),
        F.col("v.price").alias("price"),
        F.col("v.is_deleted").alias("is_deleted"),
        F.col("v.pos.lsn").alias("last_lsn"),
        F.col("v.pos.seq").alias("last_seq"),
        F.col("v.pos.eid").alias("last_event_id"),
    )


def group_decisions(history: DataFrame) -> DataFrame:
    """Batch-group rows of a history (seed rows removed)."""
    return history.where(F.col("decision").isNotNull())


def decide_events(events: DataFrame, history: DataFrame) -> DataFrame:
    """Ledger rows: every event with its decision, winner and prior position.

    Joins events to their batch group on ``(feed, key, batch_ord)``; the
    group side has one row per group. Give a stored history where a product may
    be hot: both sides are then shuffled for this join, and adaptive execution
    can split an oversized partition.
    """
    g = group_decisions(history).select(
        FEED,
        KEY,
        BATCH_ORD,
        F.col("winner_event_id"),
        F.col("v.pos.lsn").alias("winner_lsn"),
        F.col("v.pos.seq").alias("winner_seq"),
        F.col("decision").alias("_group_decision"),
        F.col("prior.pos").alias("_prior"),
        F.col("prior").isNotNull().alias("has_prior"),
        F.col("prior.is_deleted").alias("prior_is_deleted"),
        F.col("prior.name").alias("prior_name"),
        F.col("prior.price").alias("prior_price"),
    )
    j = events.join(g, [FEED, KEY, BATCH_ORD])
    decision = F.when(F.col(EVENT) == F.col("winner_event_id"), F.col("_group_decision")).otherwise(F.lit(SUPERSEDED))
    return j.select(
        FEED,
        EVENT,
        BATCH,
        KEY,
        decision.alias("decision"),
        "winner_event_id",
        F.col("_prior.lsn").alias("decided_against_lsn"),
        F.col("_prior.seq").alias("decided_against_seq"),
        F.col("_prior.eid").alias("decided_against_event_id"),
        BATCH_ORD,
        ARRIVAL,
        OP,
        LSN,
        SEQ,
        "name",
        "price",
        "winner_lsn",
        "winner_seq",
        "has_prior",
        "prior_is_deleted",
        "prior_name",
        "prior_price",
    )


def decide_ledger(events: DataFrame, history: DataFrame) -> DataFrame:
    """The ledger columns of :func:`decide_events`, without looking up every event's group.

    A history has the winner of each group with its decision, so only the
    events of groups with several events are joined to find the superseded ones.
    """
    groups = group_decisions(history)
    against = [F.col(f"prior.pos.{c}").alias(f"decided_against_{name}") for c, name in (("lsn", "lsn"), ("seq", "seq"), ("eid", "event_id"))]
    winners = groups.select(FEED, F.col("winner_event_id").alias(EVENT), BATCH, KEY, "decision", "winner_event_id", *against)
    contested = groups.where("n > 1").select(FEED, KEY, BATCH_ORD, F.lit(SUPERSEDED).alias("decision"), "winner_event_id", *against)
    others = events.select(FEED, EVENT, BATCH, KEY, BATCH_ORD).join(contested, [FEED, KEY, BATCH_ORD]).where(F.col(EVENT) != F.col("winner_event_id"))
    return winners.unionByName(others.drop(BATCH_ORD)).select(*LEDGER_COLUMNS)


def rank_in_batch(events: DataFrame) -> DataFrame:
    """1-based rank of each event in its ``(feed, batch, key)`` group, newest position first.

    Numbered over a range-partitioned sort, so a hot group is spread over
    several tasks instead of one window partition.
    """
    ranked = ordinal(
        events.select(FEED, EVENT, BATCH, KEY, LSN, SEQ),
        [FEED, BATCH, KEY],
        [F.col(LSN).desc(), F.col(SEQ).desc(), F.col(EVENT).desc()],
        "rn",
    )
    return ranked.select(FEED, EVENT, BATCH, KEY, F.col("rn").cast("int").alias("rn"))
