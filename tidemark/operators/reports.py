"""Operational reports over deliveries, the ledger and the state.

These answer the questions operations staff ask about a load: what happened
to a delivered row, which events were redelivered and whether the copies
disagree, why an event was stale, which rule cases occurred, how a product's
versions evolved. All are grouped aggregates and equi-joins on the feed key;
per-key windows appear only over the per-key version list, which holds at
most one row per batch label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import empty_to_null
from tidemark.spec import (
    APPLY,
    ARRIVAL,
    BATCH,
    BATCH_ORD,
    EVENT,
    FEED,
    KEY,
    LSN,
    OP,
    OP_DELETE,
    SEQ,
    STALE,
    UPSERT_OPS,
)

COMPARED_FIELDS = [BATCH, KEY, OP, LSN, SEQ, "name", "price"]


def _first_rows(deliveries: DataFrame) -> DataFrame:
    """The first delivery (least arrival) of each ``(feed, event)``, raw text kept."""
    first = deliveries.groupBy(FEED, EVENT).agg(F.min(F.struct(ARRIVAL, *COMPARED_FIELDS)).alias("_f"))
    return first.select(FEED, EVENT, *[F.col(f"_f.{c}").alias(f"first_{c}") for c in [ARRIVAL, *COMPARED_FIELDS]])


def batch_delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Rows, first deliveries and copies per feed and delivered batch label (null label its own group)."""
    rows = deliveries.groupBy(FEED, BATCH).agg(F.count(F.lit(1)).alias("rows"))
    firsts = (
        deliveries.groupBy(FEED, EVENT)
        .agg(F.min(F.struct(ARRIVAL, BATCH)).alias("_f"))
        .groupBy(FEED, F.col("_f." + BATCH).alias("_b"))
        .agg(F.count(F.lit(1)).alias("first_deliveries"))
    )
    j = rows.join(firsts, (rows[FEED] == firsts[FEED]) & rows[BATCH].eqNullSafe(firsts["_b"]), "left")
    fd = F.coalesce(F.col("first_deliveries"), F.lit(0))
    return j.select(rows[FEED], rows[BATCH], F.col("rows"), fd.alias("first_deliveries"), (F.col("rows") - fd).alias("copies"))


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Event ids delivered on more than one row, with copy count, first arrival and disagreement flag.

    ``any_difference`` compares exact text (null equals null, ``''`` differs
    from null); it is computed from the group's least and greatest field
    tuples, a partial aggregate, so even an id copied millions of times is
    combined map-side.
    """
    fields = F.struct(*[F.col(c) for c in COMPARED_FIELDS])
    g = deliveries.groupBy(FEED, EVENT).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(ARRIVAL, BATCH)).alias("_first"),
        F.min(fields).alias("_lo"),
        F.max(fields).alias("_hi"),
    )
    same = F.lit(True)
    for c in COMPARED_FIELDS:
        same = same & F.col(f"_lo.{c}").eqNullSafe(F.col(f"_hi.{c}"))
    return g.where(F.col("copies") > 1).select(
        FEED,
        EVENT,
        F.col("copies").cast("bigint"),
        F.col(f"_first.{ARRIVAL}").alias("first_arrival_seq"),
        F.col(f"_first.{BATCH}").alias("first_batch_id"),
        (~same).alias("any_difference"),
    )


def conflicting_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Later copies whose label or payload differ from the first delivery (``''`` equals null)."""
    first = _first_rows(deliveries)
    later = deliveries.dropDuplicates([ARRIVAL]).join(first, [FEED, EVENT]).where(F.col(ARRIVAL) != F.col(f"first_{ARRIVAL}"))
    changed = F.array_compact(
        F.array(
            *[
                F.when(~empty_to_null(c).eqNullSafe(empty_to_null(f"first_{c}")), F.lit(c))
                for c in sorted(COMPARED_FIELDS)
            ]
        )
    )
    return (
        later.select(FEED, EVENT, ARRIVAL, F.col(f"first_{ARRIVAL}").alias("first_arrival_seq"), changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def event_fate(deliveries: DataFrame, events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fate of every delivered row: ``DUPLICATE`` for a later copy, else its event's decision."""
    rows = deliveries.select(FEED, EVENT, ARRIVAL).dropDuplicates([ARRIVAL])
    first = events.select(FEED, EVENT, F.col(ARRIVAL).alias("_first"))
    decided = ledger.select(FEED, EVENT, "decision", "winner_event_id")
    j = rows.join(first, [FEED, EVENT]).join(decided, [FEED, EVENT])
    fate = F.when(F.col(ARRIVAL) > F.col("_first"), F.lit("DUPLICATE")).otherwise(F.col("decision"))
    return j.select(ARRIVAL, FEED, EVENT, fate.alias("fate"), "winner_event_id")


def stale_event_report(decisions: DataFrame) -> DataFrame:
    """Every STALE decision with its LSN gap behind the stored position and tombstone flag."""
    return decisions.where(F.col("decision") == STALE).select(
        FEED,
        EVENT,
        BATCH,
        KEY,
        OP,
        LSN,
        (F.col("decided_against_lsn") - F.col(LSN)).alias("lsn_gap"),
        F.coalesce(F.col("prior_is_deleted"), F.lit(False)).alias("blocked_by_tombstone"),
    )


def stale_gap_quantiles(stale: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of ``lsn_gap`` per feed (Greenwald-Khanna sketches, merged per partition)."""
    qs = [0.5, 0.9, 0.99]
    p = stale.groupBy(FEED).agg(F.percentile_approx("lsn_gap", qs, accuracy).alias("_g"))
    return p.select(
        FEED,
        F.posexplode("_g").alias("_i", "gap"),
    ).select(FEED, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), F.col("gap").cast("bigint"))


def rule_case_counts(decisions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: id tie-break winners, revived tombstones, tombstone-blocked writes, deletes of unknown keys."""
    same_pos = (F.col(LSN) == F.col("winner_lsn")) & (F.col(SEQ) == F.col("winner_seq"))
    prior_same = (F.col("decided_against_lsn") == F.col("winner_lsn")) & (F.col("decided_against_seq") == F.col("winner_seq"))
    ties = (
        decisions.groupBy(FEED, BATCH_ORD, KEY)
        .agg((F.count_if(same_pos) > 1).alias("_peer"), F.max(F.coalesce(prior_same, F.lit(False))).alias("_prior"))
        .groupBy(FEED)
        .agg(F.count_if(F.col("_peer") | F.col("_prior")).alias("id_tiebreak_winners"))
    )
    upsert = F.col(OP).isin(*UPSERT_OPS)
    tomb = F.coalesce(F.col("prior_is_deleted"), F.lit(False))
    d = F.col("decision")
    cases = decisions.groupBy(FEED).agg(
        F.count_if((d == APPLY) & upsert & tomb).alias("revived_tombstones"),
        F.count_if((d == STALE) & upsert & tomb).alias("blocked_by_tombstone"),
        F.count_if((d == APPLY) & (F.col(OP) == OP_DELETE) & ~F.col("has_prior")).alias("unknown_key_deletes"),
    )
    cols = ["id_tiebreak_winners", "revived_tombstones", "blocked_by_tombstone", "unknown_key_deletes"]
    out = feeds.select(FEED).join(ties, FEED, "left").join(cases, FEED, "left").na.fill(0, cols)
    return out.select(FEED, *[F.col(c).cast("bigint") for c in cols])


def busiest_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per feed by unique events (ties by product id).

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only the
    top rows per feed in each partition before the shuffle.
    """
    counts = events.groupBy(FEED, KEY).agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy(FEED).orderBy(F.col("events").desc(), F.col(KEY).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(FEED, F.col("rank").cast("int"), KEY, F.col("events").cast("bigint"))
    )


def decision_by_op(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy(FEED, BATCH, OP, "decision").agg(F.count(F.lit(1)).alias("events"))


def tombstone_inventory(state: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current tombstones with the event and batch that deleted them."""
    tombs = state.where(F.col("is_deleted")).select(FEED, KEY, F.col("last_event_id").alias("deleted_by_event_id"), "last_lsn")
    by = ledger.select(FEED, F.col(EVENT).alias("deleted_by_event_id"), F.col(BATCH).alias("deleted_in_batch"))
    return tombs.join(by, [FEED, "deleted_by_event_id"], "left").select(
        FEED, KEY, "deleted_by_event_id", "deleted_in_batch", "last_lsn"
    )


def batch_key_group_sizes(groups: DataFrame) -> DataFrame:
    """Per feed and batch: product groups, events, and the largest group (ties to the smallest id)."""
    g = groups.groupBy(FEED, BATCH).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("events"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(KEY).alias("pid"))).alias("_top"),
    )
    return g.select(
        FEED,
        BATCH,
        F.col("groups").cast("bigint"),
        F.col("events").cast("bigint"),
        (-F.col("_top.neg_n")).cast("bigint").alias("max_group_events"),
        F.col("_top.pid").alias("max_group_product"),
    )


def catalog_delta(decisions: DataFrame) -> DataFrame:
    """Applied changes as a change feed: insert, update, delete, revive or tombstone."""
    applied = decisions.where(F.col("decision") == APPLY)
    is_delete = F.col(OP) == OP_DELETE
    tomb = F.col("prior_is_deleted")
    change = (
        F.when(~F.col("has_prior"), F.when(is_delete, F.lit("tombstone")).otherwise(F.lit("insert")))
        .when(tomb, F.when(is_delete, F.lit("tombstone")).otherwise(F.lit("revive")))
        .otherwise(F.when(is_delete, F.lit("delete")).otherwise(F.lit("update")))
    )
    return applied.select(
        FEED,
        BATCH,
        KEY,
        EVENT,
        change.alias("change_type"),
        F.when(~is_delete, F.col("name")).alias("name"),
        F.when(~is_delete, F.col("price")).alias("price"),
        is_delete.alias("is_deleted"),
    )


def product_version_history(history: DataFrame) -> DataFrame:
    """Every state version (baseline and each APPLY) with the batch range in which it was current."""
    versions = history.where(F.col("decision").isNull() | (F.col("decision") == APPLY))
    w = Window.partitionBy(FEED, KEY).orderBy(BATCH_ORD)
    return versions.select(
        FEED,
        KEY,
        F.row_number().over(w).cast("int").alias("version"),
        F.col(BATCH_ORD).cast("int").alias("from_batch"),
        F.lead(BATCH_ORD).over(w).cast("int").alias("to_batch"),
        F.col("v.name").alias("name"),
        F.col("v.price").alias("price"),
        F.col("v.is_deleted").alias("is_deleted"),
        F.col("v.pos.eid").alias("last_event_id"),
    )


def price_changes(decisions: DataFrame) -> DataFrame:
    """Applied upserts over a live row whose price changed."""
    c: Column = (
        (F.col("decision") == APPLY)
        & F.col("has_prior")
        & ~F.col("prior_is_deleted")
        & F.col(OP).isin(*UPSERT_OPS)
        & ~F.col("price").eqNullSafe(F.col("prior_price"))
    )
    return decisions.where(c).select(FEED, EVENT, BATCH, KEY, F.col("prior_price").alias("old_price"), F.col("price").alias("new_price"))


def load_receipt(deliveries: DataFrame) -> DataFrame:
    """Per feed: delivered rows, unique events, surplus rows and the sorted repeated ids joined by ``;``.

    ``duplicate_identity`` is one string per feed, so it grows with the
    number of repeated ids; the same ids are available as rows from
    :func:`duplicate_deliveries` for large loads.
    """
    per_event = deliveries.groupBy(FEED, EVENT).agg(F.count(F.lit(1)).alias("n"))
    g = per_event.groupBy(FEED).agg(
        F.sum("n").alias("source_rows"),
        F.count(F.lit(1)).alias("inserted_unique_events"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("n") > 1, F.col(EVENT)))), ";").alias("duplicate_identity"),
    )
    return g.select(
        FEED,
        F.col("source_rows").cast("bigint"),
        F.col("inserted_unique_events").cast("bigint"),
        (F.col("source_rows") - F.col("inserted_unique_events")).cast("bigint").alias("duplicate_event_ids"),
        F.coalesce(F.col("duplicate_identity"), F.lit("")).alias("duplicate_identity"),
    )


def feed_lag(deliveries: DataFrame, batch_index: DataFrame) -> DataFrame:
    """Per label, how long after its first event the next label with events began.

    Only first arrivals count. ``closable_at`` and ``lag_seconds`` are null when no
    later label has events; the lag is negative when the next label began first.
    """
    first = deliveries.groupBy(FEED, EVENT).agg(F.min(F.struct(ARRIVAL, BATCH, "received_at")).alias("_r"))
    per = first.groupBy(FEED, F.col(f"_r.{BATCH}").alias(BATCH)).agg(
        F.count(F.lit(1)).alias("events"), F.min("_r.received_at").alias("first_received_at")
    )
    later = Window.partitionBy(FEED).orderBy(BATCH_ORD).rowsBetween(1, Window.unboundedFollowing)
    closable = F.first("first_received_at", ignorenulls=True).over(later)
    labels = batch_index.select(FEED, BATCH, BATCH_ORD).join(per, [FEED, BATCH], "left").withColumn("closable_at", F.when(F.col("events") > 0, closable))
    lag = (F.unix_micros("closable_at") - F.unix_micros("first_received_at")) / F.lit(1e6)
    return labels.select(
        FEED, BATCH, F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "first_received_at", "closable_at", lag.alias("lag_seconds")
    )


def redelivery_impact(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog rows whose content differs between two states, the second's columns named ``latest_*``."""
    content = ["name", "price", "is_deleted"]
    a = state.select(FEED, KEY, F.struct(*content).alias("a"))
    b = latest.select(FEED, KEY, F.struct(*content).alias("b"))
    differing = a.join(b, [FEED, KEY], "full").where(~F.col("a").eqNullSafe(F.col("b")))
    return differing.select(
        FEED, KEY, *[F.col(f"a.{c}").alias(c) for c in content], *[F.col(f"b.{c}").alias(f"latest_{c}") for c in content]
    )
