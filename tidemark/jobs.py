"""Ready-to-run jobs over a folder holding the three landed tables.

Each job takes a SparkSession and the folder with ``load_contracts``,
``catalog_baseline`` and ``change_deliveries`` and returns a DataFrame. Jobs
that take a parameter (a batch count or label) expose it as a keyword
argument with the default a daily run uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks, receipts, reports, state
from tidemark.operators.decide import rank_in_batch as _rank_in_batch
from tidemark.operators.ingest import select_batch as _select_batch
from tidemark.operators.validate import validate_baseline as _validate_baseline
from tidemark.operators.validate import validate_contract as _validate_contract
from tidemark.operators.validate import validate_events as _validate_events
from tidemark.plans import incremental
from tidemark.plans.backfill import CdcResult, backfill, last_labels
from tidemark.plans.feeds import Feeds
from tidemark.plans.salvage import salvage
from tidemark.plans.summary import replay_drift, summary_json
from tidemark.plans.summary import run_summary as summarize
from tidemark.sources.tables import read_feed_tables
from tidemark.spec import (
    BATCH,
    BATCH_ORD,
    EVENT_COLUMNS,
    FEED,
    LEDGER_COLUMNS,
    RECEIPT_COLUMNS,
)
from tidemark.storage import fresh_dir, materialize


class ReplayDrift(RuntimeError):
    """A repeated batch changed stored results."""


def load(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(read_feed_tables(spark, folder))


def run(spark: SparkSession, folder: str, stored: bool = False) -> CdcResult:
    return backfill(load(spark, folder), stored=stored)


# ---- validation -----------------------------------------------------------


def validate_contract(spark: SparkSession, folder: str) -> DataFrame:
    t = read_feed_tables(spark, folder)
    return _validate_contract(t.contracts, t.baseline, t.deliveries)


def validate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return _validate_baseline(read_feed_tables(spark, folder).baseline)


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    t = read_feed_tables(spark, folder)
    return _validate_events(t.contracts, t.deliveries).select(FEED, "arrival_seq", "event_id", "rule")


def contract_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).acceptance


# ---- loading --------------------------------------------------------------


def type_events(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).typed


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).events.select(*EVENT_COLUMNS)


def select_batch(spark: SparkSession, folder: str, label: str = "B3") -> DataFrame:
    return _select_batch(load(spark, folder).events, label).select(*EVENT_COLUMNS)


def seed_state(spark: SparkSession, folder: str) -> DataFrame:
    return state.seed_state(load(spark, folder).baseline)


def event_to_state(spark: SparkSession, folder: str) -> DataFrame:
    return state.event_to_state(load(spark, folder).events)


def batch_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_delivery_counts(read_feed_tables(spark, folder).deliveries)


def load_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_receipt(load(spark, folder).deliveries)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_deliveries(load(spark, folder).deliveries)


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conflicting_redeliveries(load(spark, folder).deliveries)


# ---- decisions ------------------------------------------------------------


def rank_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _rank_in_batch(load(spark, folder).events)


def batch_winner(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, stored=True).decisions.select(FEED, "event_id", BATCH, "product_id", "winner_event_id")


def prior_position(spark: SparkSession, folder: str) -> DataFrame:
    d = run(spark, folder, stored=True).decisions
    return d.select(
        FEED,
        "event_id",
        F.col("decided_against_lsn").alias("prior_lsn"),
        F.col("decided_against_seq").alias("prior_seq"),
        F.col("decided_against_event_id").alias("prior_event_id"),
        F.col("prior_is_deleted"),
    )


def newer_than_state(spark: SparkSession, folder: str) -> DataFrame:
    d = run(spark, folder, stored=True).decisions
    from tidemark.functions.position import newer_than, position

    prior = F.when(F.col("has_prior"), position("decided_against_lsn", "decided_against_seq", "decided_against_event_id"))
    newer = newer_than(position("source_lsn", "event_seq", "event_id"), prior)
    return d.where(newer).select(FEED, "event_id", BATCH, "product_id")


def decision_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, stored=True).ledger


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every batch of every valid feed; store the state, the ledger and the receipts, return the state."""
    r = run(spark, folder, stored=True)
    store = incremental.ResultStore(spark, fresh_dir(spark, "replay"))
    return store.save("all", incremental.Stored(r.state, r.ledger, r.receipts)).state


def salvage_rejected_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog that the sound rows of rejected feeds give; invalid rows are stored with their rules."""
    return salvage(read_feed_tables(spark, folder), fresh_dir(spark, "salvage")).state


def batch_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).receipts


def active_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return state.active_catalog(run(spark, folder).state)


def state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return state.state_counts(run(spark, folder).state)


def batch_decision_counts(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.batch_decision_counts(run(spark, folder, stored=True).ledger)


def decision_distribution(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    return receipts.decision_distribution(backfill(f, stored=True).ledger, f.accepted)


def state_as_of_batch(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return run(spark, folder).state_after(n)


# ---- one batch against stored state ---------------------------------------


def _labels(f: Feeds, n: int) -> DataFrame:
    return f.batch_index.where(F.col(BATCH_ORD) == n).select(FEED, BATCH, BATCH_ORD)


def _stored_after(f: Feeds, n: int) -> incremental.Stored:
    """The result of the first ``n`` batches of every valid feed."""
    r = backfill(f, upto=n, stored=True)
    return incremental.Stored(state=r.state, ledger=r.ledger, receipts=r.receipts)


def _only_feeds(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels.select(FEED), FEED, "left_semi")


def decide_events(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    f = load(spark, folder)
    labels = _labels(f, n)
    prev = _stored_after(f, n - 1)
    d = incremental.decide_batch(incremental.batch_events(f.events, labels), prev.state)
    return d.select(*LEDGER_COLUMNS)


def applied_events(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    f = load(spark, folder)
    labels = _labels(f, n)
    prev = _stored_after(f, n - 1)
    d = incremental.decide_batch(incremental.batch_events(f.events, labels), prev.state)
    return incremental.applied_events(f.events, d.select(*LEDGER_COLUMNS), labels)


def merge_state(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    f = load(spark, folder)
    labels = _labels(f, n)
    prev = _stored_after(f, n - 1)
    d = incremental.decide_batch(incremental.batch_events(f.events, labels), prev.state)
    merged = incremental.merge_state(prev.state, incremental.applied_events(f.events, d.select(*LEDGER_COLUMNS), labels))
    return _only_feeds(merged, labels)


def apply_next_batch(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Apply batch ``n`` of each feed to the stored result of its first ``n - 1`` batches."""
    f = load(spark, folder)
    labels = _labels(f, n)
    from tidemark.plans.daily import write_raw_log

    root = fresh_dir(spark, "next-batch")
    store = incremental.ResultStore(spark, root)
    raw = write_raw_log(f, f"{root}/raw")
    before = backfill(f, upto=n - 1, raw=raw)
    prev = store.save(f"after-{n - 1}", incremental.Stored(before.state, before.ledger, before.receipts))
    result = incremental.apply_and_commit(store, f"after-{n}", prev, raw, labels)
    return _only_feeds(result.state, labels)


def append_ledger(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    f = load(spark, folder)
    upto = backfill(f, upto=n, stored=True)
    again = incremental.decide_batch(incremental.batch_events(f.events, _labels(f, n)), upto.state)
    return incremental.append_ledger(upto.ledger, again)


def _repeat(f: Feeds, r: CdcResult, labels: DataFrame) -> incremental.Stored:
    stored = incremental.Stored(state=r.state, ledger=r.ledger, receipts=r.receipts)
    again, _ = incremental.apply_batch(stored, r.events, labels)
    return again


def replay_latest_batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    return require_no_drift(replay_drift(f, backfill(f, stored=True).store_tables()))


def require_no_drift(counts: DataFrame) -> DataFrame:
    """The stored drift counts; raises ``ReplayDrift`` when any table of any feed changed."""
    counts = counts.checkpoint()
    changed = counts.where("changed_rows != 0").take(5)
    if changed:
        raise ReplayDrift(f"a replay of the last batch changed {[tuple(r) for r in changed]}")
    return counts


def replay_older_batch_receipt(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    return _repeat(f, backfill(f, stored=True).store_tables(), _labels(f, 1)).receipts.select(*RECEIPT_COLUMNS)


def upsert_receipt(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    r = backfill(f, stored=True)
    labels = _labels(f, 1)
    fresh = incremental.batch_receipt(r.ledger, r.state, labels)
    return receipts.upsert_receipt(r.receipts, fresh).select(*RECEIPT_COLUMNS)


def ledger_immutability_check(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    f = load(spark, folder)
    r = backfill(f, stored=True).store_tables()
    earlier = r.ledger.join(f.batch_index.where(F.col(BATCH_ORD) <= n).select(FEED, BATCH), [FEED, BATCH], "left_semi")
    later = _repeat(f, r, last_labels(f)).ledger
    return checks.ledger_changes(earlier, later)


def position_regression_check(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    r = run(spark, folder)
    return checks.position_regression(r.state_after(n), r.state)


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    r = backfill(f)
    upto_last_but_one = r.history.join(f.batch_index.select(FEED, "n_batches").distinct(), FEED).where(
        F.col(BATCH_ORD) < F.col("n_batches")
    )
    from tidemark.operators.decide import history_to_state

    return checks.table_diff(r.state, history_to_state(upto_last_but_one))


def replay_batch_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each batch in turn to the stored result; each step reads the previous step's files."""
    from tidemark.plans.daily import replay_stepwise

    return replay_stepwise(load(spark, folder), fresh_dir(spark, "daily")).state


# ---- checks ---------------------------------------------------------------


def check_state(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_state(run(spark, folder).state)


def check_ledger(spark: SparkSession, folder: str) -> DataFrame:
    r = run(spark, folder)
    return checks.check_ledger(r.ledger, r.events)


def check_receipts(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    r = backfill(f, stored=True)
    return checks.check_receipts(r.receipts, r.ledger, f.batch_index)


# ---- reports --------------------------------------------------------------


def event_fate(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    r = backfill(f)
    return reports.event_fate(f.deliveries, r.events, r.ledger)


def stale_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_event_report(run(spark, folder, stored=True).decisions)


def stale_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_gap_quantiles(reports.stale_event_report(run(spark, folder, stored=True).decisions))


def rule_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = load(spark, folder)
    return reports.rule_case_counts(backfill(f, stored=True).decisions, f.accepted)


def busiest_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_products(load(spark, folder).events)


def decision_by_op(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decision_by_op(run(spark, folder, stored=True).decisions)


def tombstone_inventory(spark: SparkSession, folder: str) -> DataFrame:
    r = run(spark, folder)
    return reports.tombstone_inventory(r.state, r.ledger)


def batch_key_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_key_group_sizes(run(spark, folder).groups)


def catalog_delta(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_delta(run(spark, folder, stored=True).decisions)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_version_history(run(spark, folder).history)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_changes(run(spark, folder, stored=True).decisions)


def approx_distinct_products_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per feed and batch (0.5% relative standard error)."""
    e = load(spark, folder).events
    return e.groupBy(FEED, BATCH).agg(F.approx_count_distinct("product_id", 0.005).cast("double").alias("approx_products"))


def approx_heavy_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of a feed's unique events.

    Per-product counts are a partial aggregate (map-side combined), so the
    hot products this report looks for never land whole in one task.
    """
    e = load(spark, folder).events
    per = e.groupBy(FEED, "product_id").agg(F.count(F.lit(1)).alias("approx_events"))
    total = e.groupBy(FEED).agg(F.count(F.lit(1)).alias("_total"))
    return per.join(F.broadcast(total), FEED).where(F.col("approx_events") >= F.col("_total") * share).select(
        FEED, "product_id", F.col("approx_events").cast("bigint")
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per valid feed, also stored as one JSON object per feed."""
    summary = materialize(summarize(load(spark, folder)), "summary")
    summary_json(summary).write.partitionBy(FEED).text(fresh_dir(spark, "summary-json"))
    return summary


def feed_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and batch label, how long after its first event the label could be closed."""
    f = load(spark, folder)
    return reports.feed_lag(f.deliveries, f.batch_index)


def redelivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that would differ if the last delivery of an event counted instead of its first."""
    f = load(spark, folder)
    return reports.redelivery_impact(backfill(f).state, backfill(f, raw=f.last_deliveries).state)
