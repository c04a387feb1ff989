"""The replay rules on a small hand-derived feed, and its variations."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from small_feed import EVENTS, EXPECTED_LEDGER, EXPECTED_RECEIPTS, EXPECTED_STATE, FEED, tables
from tidemark.jobs import ReplayDrift, require_no_drift
from tidemark.operators.reports import feed_lag, load_receipt, redelivery_impact
from tidemark.plans.backfill import backfill, last_labels
from tidemark.plans.feeds import Feeds
from tidemark.plans.incremental import Stored, apply_batch
from tidemark.spec import LEDGER_COLUMNS, RECEIPT_COLUMNS, STATE_COLUMNS


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _state(rows):
    return sorted((FEED, p, n, Decimal(pr) if pr else None, d, lsn, seq, eid) for p, n, pr, d, lsn, seq, eid in rows)


@pytest.fixture(scope="module")
def result(spark):
    return backfill(Feeds(tables(spark)))


def test_state(result):
    assert _rows(result.state, STATE_COLUMNS) == _state(EXPECTED_STATE)


def test_active_catalog_drops_tombstones(result):
    live = result.state.where(~F.col("is_deleted"))
    assert _rows(live, STATE_COLUMNS) == _state([r for r in EXPECTED_STATE if not r[3]])


def test_ledger(result):
    assert _rows(result.ledger, LEDGER_COLUMNS) == sorted((FEED, *r) for r in EXPECTED_LEDGER)


def test_receipts(result):
    assert _rows(result.receipts, RECEIPT_COLUMNS) == sorted((FEED, *r) for r in EXPECTED_RECEIPTS)


def test_load_receipt(spark):
    f = Feeds(tables(spark))
    row = load_receipt(f.deliveries).first()
    assert (row.source_rows, row.inserted_unique_events, row.duplicate_event_ids, row.duplicate_identity) == (
        19,
        16,
        3,
        "E02;E07",
    )


def test_changed_price_reaches_catalog(spark):
    events = [e if e[0] != "E19" else (*e[:7], "14.00") for e in EVENTS]
    r = backfill(Feeds(tables(spark, events=events)))
    assert r.state.where("product_id = 'P100'").first().price == Decimal("14.00")


def test_equal_position_is_stale(spark):
    # a made-up event whose id equals the baseline's synthetic id: same position, not newer
    events = EVENTS + [("BASE-P500", "B3", "P500", "U", "100", "0", "Cup", "6.00")]
    r = backfill(Feeds(tables(spark, events=events)))
    assert r.ledger.where("event_id = 'BASE-P500'").first().decision == "STALE"
    assert r.state.where("product_id = 'P500'").first().name == "Mug"


def test_empty_batch_gets_zero_receipt(spark):
    events = [e for e in EVENTS if e[1] != "B3"]
    r = backfill(Feeds(tables(spark, events=events)))
    b3 = r.receipts.where("batch_id = 'B3'").select(*RECEIPT_COLUMNS).first()
    assert tuple(b3) == (FEED, "B3", 0, 0, 0, 0, 7, 5, 2)


def test_replay_of_last_batch_changes_nothing(spark, result):
    f = Feeds(tables(spark))
    stored = Stored(result.state, result.ledger, result.receipts)
    again, appended = apply_batch(stored, result.events, last_labels(f))
    assert appended.count() == 0
    for before, after in [(result.state, again.state), (result.ledger, again.ledger), (result.receipts, again.receipts)]:
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_replay_of_older_batch_refreshes_only_its_receipt(spark, result):
    f = Feeds(tables(spark))
    stored = Stored(result.state, result.ledger, result.receipts)
    labels = f.batch_index.where("batch_ord = 1")
    again, _ = apply_batch(stored, result.events, labels)
    assert _rows(again.state, STATE_COLUMNS) == _rows(result.state, STATE_COLUMNS)
    assert _rows(again.ledger, LEDGER_COLUMNS) == _rows(result.ledger, LEDGER_COLUMNS)
    b1 = again.receipts.where("batch_id = 'B1'").select(*RECEIPT_COLUMNS).first()
    assert tuple(b1) == (FEED, "B1", 6, 3, 1, 2, 7, 6, 1)


def test_batching_does_not_change_final_state(spark, result):
    # the same unique events, regrouped: every event in its own batch label keeps the final state
    events = [(e, f"B{i + 1}", *rest) for i, (e, _b, *rest) in enumerate(EVENTS)]
    labels = [f"B{i + 1}" for i in range(len(EVENTS))]
    r = backfill(Feeds(tables(spark, events=events, batch_order=labels)))
    assert r.state.where("product_id = 'P100'").first().last_event_id == "E19"


def test_stored_run_gives_same_ledger(spark, result):
    assert _rows(backfill(Feeds(tables(spark)), stored=True).ledger, LEDGER_COLUMNS) == _rows(result.ledger, LEDGER_COLUMNS)


def _altered(df, where, **values):
    """The table with some columns of the matching rows changed."""
    return df.select(*[F.when(F.expr(where), F.expr(values[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in values else c for c in df.columns])


def test_drift_stops_the_run(spark):
    drift = spark.createDataFrame([("fixture-a", "catalog_state", 1)], "contract_id string, table_name string, changed_rows bigint")
    with pytest.raises(ReplayDrift):
        require_no_drift(drift)


def test_lag_skips_labels_without_events(spark):
    t = tables(spark, batch_order=("B1", "B0", "B2", "B3"))
    f = Feeds(t)
    got = {r.batch_id: (r.events, r.lag_seconds) for r in feed_lag(f.deliveries, f.batch_index).collect()}
    # one event an hour: B1 starts with the first, B2 with the eighth (the seventh is a copy), B3 with the thirteenth
    assert got == {"B1": (6, 7 * 3600.0), "B0": (0, None), "B2": (5, 5 * 3600.0), "B3": (5, None)}


def test_impact_of_redeliveries(spark):
    again = ("E19", "B3", "P100", "U", "150", "0", "Kettle", "14.00")
    f = Feeds(tables(spark, events=[*EVENTS, again]))
    latest = backfill(f, raw=f.last_deliveries)
    got = [tuple(r) for r in redelivery_impact(backfill(f).state, latest.state).collect()]
    assert got == [(FEED, "P100", "Kettle", Decimal("13.00"), False, "Kettle", Decimal("14.00"), False)]
