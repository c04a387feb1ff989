"""Invariants on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from tidemark import jobs
from tidemark.plans.backfill import backfill


def test_ledger_covers_every_first_arrival(spark, data_dir):
    f = jobs.load(spark, f"{data_dir}/odd")
    r = backfill(f)
    assert r.ledger.count() == r.events.count() == r.ledger.select("contract_id", "event_id").distinct().count()
