"""Spark results against the oracle SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidemark import jobs, oracle

CASES = {
    "contract_acceptance": (jobs.contract_acceptance, oracle.CONTRACT_ACCEPTANCE_SQL),
    "validate_events": (jobs.validate_events, oracle.VALIDATE_EVENTS_SQL),
    "validate_baseline": (jobs.validate_baseline, oracle.VALIDATE_BASELINE_SQL),
    "dedupe_events": (jobs.dedupe_events, oracle.DEDUPE_EVENTS_SQL),
    "decision_ledger": (jobs.decision_ledger, oracle.DECISION_LEDGER_SQL),
    "replay_batches": (jobs.replay_batches, oracle.REPLAY_BATCHES_SQL),
    "batch_receipts": (jobs.batch_receipts, oracle.BATCH_RECEIPTS_SQL),
    "rank_in_batch": (jobs.rank_in_batch, oracle.RANK_IN_BATCH_SQL),
    "load_receipt": (jobs.load_receipt, oracle.LOAD_RECEIPT_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, oracle.DUPLICATE_DELIVERIES_SQL),
    "event_fate": (jobs.event_fate, oracle.EVENT_FATE_SQL),
    "rule_case_counts": (jobs.rule_case_counts, oracle.RULE_CASE_COUNTS_SQL),
    "batch_key_group_sizes": (jobs.batch_key_group_sizes, oracle.BATCH_KEY_GROUP_SIZES_SQL),
    "catalog_delta": (jobs.catalog_delta, oracle.CATALOG_DELTA_SQL),
    "decide_events": (jobs.decide_events, oracle.DECIDE_EVENTS_SQL),
    "append_ledger": (jobs.append_ledger, oracle.APPEND_LEDGER_SQL),
    "batch_delivery_counts": (jobs.batch_delivery_counts, oracle.BATCH_DELIVERY_COUNTS_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (float, Decimal)):
        return str(round(float(v), 6))
    return str(v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["load_contracts", "catalog_baseline", "change_deliveries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql(spark, folder, duck, name):
    fn, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in fn(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall())
    assert got == want
