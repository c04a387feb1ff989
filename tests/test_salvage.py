"""Sound rows of rejected feeds, on made-up rows with planted faults."""

from __future__ import annotations

from small_feed import BASELINE, EVENTS, tables
from tidemark.plans.backfill import backfill
from tidemark.plans.feeds import Feeds
from tidemark.plans.salvage import salvage
from tidemark.sources.tables import FeedTables
from tidemark.storage import fresh_dir


def _state(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_invalid_rows_change_nothing(spark):
    wrong_first = ("E19", "B3", "P100", "U", "15O", "0", "Kettle", "13.00")
    bad = [("", "B1", "P1", "X", "1", "0", "", ""), ("E80", "B9", "P100", "U", "999", "0", "Kettle", "1,00"), wrong_first]
    twice = [("P800", "Pan", "8.00", "100"), ("P800", "Pan", "9.00", "100"), ("P900", "", "1.00", "-1")]
    faulty = tables(spark, events=[*bad, *EVENTS], baseline=[*BASELINE, *twice], feed="faulty")
    sound = tables(spark)
    both = FeedTables(*(getattr(faulty, n).unionByName(getattr(sound, n)) for n in ("contracts", "baseline", "deliveries")))
    root = fresh_dir(spark, "test-salvage")
    got = salvage(both, root)
    assert {r.contract_id for r in got.state.collect()} == {"faulty"}
    want = backfill(Feeds(sound))
    assert _state(got.state) == _state(want.state.select(*got.state.columns))
    assert got.ledger.count() == want.ledger.count() and got.receipts.count() == 3
    aside = {r.product_id: sorted(r.rules) for r in spark.read.parquet(f"{root}/quarantine/baseline").collect()}
    assert aside == {"P800": ["product_id_repeated"], "P900": ["base_lsn_invalid", "name_missing"]}
    events = {r.arrival_seq: sorted(r.rules) for r in spark.read.parquet(f"{root}/quarantine/deliveries").collect()}
    assert events == {1: ["event_id_missing", "op_invalid"], 2: ["batch_not_in_contract", "price_invalid"], 3: ["source_lsn_invalid"]}


def test_one_side_may_have_no_sound_row(spark):
    no_events = tables(spark, events=[("E1", "B1", "P100", "X", "1", "0", "", "")])
    assert salvage(no_events, fresh_dir(spark, "test-salvage")).state.count() == len(BASELINE)
    no_baseline = tables(spark, baseline=[("P100", "", "", "1")])
    state = salvage(no_baseline, fresh_dir(spark, "test-salvage")).state
    assert {r.product_id for r in state.collect()} == {e[2] for e in EVENTS}
