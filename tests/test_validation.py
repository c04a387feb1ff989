"""Rejection of invalid contracts, baselines and delivery rows."""

from __future__ import annotations

import pytest

from small_feed import BASELINE, EVENTS, tables
from tidemark.operators.validate import validate_baseline, validate_contract, validate_events
from tidemark.plans.feeds import Feeds


def _accepted(spark, **kw) -> bool:
    return Feeds(tables(spark, **kw)).accepted_ids == ["fixture-a"]


def test_valid_feed_is_accepted(spark):
    assert _accepted(spark)


def test_incomplete_position_order_rejected(spark):
    t = tables(spark, position_order=["source_lsn", "event_seq"])
    rules = {r.rule for r in validate_contract(t.contracts, t.baseline, t.deliveries).collect()}
    assert rules == {"position_order"}
    assert not _accepted(spark, position_order=["source_lsn", "event_seq"])


@pytest.mark.parametrize(
    "row, rule",
    [
        (("P900", "", "1.00", "100"), "name_missing"),
        (("P900", "Cup", "1.00", "-1"), "base_lsn_invalid"),
        (("P900", "Cup", "1.00", "100 "), "base_lsn_invalid"),
        (("P900", "Cup", "NaN", "100"), "price_invalid"),
        (("P900", "Cup", "99999999.995", "100"), "price_invalid"),
        (("P100", "Kettle 2", "1.00", "100"), "product_id_repeated"),
        (("", "Cup", "1.00", "100"), "product_id_missing"),
    ],
)
def test_bad_baseline_rows(spark, row, rule):
    t = tables(spark, baseline=BASELINE + [row])
    assert rule in {r.rule for r in validate_baseline(t.baseline).collect()}
    assert not _accepted(spark, baseline=BASELINE + [row])


@pytest.mark.parametrize(
    "row, rule",
    [
        (("E90", "B1", "P100", "X", "1", "0", "n", "1"), "op_invalid"),
        (("E90", "B1", "P100", "u", "1", "0", "n", "1"), "op_invalid"),
        (("E90", "B1", "P100", "U", "1", "-1", "n", "1"), "event_seq_invalid"),
        (("E90", "B1", "P100", "U", "1", "+1", "n", "1"), "event_seq_invalid"),
        (("E90", "B1", "P100", "U", "1", "1.0", "n", "1"), "event_seq_invalid"),
        (("E90", "B1", "P100", "U", "1", "2147483648", "n", "1"), "event_seq_invalid"),
        (("E90", "B1", "P100", "U", "99999999999999999999", "0", "n", "1"), "source_lsn_invalid"),
        (("E90", "B1", "P100", "D", "1", "0", "n", ""), "delete_has_payload"),
        (("E90", "B1", "P100", "U", "1", "0", "", ""), "upsert_missing_payload"),
        (("E90", "B1", "P100", "U", "1", "0", "n", "-1"), "price_invalid"),
        (("E90", "B1", "P100", "U", "1", "0", "n", "100000000"), "price_invalid"),
        (("E90", "B4", "P100", "U", "1", "0", "n", "1"), "batch_not_in_contract"),
        (("", "B1", "P100", "U", "1", "0", "n", "1"), "event_id_missing"),
    ],
)
def test_bad_delivery_rows(spark, row, rule):
    t = tables(spark, events=EVENTS + [row])
    assert rule in {r.rule for r in validate_events(t.contracts, t.deliveries).collect()}
    assert not _accepted(spark, events=EVENTS + [row])


def test_invalid_later_copy_rejects_feed(spark):
    copy = ("E01", "B2", "P100", "X", "110", "0", "Kettle", "11.00")
    assert not _accepted(spark, events=EVENTS + [copy])
