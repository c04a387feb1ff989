"""Digest comparison, repair by an export, and versions as of a time; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators.as_of import revenue_by_segment
from tidemark.plans.resync import ResyncFailed, corrections, resync
from tidemark.spec import STATE_SCHEMA


def _state(spark, rows):
    return spark.createDataFrame([("F", p, n, Decimal(v) if v else None, n is None, lsn, 0, "E") for p, n, v, lsn in rows], STATE_SCHEMA)


def test_resync_takes_the_exports_word_for_older_products(spark):
    state = _state(spark, [
        ("same", "a", "1", 5), ("renamed", "a", "1", 5), ("gone", "a", "1", 10), ("revived", None, None, 5),
        ("newer", "a", "1", 11), ("newer gone", None, None, 11), ("newer unlisted", "a", "1", 11), ("dead", None, None, 5),
    ])
    listed = [("same", "a", "1.00"), ("renamed", "A", "1"), ("revived", "r", "2"), ("new", "n", "3"), ("newer", "old", "9"), ("newer gone", "old", "9")]
    export = spark.createDataFrame([("F", p, n, Decimal(v)) for p, n, v in listed], "contract_id string, product_id string, name string, price decimal(10,2)")
    changes, repaired = resync(state, export, 10)
    assert {(r.product_id, r.op, r.name) for r in changes.collect()} == {
        ("renamed", "U", "A"), ("gone", "D", None), ("revived", "I", "r"), ("new", "I", "n"),
    }
    after = {r.product_id: (r.name, r.is_deleted, r.last_lsn) for r in repaired.collect()}
    assert after == {
        "same": ("a", False, 5), "renamed": ("A", False, 10), "gone": (None, True, 10), "revived": ("r", False, 10), "new": ("n", False, 10),
        "newer": ("a", False, 11), "newer gone": (None, True, 11), "newer unlisted": ("a", False, 11), "dead": (None, True, 5),
    }
    assert corrections(repaired, export, 10).count() == 0
    with pytest.raises(ResyncFailed):
        resync(state, export.union(export.where("product_id = 'new'").selectExpr("contract_id", "product_id", "'other'", "price")), 10)


def test_revenue_takes_the_version_valid_at_shipment(spark):
    day = lambda n: dt.date(2026, 1, n)
    sales = [(1, day(2), 1.0), (1, day(5), 2.0), (1, day(5), None), (1, day(9), 4.0), (2, day(9), float("nan")), (3, day(9), 8.0)]
    changes = [(1, day(5), 8, "late", False), (1, day(5), 7, "lost", False), (1, day(7), 9, None, True), (3, day(10), 1, "future", False)]
    found = revenue_by_segment(
        spark.createDataFrame(sales, "custkey long, shipped date, amount double"),
        spark.createDataFrame([(1, "base"), (2, None)], "custkey long, segment string"),
        spark.createDataFrame(changes, "custkey long, changed date, orderkey long, segment string, finished boolean"),
    )
    assert {tuple(r) for r in found.collect()} == {
        (day(1), "live", "base", 1, 1.0), (day(1), "live", "late", 2, 2.0), (day(1), "deleted", None, 1, 4.0),
        (day(1), "live", None, 1, 0.0), (day(1), "unknown", None, 1, 8.0),
    }
