"""A small hand-derived feed covering every rule case (made-up rows for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tidemark.sources.tables import FeedTables

POSITION_ORDER = ["source_lsn", "event_seq", "event_id"]

BASELINE = [
    ("P100", "Kettle", "10.00", "100"),
    ("P200", "Lamp", "20.00", "100"),
    ("P300", "Chair", "30.00", "100"),
    ("P400", "Desk", "40.00", "100"),
    ("P500", "Mug", "5", "100"),
]

# event_id, batch_id, product_id, op, source_lsn, event_seq, name, price -- in arrival order
EVENTS = [
    ("E01", "B1", "P100", "U", "110", "0", "Kettle", "11.00"),
    ("E02", "B1", "P100", "U", "110", "1", "Kettle", "12.00"),
    ("E03", "B1", "P200", "D", "120", "0", "", ""),
    ("E04", "B1", "P300", "U", "90", "0", "Old chair", "29.00"),
    ("E05", "B1", "P300", "U", "80", "0", "Older chair", "28.00"),
    ("E06", "B1", "P600", "I", "105", "0", 'Rug, "XL"', "60.005"),
    ("E02", "B2", "P100", "U", "999", "0", "Wrong", "99.00"),
    ("E07", "B2", "P200", "U", "115", "0", "Lamp", "21.00"),
    ("E08", "B2", "P700", "D", "130", "0", "", ""),
    ("E9", "B2", "P400", "U", "140", "0", "Desk", "41.00"),
    ("E10", "B2", "P400", "U", "140", "0", "Desk", "42.00"),
    ("A11", "B2", "P300", "U", "100", "0", "Chair", "31.00"),
    ("E12", "B3", "P300", "I", "100", "0", "Chair", "32.00"),
    ("E13", "B3", "P200", "U", "125", "0", "Lamp II", "22.00"),
    ("E14", "B3", "P700", "I", "129", "5", "Ghost", "1.00"),
    ("E15", "B3", "P600", "D", "104", "0", "", ""),
    ("E19", "B3", "P100", "U", "150", "0", "Kettle", "13.00"),
    ("E02", "B3", "P100", "U", "110", "1", "Kettle", "12.00"),
    ("E07", "B3", "P200", "U", "115", "0", "Lamp", "21.00"),
]

EXPECTED_STATE = [
    ("P100", "Kettle", "13.00", False, 150, 0, "E19"),
    ("P200", "Lamp II", "22.00", False, 125, 0, "E13"),
    ("P300", "Chair", "32.00", False, 100, 0, "E12"),
    ("P400", "Desk", "41.00", False, 140, 0, "E9"),
    ("P500", "Mug", "5.00", False, 100, 0, "BASE-P500"),
    ("P600", 'Rug, "XL"', "60.01", False, 105, 0, "E06"),
    ("P700", None, None, True, 130, 0, "E08"),
]

EXPECTED_LEDGER = [
    ("E01", "B1", "P100", "SUPERSEDED_IN_BATCH", "E02", 100, 0, "BASE-P100"),
    ("E02", "B1", "P100", "APPLY", "E02", 100, 0, "BASE-P100"),
    ("E03", "B1", "P200", "APPLY", "E03", 100, 0, "BASE-P200"),
    ("E04", "B1", "P300", "STALE", "E04", 100, 0, "BASE-P300"),
    ("E05", "B1", "P300", "SUPERSEDED_IN_BATCH", "E04", 100, 0, "BASE-P300"),
    ("E06", "B1", "P600", "APPLY", "E06", None, None, None),
    ("A11", "B2", "P300", "STALE", "A11", 100, 0, "BASE-P300"),
    ("E07", "B2", "P200", "STALE", "E07", 120, 0, "E03"),
    ("E08", "B2", "P700", "APPLY", "E08", None, None, None),
    ("E10", "B2", "P400", "SUPERSEDED_IN_BATCH", "E9", 100, 0, "BASE-P400"),
    ("E9", "B2", "P400", "APPLY", "E9", 100, 0, "BASE-P400"),
    ("E12", "B3", "P300", "APPLY", "E12", 100, 0, "BASE-P300"),
    ("E13", "B3", "P200", "APPLY", "E13", 120, 0, "E03"),
    ("E14", "B3", "P700", "STALE", "E14", 130, 0, "E08"),
    ("E15", "B3", "P600", "STALE", "E15", 105, 0, "E06"),
    ("E19", "B3", "P100", "APPLY", "E19", 110, 1, "E02"),
]

EXPECTED_RECEIPTS = [
    ("B1", 6, 3, 1, 2, 6, 5, 1),
    ("B2", 5, 2, 2, 1, 7, 5, 2),
    ("B3", 5, 3, 2, 0, 7, 6, 1),
]

FEED = "fixture-a"


def tables(
    spark: SparkSession,
    events=EVENTS,
    baseline=BASELINE,
    batch_order=("B1", "B2", "B3"),
    position_order=POSITION_ORDER,
    feed: str = FEED,
) -> FeedTables:
    contracts = spark.createDataFrame(
        [(feed, list(batch_order), list(position_order) if position_order is not None else None, None, None, None,
          dt.datetime(2026, 2, 1))],
        "contract_id string, batch_order array<string>, position_order array<string>, same_batch_rule string, "
        "stale_rule string, delete_rule string, issued_at timestamp",
    )
    base = spark.createDataFrame(
        [(feed, *row) for row in baseline],
        "contract_id string, product_id string, name string, price string, base_lsn string",
    )
    start = dt.datetime(2026, 3, 1)
    deliveries = spark.createDataFrame(
        [(i + 1, start + dt.timedelta(hours=i), feed, *row) for i, row in enumerate(events)],
        "arrival_seq bigint, received_at timestamp, contract_id string, event_id string, batch_id string, "
        "product_id string, op string, source_lsn string, event_seq string, name string, price string",
    )
    return FeedTables(contracts=contracts, baseline=base, deliveries=deliveries)
