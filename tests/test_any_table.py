"""The replay rules on a table with its own key, payload and position columns."""

from __future__ import annotations

import pytest

from tidemark.plans.any_table import Layout, replay_table

LAYOUT = Layout("id", ("size", "note"), ("day", "n"), "n", "part", "gone", "arrival")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "n long, part string, id int, day int, size double, note string, gone boolean, arrival int")


def test_replay_of_another_layout(spark):
    base = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c")], "id int, size double, note string")
    changes = _changes(
        spark,
        [
            (10, "y", 1, 5, 7.0, None, False, 0),
            (10, "x", 1, 9, 0.0, "copy", False, 1),
            (11, "x", 1, 6, 8.0, "newer", False, 0),
            (12, "x", 3, 1, None, None, True, 0),
            (13, "x", 4, 1, 4.0, "d", False, 0),
            (14, "x", 4, 0, 5.0, "older", False, 0),
        ],
    )
    done = replay_table(base, changes, LAYOUT, ["x", "z", "y"])
    assert sorted(tuple(r) for r in done.state.collect()) == [
        (1, 8.0, "newer", False, 11),
        (2, 2.0, None, False, None),
        (3, None, None, True, 12),
        (4, 4.0, "d", False, 13),
    ]
    decided = {r.n: (r.part, r.decision, r.winner) for r in done.ledger.collect()}
    assert decided == {
        10: ("y", "STALE", 10),
        11: ("x", "APPLY", 11),
        12: ("x", "APPLY", 12),
        13: ("x", "APPLY", 13),
        14: ("x", "SUPERSEDED_IN_BATCH", 13),
    }
    counts = {r.part: (r.raw_events, r.applied, r.stale, r.superseded, r.state_rows, r.active_rows) for r in done.receipts.collect()}
    assert counts == {"x": (4, 3, 0, 1, 4, 3), "z": (0, 0, 0, 0, 4, 3), "y": (1, 0, 1, 0, 4, 3)}


def test_unknown_batch_stops_the_run(spark):
    base = spark.createDataFrame([], "id int, size double, note string")
    with pytest.raises(Exception, match="unknown batch"):
        replay_table(base, _changes(spark, [(1, "w", 1, 1, 1.0, "a", False, 0)]), LAYOUT, ["x"])
