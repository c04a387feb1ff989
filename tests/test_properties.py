"""Random small feeds against a row-at-a-time model of the rules (made-up rows)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from small_feed import tables
from tidemark.plans.backfill import backfill
from tidemark.plans.feeds import Feeds
from tidemark.spec import LEDGER_COLUMNS, STATE_COLUMNS

KEYS = ["P1", "P2", "P3", "p1", "P1 "]
LABELS = ["B1", "B2", "B3"]

event = st.tuples(
    st.sampled_from(LABELS),
    st.sampled_from(KEYS),
    st.sampled_from(["I", "U", "D"]),
    st.integers(95, 110),
    st.integers(0, 2),
    st.integers(0, 999),
)


def _price(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _position(e):
    return (int(e[4]), int(e[5]), e[0])


def model(baseline, events, order):
    """Apply the rules one event group at a time, in plain Python."""
    first = {}
    for e in events:
        first.setdefault(e[0], e)
    state = {p: (n, _price(pr), False, (int(lsn), 0, "BASE-" + p)) for p, n, pr, lsn in baseline}
    ledger = {}
    for label in order:
        groups = {}
        for e in first.values():
            if e[1] == label:
                groups.setdefault(e[2], []).append(e)
        for key, evs in groups.items():
            pos = _position
            w = max(evs, key=pos)
            prior = state.get(key)
            applies = prior is None or pos(w) > prior[3]
            for e in evs:
                d = "SUPERSEDED_IN_BATCH" if e is not w else ("APPLY" if applies else "STALE")
                ledger[e[0]] = (e[1], key, d, w[0], *(prior[3] if prior else (None, None, None)))
            if applies:
                dead = w[3] == "D"
                state[key] = (None if dead else w[6], None if dead else _price(w[7]), dead, pos(w))
    return state, ledger


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=14), st.lists(st.integers(0, 13), max_size=4))
def test_backfill_matches_model(spark, raw, repeats):
    events = []
    for i, (label, key, op, lsn, seq, cents) in enumerate(raw):
        upsert = op != "D"
        events.append((f"E{i}", label, key, op, str(lsn), str(seq), f"n{i}" if upsert else "", f"{cents}.005" if upsert else ""))
    for j in repeats:
        if j < len(events):
            events.append(events[j][:1] + ("B3",) + events[j][2:])
    baseline = [("P1", "Kettle", "10.00", "100"), ("P2", "Lamp", "5", "101")]
    want_state, want_ledger = model(baseline, events, LABELS)
    r = backfill(Feeds(tables(spark, events=events, baseline=baseline)))
    got_state = {
        row.product_id: (row.name, row.price, row.is_deleted, (row.last_lsn, row.last_seq, row.last_event_id))
        for row in r.state.select(*STATE_COLUMNS).collect()
    }
    got_ledger = {row.event_id: tuple(row)[2:] for row in r.ledger.select(*LEDGER_COLUMNS).collect()}
    assert got_state == want_state
    assert got_ledger == want_ledger
