"""One-pass backfill: apply every batch of every valid feed in contract order.

State changes only when a strictly greater position arrives, so the state
before batch *k* is simply the greatest version among the baseline and all
batch winners before *k*. The whole replay is therefore a fixed plan, not a
loop: dedupe (shuffle on event id), batch winners (partial aggregate, shuffle
on key and batch), one per-key window over at most one row per batch, and a
join of events back to their group for the ledger. The number of shuffles
does not grow with the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decide import batch_groups, decide_events, decide_ledger, history_to_state, state_history, state_versions, stored_history
from tidemark.operators.receipts import receipts_from_history
from tidemark.operators.state import seed_state
from tidemark.plans.feeds import Feeds
from tidemark.spec import BATCH, BATCH_ORD, FEED, RECEIPT_COLUMNS
from tidemark.storage import materialize


@dataclass
class CdcResult:
    """State, ledger and receipts of a run, with the intermediate tables they share."""

    feeds: Feeds
    upto: int | None = None
    stored: bool = False
    raw: DataFrame | None = None

    @cached_property
    def seed(self) -> DataFrame:
        return seed_state(self.feeds.baseline)

    @cached_property
    def events(self) -> DataFrame:
        """The raw event log: first arrivals with their batch position."""
        if self.raw is not None:
            return self.raw if self.upto is None else self.raw.where(F.col(BATCH_ORD) <= self.upto)
        e = self.feeds.events
        e = e if self.upto is None else e.where(F.col(BATCH_ORD) <= self.upto)
        return materialize(e, "raw-log") if self.stored else e

    @cached_property
    def groups(self) -> DataFrame:
        return batch_groups(self.events)

    @cached_property
    def history(self) -> DataFrame:
        seed = state_versions(self.seed, F.lit(0))
        return materialize(stored_history(seed, self.events), "history") if self.stored else state_history(seed, self.groups)

    @cached_property
    def decisions(self) -> DataFrame:
        """Ledger rows with the event's op, position, payload and prior tombstone flag."""
        return decide_events(self.events, self.history)

    @cached_property
    def ledger(self) -> DataFrame:
        return decide_ledger(self.events, self.history)

    @cached_property
    def state(self) -> DataFrame:
        return history_to_state(self.history)

    @cached_property
    def receipts_ord(self) -> DataFrame:
        """Receipts with ``batch_ord``, one row per label (up to ``upto``)."""
        idx = self.feeds.batch_index
        if self.upto is not None:
            idx = idx.where(F.col(BATCH_ORD) <= self.upto)
        return receipts_from_history(self.history, idx)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.receipts_ord.select(*RECEIPT_COLUMNS)

    def store_tables(self) -> CdcResult:
        """Write state and ledger once, for jobs that read them several times."""
        self.state = materialize(self.state, "state")
        self.ledger = materialize(self.ledger, "ledger")
        return self

    def state_after(self, n: int) -> DataFrame:
        """State right after the first ``n`` labels of each feed (``n = 0``: the seeded baseline)."""
        return history_to_state(self.history, n)


def backfill(
    feeds: Feeds,
    upto: int | None = None,
    stored: bool = False,
    raw: DataFrame | None = None,
) -> CdcResult:
    """Replay every valid feed (optionally only its first ``upto`` batches).

    With ``stored``, the raw event log and the version history are written
    to shared storage once and every output is derived from them, which
    keeps the plans of jobs that need several outputs small and lets adaptive
    execution split the events of a hot product. ``raw`` is an
    already written raw event log (with ``batch_ord``) to read instead of
    deduplicating the deliveries again.
    """
    return CdcResult(feeds, upto, stored, raw)


def last_labels(feeds: Feeds) -> DataFrame:
    """``(contract_id, batch_id, batch_ord)`` of each valid feed's last label."""
    idx = feeds.batch_index
    return idx.where(F.col(BATCH_ORD) == F.col("n_batches")).select(FEED, BATCH, BATCH_ORD)
