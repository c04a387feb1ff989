"""tidemark: change-data-capture for keyed catalogs on Apache Spark.

A feed delivers a baseline catalog and insert/update/delete events that may
arrive more than once and out of order. tidemark validates the feed, keeps the
first delivery of every event, picks one winner per key in each batch, merges
only strictly newer positions into the state (keeping tombstones so late
events cannot revive deleted rows), and explains every decision in a ledger
with per-batch reconciliation receipts.

The same rules run three ways: as a one-pass backfill over any number of
batches (:mod:`tidemark.plans.backfill`), one batch at a time against stored
tables (:mod:`tidemark.plans.incremental`), and under Structured Streaming
(:mod:`tidemark.streaming`).
"""

from tidemark.plans.backfill import CdcResult, backfill

__all__ = ["CdcResult", "backfill"]
