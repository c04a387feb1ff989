"""The validation gate: which feeds run, and their inputs restricted to them.

Only feeds accepted by :func:`contract_acceptance` ("valid runs") are ever
loaded or applied; a rejected feed stops before any output. Validation runs
first, as its own job, and yields the accepted feed ids. That list is bounded
by the contract table, so it becomes an ``IN`` filter that Spark pushes into
the Parquet scans of the large tables (and that prunes partitions of a table
partitioned by feed). Past :data:`MAX_IN_LIST` ids the filter becomes a
semi-join instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import dedupe_events, last_arrivals, type_events, with_batch_ord
from tidemark.operators.validate import contract_acceptance
from tidemark.sources.tables import FeedTables
from tidemark.spec import BATCH, BATCH_ORD, FEED

# Up to this many accepted feeds are filtered with a pushed-down IN list.
MAX_IN_LIST = 10_000


@dataclass
class Feeds:
    """Lazily derived inputs of the valid runs of a load.

    ``held_back`` leaves out that many of each feed's last batch labels: their
    events are loaded and deduplicated but not applied.
    """

    tables: FeedTables
    held_back: int = 0

    @cached_property
    def acceptance(self) -> DataFrame:
        t = self.tables
        return contract_acceptance(t.contracts, t.baseline, t.deliveries)

    @cached_property
    def accepted_ids(self) -> list[str]:
        """``contract_id`` of every valid run (runs the validation job once)."""
        rows = self.acceptance.where("accepted").select(FEED).collect()
        return sorted(r[FEED] for r in rows)

    @cached_property
    def accepted(self) -> DataFrame:
        """``contract_id`` of every valid run, as a table."""
        spark = self.tables.contracts.sparkSession
        return spark.createDataFrame([(c,) for c in self.accepted_ids], f"{FEED} string")

    def valid(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` that belong to a valid run."""
        if len(self.accepted_ids) <= MAX_IN_LIST:
            return df.where(F.col(FEED).isin(self.accepted_ids))
        return df.join(self.accepted, FEED, "left_semi")

    @cached_property
    def contracts(self) -> DataFrame:
        return self.valid(self.tables.contracts)

    @cached_property
    def batch_index(self) -> DataFrame:
        """``(contract_id, batch_id, batch_ord, n_batches)`` for every label of a valid run."""
        c = self.valid(self.tables.contracts)
        if self.held_back:
            applied = F.greatest(F.size("batch_order") - self.held_back, F.lit(0))
            c = c.withColumn("batch_order", F.slice("batch_order", F.lit(1), applied))
        idx = c.select(FEED, F.size("batch_order").alias("n_batches"), F.posexplode("batch_order").alias("_pos", BATCH))
        return idx.select(FEED, BATCH, (F.col("_pos") + 1).alias(BATCH_ORD), "n_batches")

    @cached_property
    def baseline(self) -> DataFrame:
        """Raw baseline rows of valid runs."""
        return self.valid(self.tables.baseline)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Raw delivery rows of valid runs, copies included."""
        return self.valid(self.tables.deliveries)

    @cached_property
    def typed(self) -> DataFrame:
        return type_events(self.deliveries)

    def typed_with(self, deliveries: DataFrame) -> DataFrame:
        """Typed rows of some of the valid deliveries (for example one landing)."""
        return type_events(deliveries)

    @cached_property
    def events(self) -> DataFrame:
        """First arrivals of valid runs with their ``batch_ord`` (the raw event log)."""
        return with_batch_ord(dedupe_events(self.typed), self.batch_index)

    @cached_property
    def last_deliveries(self) -> DataFrame:
        """The raw event log as it would be if the last delivery of an event counted."""
        return with_batch_ord(last_arrivals(self.typed), self.batch_index)
