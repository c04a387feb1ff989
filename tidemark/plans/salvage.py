"""What the sound rows of a rejected feed give.

One invalid row rejects a whole feed. Until its source has mended it, staff may
still want the catalog that the other rows lead to. Every invalid row is set
aside with the rules that it breaks, and the rest goes through the usual replay.
A sound later copy of an event stands in for an invalid first one. Nothing is
published for such a feed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.validate import contract_acceptance, flag_baseline, flag_events
from tidemark.plans.backfill import backfill
from tidemark.plans.feeds import Feeds
from tidemark.plans.incremental import ResultStore, Stored
from tidemark.sources.tables import FeedTables
from tidemark.spec import FEED


def salvage(tables: FeedTables, root: str) -> Stored:
    """Replay the sound rows of feeds that are rejected although their contract is usable.

    Under ``root`` lie the state, ledger and receipts, and the rows set aside:
    ``quarantine/baseline`` and ``quarantine/deliveries``, with a column ``rules``.
    """
    spark = tables.contracts.sparkSession
    verdicts = contract_acceptance(tables.contracts, tables.baseline, tables.deliveries)
    rejected = [r[FEED] for r in verdicts.where("NOT accepted AND contract_violations = 0").select(FEED).collect()]
    of_rejected = F.col(FEED).isin(rejected)
    flagged = {
        "baseline": flag_baseline(tables.baseline.where(of_rejected)),
        "deliveries": flag_events(tables.contracts, tables.deliveries.where(of_rejected)),
    }
    for name, rows in flagged.items():
        rows.where("size(rules) > 0").write.parquet(f"{root}/quarantine/{name}")
    sound = {name: rows.where("size(rules) = 0").drop("rules") for name, rows in flagged.items()}
    feeds = Feeds(FeedTables(tables.contracts, **sound))
    # These feeds run although one side may have no sound row left.
    feeds.accepted_ids = sorted(rejected)
    result = backfill(feeds, stored=True)
    return ResultStore(spark, root).save("salvaged", Stored(result.state, result.ledger, result.receipts))
