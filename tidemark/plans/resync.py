"""Repairing a catalog that lost events by a full export of its source.

The export lists the live products of each feed as they were at one log position.
Products that the catalog knows from later events are left alone; all others take
the export's word. A correction is stored at the export's position, after every event
of that position, so that later events apply on top and late older ones stay stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.digests import differing_parts
from tidemark.spec import FEED, FEED_KEY, KEY, STATE_COLUMNS, STATE_SCHEMA
from tidemark.storage import materialize

CONTENT = ["name", "price"]


class ResyncFailed(RuntimeError):
    """The export contradicts itself, or the repaired catalog still differs from it."""


def corrections(state: DataFrame, export: DataFrame, lsn: int) -> DataFrame:
    """What must change for the state to agree with an export taken at a log position.

    ``export`` has one row (feed, product, name, price) per live product. ``op`` is ``I``
    for a listed product that is absent or deleted in the state, ``U`` for another
    name or price, ``D`` for a live product that is not listed (its name and price are null).
    """
    live = state.where((F.col("last_lsn") <= lsn) & ~F.col("is_deleted")).select(*FEED_KEY, *CONTENT)
    live, listed = differing_parts(live, export.select(*FEED_KEY, *CONTENT), FEED_KEY)
    a = live.select(*FEED_KEY, F.struct(*CONTENT).alias("a"))
    b = listed.select(*FEED_KEY, F.struct(*CONTENT).alias("b"))
    op = F.when(F.col("a").isNull(), "I").when(F.col("b").isNull(), "D").otherwise("U")
    differing = a.join(b, FEED_KEY, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    newer = state.where(F.col("last_lsn") > lsn).select(*FEED_KEY)
    return differing.join(newer, FEED_KEY, "left_anti").select(*FEED_KEY, op.alias("op"), *[F.col(f"b.{c}").alias(c) for c in CONTENT])


def corrected(state: DataFrame, changes: DataFrame, lsn: int) -> DataFrame:
    """The state after the corrections; removed products leave a tombstone."""
    rest = [f for f in STATE_SCHEMA if f.name not in FEED_KEY]
    values = {
        "name": F.col("name"), "price": F.col("price"), "is_deleted": F.col("op") == "D",
        "last_lsn": F.lit(lsn), "last_seq": F.lit(2**31 - 1), "last_event_id": F.concat(F.lit("EXPORT-"), F.col(KEY)),
    }
    new = changes.select(*FEED_KEY, F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in rest]).alias("new"))
    old = state.select(*FEED_KEY, F.struct(*[F.col(f.name) for f in rest]).alias("old"))
    row = F.coalesce("new", "old").alias("row")
    return old.join(new, FEED_KEY, "full").select(*FEED_KEY, row).select(*FEED_KEY, "row.*").select(*STATE_COLUMNS)


def resync(state: DataFrame, export: DataFrame, lsn: int) -> tuple[DataFrame, DataFrame]:
    """Correct a catalog state by an export; returns the stored corrections and the stored new state.

    The new state is compared with the export once more; any difference raises
    :class:`ResyncFailed`.
    """
    changes = materialize(corrections(state, export, lsn), "corrections")
    if not changes.groupBy(*FEED_KEY).count().where("count > 1").isEmpty():
        raise ResyncFailed("the export lists a product twice")
    repaired = materialize(corrected(state, changes, lsn), "resynced-state")
    left = corrections(repaired, export, lsn).groupBy(FEED).count().collect()
    if left:
        raise ResyncFailed(f"differences left after the repair: {({r[FEED]: r['count'] for r in left})}")
    return changes, repaired
