"""Column names and fixed vocabularies of the catalog change feed.

Every operator names columns through these constants so the layout is
stated once. A feed is identified by ``contract_id``; the key of a state
row is ``(contract_id, product_id)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED = "contract_id"
KEY = "product_id"
EVENT = "event_id"
BATCH = "batch_id"
BATCH_ORD = "batch_ord"
ARRIVAL = "arrival_seq"
OP = "op"
LSN = "source_lsn"
SEQ = "event_seq"

FEED_KEY = [FEED, KEY]

# Operation codes: insert and update are both full-row upserts, delete writes a tombstone.
OP_INSERT, OP_UPDATE, OP_DELETE = "I", "U", "D"
UPSERT_OPS = [OP_INSERT, OP_UPDATE]
VALID_OPS = [OP_INSERT, OP_UPDATE, OP_DELETE]

# Ledger decisions.
APPLY = "APPLY"
STALE = "STALE"
SUPERSEDED = "SUPERSEDED_IN_BATCH"
DECISIONS = [APPLY, STALE, SUPERSEDED]

# The only position order a contract may declare, compared left to right.
POSITION_ORDER = ["source_lsn", "event_seq", "event_id"]

# Synthetic event id prefix of a baseline row's takeover position.
BASE_PREFIX = "BASE-"

PRICE_TYPE = T.DecimalType(10, 2)

STATE_COLUMNS = [FEED, KEY, "name", "price", "is_deleted", "last_lsn", "last_seq", "last_event_id"]

LEDGER_COLUMNS = [
    FEED,
    EVENT,
    BATCH,
    KEY,
    "decision",
    "winner_event_id",
    "decided_against_lsn",
    "decided_against_seq",
    "decided_against_event_id",
]

RECEIPT_COUNTS = ["raw_events", "applied", "stale", "superseded", "state_rows", "active_rows", "deleted_rows"]
RECEIPT_COLUMNS = [FEED, BATCH, *RECEIPT_COUNTS]

EVENT_COLUMNS = [FEED, EVENT, ARRIVAL, BATCH, KEY, OP, LSN, SEQ, "name", "price"]

STATE_SCHEMA = T.StructType(
    [
        T.StructField(FEED, T.StringType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("last_lsn", T.LongType()),
        T.StructField("last_seq", T.IntegerType()),
        T.StructField("last_event_id", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(FEED, T.StringType()),
        T.StructField(EVENT, T.StringType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("winner_event_id", T.StringType()),
        T.StructField("decided_against_lsn", T.LongType()),
        T.StructField("decided_against_seq", T.IntegerType()),
        T.StructField("decided_against_event_id", T.StringType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [T.StructField(FEED, T.StringType()), T.StructField(BATCH, T.StringType())]
    + [T.StructField(c, T.LongType()) for c in RECEIPT_COUNTS]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(FEED, T.StringType()),
        T.StructField(EVENT, T.StringType()),
        T.StructField(ARRIVAL, T.LongType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField(KEY, T.StringType()),
        T.StructField(OP, T.StringType()),
        T.StructField(LSN, T.LongType()),
        T.StructField(SEQ, T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", PRICE_TYPE),
    ]
)
