"""Log positions: ``(source_lsn, event_seq, event_id)`` compared left to right.

A position is a Spark struct, which orders field by field; strings compare in
binary order, so ``'E9' > 'E10'``. A struct of nulls orders *below* any real
position rather than comparing as unknown, so a missing state row must be
tested explicitly (``prior is null``), never by comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of


def position(lsn: str | Column, seq: str | Column, event_id: str | Column) -> Column:
    return F.struct(col_of(lsn).alias("lsn"), col_of(seq).alias("seq"), col_of(event_id).alias("eid"))


def newer_than(candidate: Column, stored: Column) -> Column:
    """Strictly newer than a stored position; true when nothing is stored.

    Equal positions are not newer, so a replayed event never re-applies.
    """
    return stored.isNull() | (candidate > stored)
