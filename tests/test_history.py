"""Histories, ledgers and row numbers that move each row once equal the plain ways."""

from __future__ import annotations

from pyspark.sql import functions as F

from small_feed import tables
from tidemark import jobs
from tidemark.functions.ordinal import ordinal
from tidemark.operators.decide import batch_groups, decide_events, decide_ledger, state_history, state_versions, stored_history
from tidemark.plans.backfill import backfill
from tidemark.plans.feeds import Feeds
from tidemark.spec import LEDGER_COLUMNS
from tidemark.storage import fresh_dir


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_stored_history_and_ledger(spark):
    run = backfill(Feeds(tables(spark)))
    # made-up products: far more than the frequent ones that are kept apart
    more = spark.range(3000).select(
        F.lit("fixture-z").alias("contract_id"), F.concat(F.lit("X"), "id").alias("event_id"), F.lit("B1").alias("batch_id"),
        F.concat(F.lit("Q"), (F.col("id") % 2000).cast("string")).alias("product_id"), F.lit("U").alias("op"),
        F.col("id").alias("source_lsn"), F.lit(0).alias("event_seq"), F.lit("Cup").alias("name"),
        F.lit(1).cast("decimal(10,2)").alias("price"), F.lit(1).alias("batch_ord"), F.col("id").alias("arrival_seq"),
    )
    events = run.events.select(*more.columns).unionByName(more)
    seed = state_versions(run.seed, F.lit(0))
    plain, stored = state_history(seed, batch_groups(events)), stored_history(seed, events)
    assert _rows(stored, plain.columns) == _rows(plain, plain.columns)
    ledger = decide_ledger(events, stored)
    assert _rows(ledger, LEDGER_COLUMNS) == _rows(decide_events(events, plain), LEDGER_COLUMNS)
    assert ledger.count() == events.count()


def test_numbered_rows_are_not_shuffled_again(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), "id", F.lit("x").alias("text"))
    numbered = ordinal(rows.repartition(7), ["g"], [F.col("id").desc()], "n", few_groups=True)
    want = {r.id: (4999 - r.id) // 3 + 1 for r in rows.collect()}
    assert {r.id: r.n for r in numbered.collect()} == want
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_receipts_are_checked_on_stored_tables(spark):
    folder, feed = fresh_dir(spark, "test-receipts"), tables(spark)
    for name, table in (("load_contracts", feed.contracts), ("catalog_baseline", feed.baseline), ("change_deliveries", feed.deliveries)):
        table.write.parquet(f"{folder}/{name}.parquet")
    problems = jobs.check_receipts(spark, folder)
    assert problems.count() == 0
    assert "change_deliveries" not in problems._jdf.queryExecution().executedPlan().toString()
