"""Publishing, row numbers and the drift check, on small tables made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.ordinal import ordinal
from tidemark.storage import Files, materialize, scratch


def test_drift_raises(spark):
    counts = spark.createDataFrame([("F1", "catalog_state", 0), ("F1", "decision_ledger", 2)], "contract_id string, table_name string, changed_rows long")
    assert jobs.require_no_drift(counts.where("changed_rows = 0")).count() == 1
    with pytest.raises(jobs.ReplayDrift):
        jobs.require_no_drift(counts)


def test_row_numbers_of_a_group_over_many_partitions(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("g"), "id")
    found = ordinal(rows, ["g"], [F.col("id").asc()])
    wrong = found.groupBy("g").agg(F.count("*").alias("n"), F.max("ordinal").alias("m"), F.count_distinct("ordinal").alias("d")).where("n != m or n != d")
    assert wrong.count() == 0


def test_only_the_columns_asked_for_are_stored_with_row_numbers(spark):
    rows = spark.range(100).select(F.lit("g").alias("g"), (-F.col("id")).alias("key"), F.col("id").alias("line"))
    found = ordinal(rows, ["g"], [F.col("key").asc()], keep=["line"])
    assert found.columns == ["g", "line", "ordinal"] and found.where("ordinal + line != 100").count() == 0


def test_intermediate_tables_go_with_their_block(spark):
    with scratch(spark):
        path = os.path.dirname(materialize(spark.range(3), "kept").inputFiles()[0])
        assert Files(spark, path).exists(path)
    assert not Files(spark, path).exists(path)
    after = materialize(spark.range(3), "kept")
    assert after.count() == 3
