"""Jobs that must agree with each other on the smallest landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _with_two_labels(spark, folder, df):
    f = jobs.load(spark, folder)
    return df.join(f.batch_index.where("batch_ord = 2").select("contract_id"), "contract_id", "left_semi")


def test_drift_is_zero(spark, folder):
    assert jobs.replay_latest_batch_drift(spark, folder).where(F.col("changed_rows") != 0).count() == 0
    assert jobs.run_summary(spark, folder).where(~F.col("last_batch_zero_drift")).count() == 0
