"""Approximate reports against exact counts computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.reports import stale_event_report


def test_distinct_products_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = jobs.load(spark, folder).events
    counts = events.groupBy("contract_id", "batch_id").agg(F.count_distinct("product_id"))
    exact = {(r[0], r[1]): r[2] for r in counts.collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_products_per_batch(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_stale_gap_quantile_ranks_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gaps = {}
    for r in stale_event_report(jobs.run(spark, folder).decisions).select("contract_id", "lsn_gap").collect():
        gaps.setdefault(r.contract_id, []).append(r.lsn_gap)
    rows = jobs.stale_gap_quantiles(spark, folder).collect()
    assert {r.contract_id for r in rows} == set(gaps)
    for r in rows:
        values = sorted(gaps[r.contract_id])
        target = math.ceil(r.q * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.gap]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(values)


def test_heavy_products_threshold(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = jobs.load(spark, folder).events
    per = {(r[0], r[1]): r[2] for r in events.groupBy("contract_id", "product_id").count().collect()}
    totals = {}
    for (c, _), n in per.items():
        totals[c] = totals.get(c, 0) + n
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_products(spark, folder).collect()}
    must = {k for k, n in per.items() if n >= 0.01 * totals[k[0]]}
    assert must <= set(got)
    assert all(per[k] >= 0.009 * totals[k[0]] and abs(n - per[k]) <= 0.001 * totals[k[0]] for k, n in got.items())
