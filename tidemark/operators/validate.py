"""Validation of contracts, baselines and delivery rows.

Every validator returns a violations DataFrame with one row per offending
item and rule; an empty result means the input passes. A feed may run only
when its contract, its baseline and *every* delivery row are valid, including
later copies of an event that deduplication would drop (checks run before
conflict handling). Rules are evaluated as one array of optional rule names
per row and exploded, so each table is scanned once per validator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_empty, is_valid_int, is_valid_long, is_valid_price
from tidemark.spec import ARRIVAL, BATCH, EVENT, FEED, KEY, OP, POSITION_ORDER, UPSERT_OPS, VALID_OPS


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition holds (nulls removed)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def contract_ids(*tables: DataFrame) -> DataFrame:
    """Distinct ``contract_id`` of the given tables (pre-aggregated per table)."""
    ids = [t.select(FEED).distinct() for t in tables]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.distinct()


def validate_contract(contracts: DataFrame, baseline: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Contract-level problems: ``(contract_id, rule)``.

    Rules: ``unknown_contract``, ``position_order``, ``batch_order_empty``,
    ``batch_order_repeats``, ``no_baseline``, ``no_events``.
    """
    base_ids = baseline.select(FEED).distinct()
    event_ids = deliveries.select(FEED).distinct()
    known = contracts.select(FEED)

    unknown = (
        contract_ids(base_ids, event_ids)
        .join(known, FEED, "left_anti")
        .select(FEED, F.lit("unknown_contract").alias("rule"))
    )
    order = F.array(*[F.lit(c) for c in POSITION_ORDER])
    own = contracts.select(
        FEED,
        F.explode(
            _rules(
                ("position_order", ~F.coalesce(F.col("position_order") == order, F.lit(False))),
                ("batch_order_empty", F.size("batch_order") == 0),
                ("batch_order_repeats", F.size(F.array_distinct("batch_order")) < F.size("batch_order")),
            )
        ).alias("rule"),
    )
    no_base = known.join(base_ids, FEED, "left_anti").select(FEED, F.lit("no_baseline").alias("rule"))
    no_events = known.join(event_ids, FEED, "left_anti").select(FEED, F.lit("no_events").alias("rule"))
    return unknown.unionByName(own).unionByName(no_base).unionByName(no_events).distinct()


def _baseline_rules() -> Column:
    """The rules that a baseline row breaks by itself."""
    return _rules(
        ("product_id_missing", is_empty(KEY)),
        ("name_missing", is_empty("name")),
        ("price_missing", is_empty("price")),
        ("price_invalid", ~is_empty("price") & ~is_valid_price("price")),
        ("base_lsn_invalid", ~is_valid_long("base_lsn")),
    )


def _repeated_products(baseline: DataFrame) -> DataFrame:
    counted = baseline.where(~is_empty(KEY)).groupBy(FEED, KEY).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1).select(FEED, KEY, F.lit("product_id_repeated").alias("rule"))


def flag_baseline(baseline: DataFrame) -> DataFrame:
    """The baseline with ``rules``: all rules that a row breaks, none for a sound one."""
    flagged = baseline.join(_repeated_products(baseline), [FEED, KEY], "left")
    return flagged.withColumn("rules", F.array_compact(F.array_append(_baseline_rules(), F.col("rule")))).drop("rule")


def flag_events(contracts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The deliveries of known feeds with ``rules``: all rules that a row breaks, none for a sound one."""
    d, checks = _event_rule_checks(contracts, deliveries)
    return d.where("_known").withColumn("rules", _rules(*checks)).drop("_order", "_known")


def validate_baseline(baseline: DataFrame) -> DataFrame:
    """Baseline rows breaking the catalog rules: ``(contract_id, product_id, rule)``.

    ``product_id_repeated`` needs a count per key, which is a partial
    (map-side combined) aggregate, so a key repeated many times never lands
    whole in one task.
    """
    pid_empty = is_empty(KEY)
    row_rules = baseline.select(FEED, F.when(~pid_empty, F.col(KEY)).alias(KEY), F.explode(_baseline_rules()).alias("rule"))
    return row_rules.unionByName(_repeated_products(baseline)).distinct()


def _event_rule_checks(contracts: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Deliveries joined to their contract's batch order, and each rule's condition."""
    orders = contracts.select(FEED, F.col("batch_order").alias("_order"), F.lit(True).alias("_known"))
    d = deliveries.join(orders, FEED, "left")
    op = F.col(OP)
    is_upsert = F.coalesce(op.isin(*UPSERT_OPS), F.lit(False))
    is_delete = F.coalesce(op == F.lit("D"), F.lit(False))
    checks = [
        ("event_id_missing", is_empty(EVENT)),
        ("product_id_missing", is_empty(KEY)),
        ("batch_not_in_contract", ~F.coalesce(F.array_contains("_order", F.col(BATCH)), F.lit(False))),
        ("op_invalid", ~F.coalesce(op.isin(*VALID_OPS), F.lit(False))),
        ("source_lsn_invalid", ~is_valid_long("source_lsn")),
        ("event_seq_invalid", ~is_valid_int("event_seq")),
        ("delete_has_payload", is_delete & (~is_empty("name") | ~is_empty("price"))),
        ("upsert_missing_payload", is_upsert & (is_empty("name") | is_empty("price"))),
        ("price_invalid", is_upsert & ~is_empty("price") & ~is_valid_price("price")),
    ]
    return d, checks


def _event_rules(contracts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``_rules``: the array of rules each row breaks."""
    d, checks = _event_rule_checks(contracts, deliveries)
    rules = F.when(F.col("_known").isNull(), F.array(F.lit("unknown_contract"))).otherwise(_rules(*checks))
    return d.select(FEED, ARRIVAL, EVENT, rules.alias("_rules"))


def validate_events(contracts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivery rows breaking the change-event rules: ``(contract_id, arrival_seq, event_id, rule)``.

    One row per distinct ``(arrival_seq, rule)``; identical retried rows share
    an ``arrival_seq`` and report once. Rows of an unknown feed get only
    ``unknown_contract``.
    """
    flagged = _event_rules(contracts, deliveries).select(
        FEED,
        ARRIVAL,
        F.when(~is_empty(EVENT), F.col(EVENT)).alias(EVENT),
        F.explode("_rules").alias("rule"),
    )
    return flagged.dropDuplicates([ARRIVAL, "rule"])


def delivery_summary(contracts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per feed, in one scan: ``rows`` delivered and ``event_violations`` (rows of :func:`validate_events`).

    Valid rows are grouped under a null offset, so the partial aggregate
    folds them into one row per feed and task; only violating rows keep
    their own ``arrival_seq`` group, which makes identical retried copies
    count once.
    """
    d, checks = _event_rule_checks(contracts, deliveries)
    broken = sum((cond.cast("int") for _, cond in checks), F.lit(0))
    n = F.when(F.col("_known").isNull(), F.lit(1)).otherwise(broken)
    per = d.groupBy(FEED, F.when(n > 0, F.col(ARRIVAL)).alias("_a")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(n).alias("_n")
    )
    return per.groupBy(FEED).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_a").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("event_violations"),
    )


def contract_acceptance(contracts: DataFrame, baseline: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Which feeds may run: ``(contract_id, accepted, *_violations)``.

    One row per feed found in any of the three tables; ``accepted`` only for
    a feed with a contract and no contract, baseline or event violation.
    The delivery table is scanned once (:func:`delivery_summary`); the
    per-feed facts of the three tables are then stacked and folded in one
    small aggregate instead of a chain of joins.
    """
    order = F.array(*[F.lit(c) for c in POSITION_ORDER])
    own = (
        (~F.coalesce(F.col("position_order") == order, F.lit(False))).cast("int")
        + (F.size("batch_order") == 0).cast("int")
        + (F.size(F.array_distinct("batch_order")) < F.size("batch_order")).cast("int")
    )

    def facts(df: DataFrame, **cols) -> DataFrame:
        names = ["_known", "_own", "_base", "_rows", "_ev", "_bv"]
        return df.select(FEED, *[(cols.get(n, F.lit(0))).cast("long").alias(n) for n in names])

    stacked = (
        facts(contracts, _known=F.lit(1), _own=own)
        .unionByName(facts(baseline.groupBy(FEED).agg(F.count(F.lit(1)).alias("n")), _base=F.col("n")))
        .unionByName(facts(delivery_summary(contracts, deliveries), _rows=F.col("rows"), _ev=F.col("event_violations")))
        .unionByName(facts(validate_baseline(baseline).groupBy(FEED).agg(F.count(F.lit(1)).alias("n")), _bv=F.col("n")))
    )
    per = stacked.groupBy(FEED).agg(*[F.sum(c).alias(c) for c in ["_known", "_own", "_base", "_rows", "_ev", "_bv"]])
    known = F.col("_known") > 0
    contract_v = F.when(~known, F.lit(1)).otherwise(
        F.col("_own") + (F.col("_base") == 0).cast("int") + (F.col("_rows") == 0).cast("int")
    )
    return per.select(
        FEED,
        (known & (contract_v == 0) & (F.col("_bv") == 0) & (F.col("_ev") == 0)).alias("accepted"),
        contract_v.cast("bigint").alias("contract_violations"),
        F.col("_bv").cast("bigint").alias("baseline_violations"),
        F.col("_ev").cast("bigint").alias("event_violations"),
    )
