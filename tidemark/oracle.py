"""Oracle SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is the shared rule CTEs of ``sql/catalog_rules.sql`` followed
by the query's own final ``SELECT``, over views named ``load_contracts``,
``catalog_baseline`` and ``change_deliveries``. The statements are written
independently of the Spark plans and serve as their test oracle.
"""

from __future__ import annotations

from tidemark.sql import rules_query

VALIDATE_CONTRACT_SQL = rules_query("SELECT contract_id, rule FROM contract_problems")

VALIDATE_BASELINE_SQL = rules_query("SELECT contract_id, product_id, rule FROM baseline_problems")

VALIDATE_EVENTS_SQL = rules_query("SELECT contract_id, arrival_seq, event_id, rule FROM event_problems")

CONTRACT_ACCEPTANCE_SQL = rules_query(
    "SELECT contract_id, accepted, contract_violations, baseline_violations, event_violations FROM acceptance"
)

TYPE_EVENTS_SQL = rules_query(
    "SELECT contract_id, arrival_seq, event_id, batch_id, product_id, op, source_lsn, event_seq, name, price FROM typed"
)

DEDUPE_EVENTS_SQL = rules_query(
    "SELECT contract_id, event_id, arrival_seq, batch_id, product_id, op, source_lsn, event_seq, name, price FROM events"
)

SELECT_BATCH_SQL = rules_query(
    "SELECT contract_id, event_id, arrival_seq, batch_id, product_id, op, source_lsn, event_seq, name, price "
    "FROM events WHERE batch_id = 'B3'"
)

SEED_STATE_SQL = rules_query(
    "SELECT contract_id, product_id, name, price, is_deleted, last_lsn, last_seq::INTEGER AS last_seq, last_event_id FROM seed"
)

EVENT_TO_STATE_SQL = rules_query(
    """SELECT contract_id, product_id,
       CASE WHEN op <> 'D' THEN name END AS name, CASE WHEN op <> 'D' THEN price END AS price,
       op = 'D' AS is_deleted, source_lsn AS last_lsn, event_seq AS last_seq, event_id AS last_event_id
FROM events"""
)

BATCH_DELIVERY_COUNTS_SQL = rules_query(
    """SELECT d.contract_id, d.batch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE d.rn = 1)::BIGINT AS first_deliveries,
       (count(*) - count(*) FILTER (WHERE d.rn = 1))::BIGINT AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id, event_id ORDER BY arrival_seq) AS rn
      FROM change_deliveries) AS d
GROUP BY d.contract_id, d.batch_id"""
)

LOAD_RECEIPT_SQL = rules_query(
    """SELECT contract_id, count(*)::BIGINT AS source_rows, count(DISTINCT event_id)::BIGINT AS inserted_unique_events,
       (count(*) - count(DISTINCT event_id))::BIGINT AS duplicate_event_ids,
       coalesce((SELECT string_agg(event_id, ';' ORDER BY event_id) FROM (
            SELECT event_id FROM change_deliveries AS x WHERE x.contract_id = d.contract_id
            GROUP BY event_id HAVING count(*) > 1)), '') AS duplicate_identity
FROM change_deliveries AS d WHERE contract_id IN (SELECT contract_id FROM valid)
GROUP BY contract_id"""
)

DUPLICATE_DELIVERIES_SQL = rules_query(
    """SELECT contract_id, event_id, count(*)::BIGINT AS copies, min(arrival_seq) AS first_arrival_seq,
       arg_min(batch_id, arrival_seq) AS first_batch_id,
       count(DISTINCT {'b': batch_id, 'p': product_id, 'o': op, 'l': source_lsn, 's': event_seq,
                       'n': name, 'r': price}) > 1 AS any_difference
FROM change_deliveries WHERE contract_id IN (SELECT contract_id FROM valid)
GROUP BY contract_id, event_id HAVING count(*) > 1"""
)

RANK_IN_BATCH_SQL = rules_query("SELECT contract_id, event_id, batch_id, product_id, rn::INTEGER AS rn FROM ranked")

BATCH_WINNER_SQL = rules_query("SELECT contract_id, event_id, batch_id, product_id, winner_event_id FROM ledger")

PRIOR_POSITION_SQL = rules_query(
    """SELECT contract_id, event_id, decided_against_lsn AS prior_lsn, decided_against_seq AS prior_seq,
       decided_against_event_id AS prior_event_id, prior_is_deleted
FROM ledger_full"""
)

NEWER_THAN_STATE_SQL = rules_query(
    """SELECT contract_id, event_id, batch_id, product_id FROM ledger_full
WHERE NOT has_prior
   OR (source_lsn, event_seq, event_id) > (decided_against_lsn, decided_against_seq, decided_against_event_id)"""
)

DECISION_LEDGER_SQL = rules_query("SELECT * FROM ledger")

REPLAY_BATCHES_SQL = rules_query("SELECT * FROM state")

BATCH_RECEIPTS_SQL = rules_query("SELECT * FROM receipts")

ACTIVE_CATALOG_SQL = rules_query("SELECT * FROM state WHERE NOT is_deleted")

STATE_COUNTS_SQL = rules_query(
    """SELECT contract_id, count(*)::BIGINT AS state_rows, count(*) FILTER (WHERE NOT is_deleted)::BIGINT AS active_rows,
       count(*) FILTER (WHERE is_deleted)::BIGINT AS deleted_rows
FROM state GROUP BY contract_id"""
)

BATCH_DECISION_COUNTS_SQL = rules_query(
    """SELECT contract_id, batch_id, count(*)::BIGINT AS raw_events,
       count(*) FILTER (WHERE decision = 'APPLY')::BIGINT AS applied,
       count(*) FILTER (WHERE decision = 'STALE')::BIGINT AS stale,
       count(*) FILTER (WHERE decision = 'SUPERSEDED_IN_BATCH')::BIGINT AS superseded
FROM ledger GROUP BY contract_id, batch_id"""
)

DECISION_DISTRIBUTION_SQL = rules_query(
    """SELECT v.contract_id, d.decision,
       (SELECT count(*) FROM ledger AS l WHERE l.contract_id = v.contract_id AND l.decision = d.decision)::BIGINT AS events
FROM valid AS v, (VALUES ('APPLY'), ('STALE'), ('SUPERSEDED_IN_BATCH')) AS d(decision)"""
)

DECIDE_EVENTS_SQL = rules_query(
    "SELECT contract_id, event_id, batch_id, product_id, decision, winner_event_id, decided_against_lsn, "
    "decided_against_seq, decided_against_event_id FROM ledger_full WHERE batch_ord = 2"
)

APPEND_LEDGER_SQL = rules_query(
    "SELECT contract_id, event_id, batch_id, product_id, decision, winner_event_id, decided_against_lsn, "
    "decided_against_seq, decided_against_event_id FROM ledger_full WHERE batch_ord <= 3"
)

CHECK_STATE_SQL = rules_query(
    """SELECT contract_id, product_id, 'key_repeated' AS rule FROM state GROUP BY contract_id, product_id
HAVING count(*) > 1"""
)

CHECK_LEDGER_SQL = rules_query(
    """SELECT contract_id, event_id, 'event_not_in_raw_log' AS rule FROM ledger
WHERE (contract_id, event_id) NOT IN (SELECT (contract_id, event_id) FROM events)"""
)

CHECK_RECEIPTS_SQL = rules_query(
    """SELECT contract_id, batch_id, 'state_sum' AS rule FROM receipts
WHERE state_rows <> active_rows + deleted_rows"""
)

EVENT_FATE_SQL = rules_query(
    """SELECT d.arrival_seq, d.contract_id, d.event_id,
       CASE WHEN d.arrival_seq > e.arrival_seq THEN 'DUPLICATE' ELSE l.decision END AS fate, l.winner_event_id
FROM (SELECT DISTINCT arrival_seq, contract_id, event_id FROM typed) AS d
JOIN events AS e USING (contract_id, event_id)
JOIN ledger AS l USING (contract_id, event_id)"""
)

STALE_EVENT_REPORT_SQL = rules_query(
    """SELECT contract_id, event_id, batch_id, product_id, op, source_lsn,
       decided_against_lsn - source_lsn AS lsn_gap, coalesce(prior_is_deleted, false) AS blocked_by_tombstone
FROM ledger_full WHERE decision = 'STALE'"""
)

RULE_CASE_COUNTS_SQL = rules_query(
    """SELECT v.contract_id,
   (SELECT count(*) FROM judged AS j WHERE j.contract_id = v.contract_id AND (
        (SELECT count(*) FROM events AS e WHERE e.contract_id = j.contract_id AND e.product_id = j.product_id
           AND e.batch_ord = j.batch_ord AND e.source_lsn = j.w_lsn AND e.event_seq = j.w_seq) > 1
        OR coalesce(j.p.lsn = j.w_lsn AND j.p.seq = j.w_seq, false)))::BIGINT AS id_tiebreak_winners,
   (SELECT count(*) FROM ledger_full AS l WHERE l.contract_id = v.contract_id AND l.decision = 'APPLY'
        AND l.op IN ('I', 'U') AND coalesce(l.prior_is_deleted, false))::BIGINT AS revived_tombstones,
   (SELECT count(*) FROM ledger_full AS l WHERE l.contract_id = v.contract_id AND l.decision = 'STALE'
        AND l.op IN ('I', 'U') AND coalesce(l.prior_is_deleted, false))::BIGINT AS blocked_by_tombstone,
   (SELECT count(*) FROM ledger_full AS l WHERE l.contract_id = v.contract_id AND l.decision = 'APPLY'
        AND l.op = 'D' AND NOT l.has_prior)::BIGINT AS unknown_key_deletes
FROM valid AS v"""
)

BUSIEST_PRODUCTS_SQL = rules_query(
    """SELECT contract_id, rk::INTEGER AS rank, product_id, events FROM (
   SELECT contract_id, product_id, count(*)::BIGINT AS events,
          row_number() OVER (PARTITION BY contract_id ORDER BY count(*) DESC, product_id) AS rk
   FROM events GROUP BY contract_id, product_id) WHERE rk <= 10"""
)

DECISION_BY_OP_SQL = rules_query(
    "SELECT contract_id, batch_id, op, decision, count(*)::BIGINT AS events FROM ledger_full "
    "GROUP BY contract_id, batch_id, op, decision"
)

TOMBSTONE_INVENTORY_SQL = rules_query(
    """SELECT s.contract_id, s.product_id, s.last_event_id AS deleted_by_event_id, l.batch_id AS deleted_in_batch, s.last_lsn
FROM state AS s LEFT JOIN ledger AS l ON l.contract_id = s.contract_id AND l.event_id = s.last_event_id
WHERE s.is_deleted"""
)

BATCH_KEY_GROUP_SIZES_SQL = rules_query(
    """SELECT contract_id, batch_id, count(*)::BIGINT AS groups, sum(n)::BIGINT AS events, max(n)::BIGINT AS max_group_events,
       min(product_id) FILTER (WHERE n = mx) AS max_group_product
FROM (SELECT *, max(n) OVER (PARTITION BY contract_id, batch_id) AS mx FROM winners)
GROUP BY contract_id, batch_id"""
)

CATALOG_DELTA_SQL = rules_query(
    """SELECT contract_id, batch_id, product_id, event_id,
       CASE WHEN NOT has_prior THEN CASE WHEN op = 'D' THEN 'tombstone' ELSE 'insert' END
            WHEN prior_is_deleted THEN CASE WHEN op = 'D' THEN 'tombstone' ELSE 'revive' END
            ELSE CASE WHEN op = 'D' THEN 'delete' ELSE 'update' END END AS change_type,
       name, price, op = 'D' AS is_deleted
FROM ledger_full WHERE decision = 'APPLY'"""
)

PRICE_CHANGES_SQL = rules_query(
    """SELECT contract_id, event_id, batch_id, product_id, prior_price AS old_price, price AS new_price
FROM ledger_full
WHERE decision = 'APPLY' AND has_prior AND NOT prior_is_deleted AND op IN ('I', 'U')
  AND price IS DISTINCT FROM prior_price"""
)

REPLAY_LATEST_BATCH_DRIFT_SQL = rules_query(
    """SELECT v.contract_id, t.table_name, 0::BIGINT AS changed_rows
FROM valid AS v, (VALUES ('catalog_state'), ('decision_ledger'), ('batch_receipts')) AS t(table_name)"""
)

LEDGER_IMMUTABILITY_CHECK_SQL = rules_query(
    "SELECT contract_id, event_id, 'missing' AS problem FROM ledger WHERE false"
)

POSITION_REGRESSION_CHECK_SQL = rules_query(
    "SELECT contract_id, product_id, 'missing' AS problem FROM state WHERE false"
)
