-- The catalog change-data-capture rules restated in plain SQL
-- (DuckDB dialect), over the tables load_contracts, catalog_baseline and
-- change_deliveries. It is written independently of the Spark plans: batch
-- priors come from a join against all earlier versions instead of a window,
-- and state comes from the last APPLY in batch order instead of the greatest
-- position. Query files append their final SELECT after these CTEs.
WITH
contract_problems AS (
    SELECT contract_id, 'unknown_contract' AS rule
    FROM (SELECT contract_id FROM catalog_baseline UNION SELECT contract_id FROM change_deliveries) AS seen
    WHERE contract_id NOT IN (SELECT contract_id FROM load_contracts)
    UNION
    SELECT contract_id, 'position_order' FROM load_contracts
    WHERE NOT (position_order IS NOT DISTINCT FROM ['source_lsn', 'event_seq', 'event_id'])
    UNION
    SELECT contract_id, 'batch_order_empty' FROM load_contracts WHERE len(batch_order) = 0
    UNION
    SELECT contract_id, 'batch_order_repeats' FROM load_contracts
    WHERE (SELECT count(DISTINCT x) FROM unnest(batch_order) AS t(x)) < len(batch_order)
    UNION
    SELECT contract_id, 'no_baseline' FROM load_contracts
    WHERE contract_id NOT IN (SELECT contract_id FROM catalog_baseline)
    UNION
    SELECT contract_id, 'no_events' FROM load_contracts
    WHERE contract_id NOT IN (SELECT contract_id FROM change_deliveries)
),
baseline_problems AS (
    SELECT contract_id, NULL::VARCHAR AS product_id, 'product_id_missing' AS rule
    FROM catalog_baseline WHERE coalesce(product_id, '') = ''
    UNION
    SELECT contract_id, product_id, 'product_id_repeated' FROM catalog_baseline
    WHERE coalesce(product_id, '') <> '' GROUP BY contract_id, product_id HAVING count(*) > 1
    UNION
    SELECT contract_id, nullif(product_id, ''), 'name_missing' FROM catalog_baseline WHERE coalesce(name, '') = ''
    UNION
    SELECT contract_id, nullif(product_id, ''), 'price_missing' FROM catalog_baseline WHERE coalesce(price, '') = ''
    UNION
    SELECT contract_id, nullif(product_id, ''), 'price_invalid' FROM catalog_baseline
    WHERE coalesce(price, '') <> ''
      AND NOT (regexp_full_match(price, '[0-9]+([.][0-9]+)?') AND TRY_CAST(price AS DECIMAL(10, 2)) IS NOT NULL)
    UNION
    SELECT contract_id, nullif(product_id, ''), 'base_lsn_invalid' FROM catalog_baseline
    WHERE NOT coalesce(regexp_full_match(base_lsn, '[0-9]+') AND TRY_CAST(base_lsn AS BIGINT) IS NOT NULL, false)
),
known_deliveries AS (
    SELECT d.*, c.batch_order FROM change_deliveries AS d JOIN load_contracts AS c USING (contract_id)
),
event_problems AS (
    SELECT contract_id, arrival_seq, nullif(event_id, '') AS event_id, 'unknown_contract' AS rule
    FROM change_deliveries WHERE contract_id NOT IN (SELECT contract_id FROM load_contracts)
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'event_id_missing' FROM known_deliveries
    WHERE coalesce(event_id, '') = ''
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'product_id_missing' FROM known_deliveries
    WHERE coalesce(product_id, '') = ''
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'batch_not_in_contract' FROM known_deliveries
    WHERE NOT coalesce(list_contains(batch_order, batch_id), false)
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'op_invalid' FROM known_deliveries
    WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'source_lsn_invalid' FROM known_deliveries
    WHERE NOT coalesce(regexp_full_match(source_lsn, '[0-9]+') AND TRY_CAST(source_lsn AS BIGINT) IS NOT NULL, false)
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'event_seq_invalid' FROM known_deliveries
    WHERE NOT coalesce(regexp_full_match(event_seq, '[0-9]+') AND TRY_CAST(event_seq AS INTEGER) IS NOT NULL, false)
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'delete_has_payload' FROM known_deliveries
    WHERE op = 'D' AND (coalesce(name, '') <> '' OR coalesce(price, '') <> '')
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'upsert_missing_payload' FROM known_deliveries
    WHERE op IN ('I', 'U') AND (coalesce(name, '') = '' OR coalesce(price, '') = '')
    UNION SELECT contract_id, arrival_seq, nullif(event_id, ''), 'price_invalid' FROM known_deliveries
    WHERE op IN ('I', 'U') AND coalesce(price, '') <> ''
      AND NOT (regexp_full_match(price, '[0-9]+([.][0-9]+)?') AND TRY_CAST(price AS DECIMAL(10, 2)) IS NOT NULL)
),
all_feeds AS (
    SELECT contract_id FROM load_contracts
    UNION SELECT contract_id FROM catalog_baseline
    UNION SELECT contract_id FROM change_deliveries
),
acceptance AS (
    SELECT f.contract_id,
           (f.contract_id IN (SELECT contract_id FROM load_contracts))
             AND (SELECT count(*) FROM contract_problems AS p WHERE p.contract_id = f.contract_id) = 0
             AND (SELECT count(*) FROM baseline_problems AS p WHERE p.contract_id = f.contract_id) = 0
             AND (SELECT count(*) FROM event_problems AS p WHERE p.contract_id = f.contract_id) = 0 AS accepted,
           (SELECT count(*) FROM contract_problems AS p WHERE p.contract_id = f.contract_id)::BIGINT AS contract_violations,
           (SELECT count(*) FROM baseline_problems AS p WHERE p.contract_id = f.contract_id)::BIGINT AS baseline_violations,
           (SELECT count(*) FROM event_problems AS p WHERE p.contract_id = f.contract_id)::BIGINT AS event_violations
    FROM all_feeds AS f
),
valid AS (SELECT contract_id FROM acceptance WHERE accepted),
labels AS (
    SELECT contract_id, unnest(batch_order) AS batch_id, generate_subscripts(batch_order, 1) AS batch_ord,
           len(batch_order) AS n_batches
    FROM load_contracts WHERE contract_id IN (SELECT contract_id FROM valid)
),
typed AS (
    SELECT contract_id, arrival_seq::BIGINT AS arrival_seq, nullif(event_id, '') AS event_id,
           nullif(batch_id, '') AS batch_id, nullif(product_id, '') AS product_id, nullif(op, '') AS op,
           TRY_CAST(source_lsn AS BIGINT) AS source_lsn, TRY_CAST(event_seq AS INTEGER) AS event_seq,
           CASE WHEN op <> 'D' THEN nullif(name, '') END AS name,
           CASE WHEN op <> 'D' THEN TRY_CAST(nullif(price, '') AS DECIMAL(10, 2)) END AS price
    FROM change_deliveries WHERE contract_id IN (SELECT contract_id FROM valid)
),
first_arrivals AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id, event_id ORDER BY arrival_seq) AS rn FROM typed
    ) WHERE rn = 1
),
events AS (
    SELECT f.*, l.batch_ord FROM first_arrivals AS f JOIN labels AS l USING (contract_id, batch_id)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY contract_id, batch_ord, product_id ORDER BY source_lsn DESC, event_seq DESC, event_id DESC
    ) AS rn
    FROM events
),
winners AS (
    SELECT contract_id, product_id, batch_ord, batch_id, event_id AS winner_id, op AS winner_op,
           source_lsn AS w_lsn, event_seq AS w_seq,
           (SELECT count(*) FROM ranked AS r2 WHERE r2.contract_id = r.contract_id AND r2.product_id = r.product_id
              AND r2.batch_ord = r.batch_ord) AS n,
           CASE WHEN op <> 'D' THEN name END AS w_name, CASE WHEN op <> 'D' THEN price END AS w_price
    FROM ranked AS r WHERE rn = 1
),
seed AS (
    SELECT contract_id, product_id, name, TRY_CAST(price AS DECIMAL(10, 2)) AS price, false AS is_deleted,
           TRY_CAST(base_lsn AS BIGINT) AS last_lsn, 0 AS last_seq, 'BASE-' || product_id AS last_event_id
    FROM catalog_baseline WHERE contract_id IN (SELECT contract_id FROM valid)
),
versions AS (
    SELECT contract_id, product_id, 0 AS ord, last_lsn AS lsn, last_seq AS seq, last_event_id AS eid,
           is_deleted, name, price
    FROM seed
    UNION ALL
    SELECT contract_id, product_id, batch_ord, w_lsn, w_seq, winner_id, winner_op = 'D', w_name, w_price FROM winners
),
priors AS (
    SELECT w.contract_id, w.product_id, w.batch_ord,
           max({'lsn': v.lsn, 'seq': v.seq, 'eid': v.eid, 'neg_ord': -v.ord, 'is_deleted': v.is_deleted,
                'name': v.name, 'price': v.price}) AS p
    FROM winners AS w JOIN versions AS v
      ON v.contract_id = w.contract_id AND v.product_id = w.product_id AND v.ord < w.batch_ord
    GROUP BY w.contract_id, w.product_id, w.batch_ord
),
judged AS (
    SELECT w.*, p.p,
           CASE WHEN p.p IS NULL OR (w.w_lsn, w.w_seq, w.winner_id) > (p.p.lsn, p.p.seq, p.p.eid)
                THEN 'APPLY' ELSE 'STALE' END AS group_decision
    FROM winners AS w LEFT JOIN priors AS p USING (contract_id, product_id, batch_ord)
),
ledger_full AS (
    SELECT r.contract_id, r.event_id, r.batch_id, r.product_id,
           CASE WHEN r.rn > 1 THEN 'SUPERSEDED_IN_BATCH' ELSE j.group_decision END AS decision,
           j.winner_id AS winner_event_id,
           j.p.lsn AS decided_against_lsn, j.p.seq::INTEGER AS decided_against_seq,
           j.p.eid AS decided_against_event_id,
           r.batch_ord, r.op, r.source_lsn, r.event_seq, r.name, r.price, j.p.is_deleted AS prior_is_deleted,
           j.p.name AS prior_name, j.p.price AS prior_price, (j.p IS NOT NULL) AS has_prior
    FROM ranked AS r JOIN judged AS j USING (contract_id, product_id, batch_ord)
),
ledger AS (
    SELECT contract_id, event_id, batch_id, product_id, decision, winner_event_id,
           decided_against_lsn, decided_against_seq, decided_against_event_id
    FROM ledger_full
),
applied_versions AS (
    SELECT contract_id, product_id, 0 AS ord, lsn, seq, eid, is_deleted, name, price FROM versions WHERE ord = 0
    UNION ALL
    SELECT contract_id, product_id, batch_ord, w_lsn, w_seq, winner_id, winner_op = 'D', w_name, w_price
    FROM judged WHERE group_decision = 'APPLY'
),
final_state AS (
    SELECT contract_id, product_id,
           arg_max({'name': name, 'price': price, 'is_deleted': is_deleted, 'lsn': lsn, 'seq': seq, 'eid': eid}, ord) AS s
    FROM applied_versions GROUP BY contract_id, product_id
),
state AS (
    SELECT contract_id, product_id, s.name AS name, s.price AS price, s.is_deleted AS is_deleted,
           s.lsn::BIGINT AS last_lsn, s.seq::INTEGER AS last_seq, s.eid AS last_event_id
    FROM final_state
),
state_by_label AS (
    SELECT l.contract_id, l.batch_id, l.batch_ord, a.product_id, arg_max(a.is_deleted, a.ord) AS is_deleted
    FROM labels AS l JOIN applied_versions AS a ON a.contract_id = l.contract_id AND a.ord <= l.batch_ord
    GROUP BY l.contract_id, l.batch_id, l.batch_ord, a.product_id
),
label_counts AS (
    SELECT contract_id, batch_id, count(*)::BIGINT AS state_rows,
           count(*) FILTER (WHERE NOT is_deleted)::BIGINT AS active_rows,
           count(*) FILTER (WHERE is_deleted)::BIGINT AS deleted_rows
    FROM state_by_label GROUP BY contract_id, batch_id
),
receipts AS (
    SELECT l.contract_id, l.batch_id,
           count(g.event_id)::BIGINT AS raw_events,
           count(*) FILTER (WHERE g.decision = 'APPLY')::BIGINT AS applied,
           count(*) FILTER (WHERE g.decision = 'STALE')::BIGINT AS stale,
           count(*) FILTER (WHERE g.decision = 'SUPERSEDED_IN_BATCH')::BIGINT AS superseded,
           any_value(c.state_rows) AS state_rows, any_value(c.active_rows) AS active_rows,
           any_value(c.deleted_rows) AS deleted_rows
    FROM labels AS l
    LEFT JOIN ledger AS g ON g.contract_id = l.contract_id AND g.batch_id = l.batch_id
    JOIN label_counts AS c ON c.contract_id = l.contract_id AND c.batch_id = l.batch_id
    GROUP BY l.contract_id, l.batch_id
)
