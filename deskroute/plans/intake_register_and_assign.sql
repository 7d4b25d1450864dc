-- Accepted submissions in registration order, matched to free (level, agent) slots.
WITH firsts AS (
    SELECT request_id, min(received_at) AS received_at, count(*) AS copies
    FROM intake GROUP BY request_id
),
tied AS (
    SELECT DISTINCT i.*
    FROM intake i JOIN firsts f
      ON f.request_id = i.request_id AND f.received_at = i.received_at
),
variants AS (
    SELECT request_id, count(*) AS n FROM tied GROUP BY request_id
),
win AS (
    SELECT f.request_id, f.received_at, f.copies, v.n > 1 AS conflicting,
           t.kind, lower(trim(t.kind)) AS kind_clean, t.client_id, t.product_type_id,
           t.support_type_id, t.product_id, t.note, t.registered_at
    FROM firsts f
    JOIN variants v ON v.request_id = f.request_id
    LEFT JOIN tied t ON t.request_id = f.request_id AND v.n = 1
),
judged AS (
    SELECT *,
        CASE
            WHEN conflicting THEN 'conflicting resend'
            WHEN request_id IN (SELECT request_id FROM requests) THEN 'id already registered'
            WHEN kind_clean IS NULL OR kind_clean NOT IN ('product', 'support') THEN 'unknown kind'
            WHEN client_id IS NULL
                 OR client_id NOT IN (SELECT client_id FROM desk_clients) THEN 'unknown client'
            WHEN kind_clean = 'product' AND (product_type_id IS NULL
                 OR product_type_id NOT IN (SELECT product_type_id FROM product_types))
                THEN 'unknown product type'
            WHEN kind_clean = 'support' AND (support_type_id IS NULL
                 OR support_type_id NOT IN (SELECT support_type_id FROM support_types))
                THEN 'unknown support type'
            WHEN kind_clean = 'support' AND (product_id IS NULL
                 OR product_id NOT IN (SELECT product_id FROM products))
                THEN 'unknown product'
            WHEN strlen(trim(note)) > 200 THEN 'note too long'
        END AS reason
    FROM win
),
accepted AS (
    SELECT request_id, kind_clean AS kind, client_id, product_type_id, support_type_id,
           product_id, nullif(trim(note), '') AS note, registered_at
    FROM judged WHERE reason IS NULL
),
st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
active AS (
    SELECT DISTINCT l.request_id, l.agent_id
    FROM ledger l JOIN st ON st.request_id = l.request_id
    WHERE l.state_id = 2 AND st.state_id = 2
),
loads AS (
    SELECT a.agent_id, count(act.request_id) AS load
    FROM agents a LEFT JOIN active act ON act.agent_id = a.agent_id
    GROUP BY a.agent_id
),
cap AS (
    SELECT CAST(trim(value) AS BIGINT) AS cap FROM desk_parameters WHERE parameter_id = 1
),
slots AS (
    SELECT agent_id, level, row_number() OVER (ORDER BY level, agent_id) AS position
    FROM (SELECT agent_id, unnest(range(load, (SELECT cap FROM cap))) AS level
          FROM loads WHERE load < (SELECT cap FROM cap))
),
queue AS (
    SELECT *, row_number() OVER (ORDER BY registered_at NULLS LAST, request_id) AS position
    FROM accepted
)
SELECT q.request_id, q.kind, q.client_id, q.registered_at, s.agent_id,
       CASE WHEN s.agent_id IS NULL THEN 1 ELSE 2 END AS state_id, s.level AS prior_load
FROM queue q LEFT JOIN slots s ON s.position = q.position
