-- Manual sweep of every pending request at 2025-07-01 00:00:00, wait switched off,
-- stated as slot matching: the i-th queued request takes the i-th free slot.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
settings AS (
    SELECT
        (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 1) AS cap,
        (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 2) AS wait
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
cands AS (
    SELECT r.request_id, r.client_id, r.registered_at
    FROM requests r JOIN st ON st.request_id = r.request_id
    WHERE st.state_id = 1
),
queue AS (
    SELECT request_id,
           row_number() OVER (ORDER BY registered_at NULLS LAST, request_id) AS position
    FROM cands
    WHERE client_id IN (SELECT client_id FROM desk_clients)
),
slots AS (
    SELECT agent_id, unnest(range(load, (SELECT cap FROM settings))) AS level
    FROM loads WHERE load < (SELECT cap FROM settings)
),
ranked AS (
    SELECT agent_id, level, row_number() OVER (ORDER BY level, agent_id) AS position
    FROM slots
)
SELECT q.request_id, q.position, s.agent_id,
       CASE WHEN s.agent_id IS NULL THEN 1 ELSE 2 END AS state_id,
       s.level AS prior_load, CAST(NULL AS VARCHAR) AS reason
FROM queue q LEFT JOIN ranked s ON s.position = q.position
UNION ALL
SELECT request_id, NULL, NULL, 1, NULL, 'unknown client'
FROM cands
WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM desk_clients)
