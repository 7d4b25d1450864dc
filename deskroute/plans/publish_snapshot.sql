-- The reduced ledger after the overdue sweep at 2025-07-01 00:00:00.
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
      AND r.registered_at < TIMESTAMP '2025-07-01 00:00:00'
          - to_minutes((SELECT wait FROM settings))
),
queue AS (
    SELECT request_id,
           row_number() OVER (ORDER BY registered_at, request_id) AS position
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
),
swept AS (
    SELECT q.request_id, s.agent_id
    FROM queue q JOIN ranked s ON s.position = q.position
),
reduced AS (
    SELECT request_id, agent_id, state_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.request_id,
       coalesce(w.agent_id, l.agent_id) AS agent_id,
       CASE WHEN w.request_id IS NOT NULL THEN 2 ELSE l.state_id END AS state_id,
       CASE WHEN w.request_id IS NOT NULL THEN TIMESTAMP '2025-07-01 00:00:00'
            ELSE l.assigned_at END AS assigned_at
FROM reduced l LEFT JOIN swept w ON w.request_id = l.request_id
