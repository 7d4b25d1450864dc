-- The overdue backlog sweep at 2025-07-01 00:00:00 under each cap from 1 to 10.
WITH st AS (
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
queue AS (
    SELECT r.request_id, r.registered_at,
           row_number() OVER (ORDER BY r.registered_at, r.request_id) AS position
    FROM requests r JOIN st ON st.request_id = r.request_id
    WHERE st.state_id = 1
      AND r.registered_at < TIMESTAMP '2025-07-01 00:00:00' - to_minutes(
          (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 2))
      AND r.client_id IN (SELECT client_id FROM desk_clients)
),
caps AS (SELECT unnest(range(1, 11)) AS cap),
slots AS (
    SELECT cap, agent_id, level,
           row_number() OVER (PARTITION BY cap ORDER BY level, agent_id) AS position
    FROM (SELECT cap, agent_id, unnest(range(load, cap)) AS level FROM loads, caps WHERE load < cap)
),
swept AS (
    SELECT c.cap, q.request_id, q.registered_at, s.agent_id
    FROM caps c CROSS JOIN queue q
    LEFT JOIN slots s ON s.cap = c.cap AND s.position = q.position
),
after AS (
    SELECT c.cap, l.agent_id, l.load + count(s.request_id) AS load
    FROM caps c CROSS JOIN loads l
    LEFT JOIN swept s ON s.cap = c.cap AND s.agent_id = l.agent_id
    GROUP BY c.cap, l.agent_id, l.load
)
SELECT c.cap,
       (SELECT count(*) FROM swept s WHERE s.cap = c.cap AND agent_id IS NOT NULL) AS assigned,
       (SELECT count(*) FROM swept s WHERE s.cap = c.cap AND agent_id IS NULL) AS waiting,
       (SELECT min(registered_at) FROM swept s WHERE s.cap = c.cap AND agent_id IS NULL) AS oldest_waiting,
       (SELECT count(*) FROM after a WHERE a.cap = c.cap AND a.load >= c.cap) AS full_agents
FROM caps c
