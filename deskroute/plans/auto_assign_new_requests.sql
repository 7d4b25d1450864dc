-- Registered requests without a ledger row, matched to free (level, agent) slots.
WITH fresh AS (
    SELECT request_id, registered_at FROM requests
    WHERE request_id NOT IN (SELECT request_id FROM ledger)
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
    FROM fresh
)
SELECT q.request_id, q.position, s.agent_id,
       CASE WHEN s.agent_id IS NULL THEN 1 ELSE 2 END AS state_id, s.level AS prior_load
FROM queue q LEFT JOIN slots s ON s.position = q.position
