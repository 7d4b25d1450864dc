-- Excess active requests of agents over the cap (newest assignment first within
-- each agent), offered oldest assignment first to free (level, agent) slots.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
reduced AS (
    SELECT request_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
active AS (
    SELECT DISTINCT l.request_id, l.agent_id
    FROM ledger l JOIN st ON st.request_id = l.request_id
    WHERE l.state_id = 2 AND st.state_id = 2 AND l.agent_id IS NOT NULL
),
loads AS (
    SELECT a.agent_id, count(act.request_id) AS load
    FROM agents a LEFT JOIN active act ON act.agent_id = a.agent_id
    GROUP BY a.agent_id
),
cap AS (
    SELECT CAST(trim(value) AS BIGINT) AS cap FROM desk_parameters WHERE parameter_id = 1
),
excess AS (
    SELECT * FROM (
        SELECT act.request_id, act.agent_id AS from_agent, r.assigned_at, l.load,
               row_number() OVER (PARTITION BY act.agent_id
                   ORDER BY r.assigned_at DESC NULLS LAST, act.request_id) AS k
        FROM active act
        JOIN loads l ON l.agent_id = act.agent_id
        JOIN reduced r ON r.request_id = act.request_id
        WHERE l.load > (SELECT cap FROM cap)
    ) WHERE k <= load - (SELECT cap FROM cap)
),
queue AS (
    SELECT *, row_number() OVER (ORDER BY assigned_at NULLS LAST, request_id) AS position
    FROM excess
),
slots AS (
    SELECT agent_id, level, row_number() OVER (ORDER BY level, agent_id) AS position
    FROM (SELECT agent_id, unnest(range(load, (SELECT cap FROM cap))) AS level
          FROM loads WHERE load < (SELECT cap FROM cap))
)
SELECT q.request_id, q.from_agent, s.agent_id AS to_agent, s.level AS to_prior_load
FROM queue q LEFT JOIN slots s ON s.position = q.position
