-- Every agent with each active request; idle agents get a null request.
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
)
SELECT a.agent_id, act.request_id
FROM agents a LEFT JOIN active act ON act.agent_id = a.agent_id
