-- Distinct active requests and agent rows.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
)
SELECT (SELECT count(*) FROM st WHERE state_id = 2) AS active,
       (SELECT count(*) FROM agents) AS agents
