-- The reduced ledger with every request named by a completion event finished.
WITH reduced AS (
    SELECT request_id, agent_id, state_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
done AS (
    SELECT DISTINCT request_id FROM completions WHERE request_id IS NOT NULL
),
after AS (
    SELECT r.request_id, r.agent_id,
           CASE WHEN d.request_id IS NOT NULL THEN 3 ELSE r.state_id END AS state_id,
           r.assigned_at
    FROM reduced r LEFT JOIN done d ON d.request_id = r.request_id
)
SELECT request_id, agent_id, state_id, assigned_at FROM after
