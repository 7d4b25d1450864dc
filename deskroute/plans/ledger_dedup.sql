-- One row per request, most advanced state first, with copy counts.
WITH reduced AS (
    SELECT request_id, agent_id, state_id, assigned_at, copies FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY request_id) AS copies
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT request_id, agent_id, state_id, assigned_at, copies FROM reduced
