-- Active requests assigned more than seven days before the snapshot.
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
SELECT request_id, agent_id, assigned_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(assigned_at)) / 86400000000.0) AS BIGINT) AS days_open
FROM reduced
WHERE state_id = 2 AND assigned_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY
