-- Seconds from registration to assignment.
WITH reduced AS (
    SELECT request_id, agent_id, state_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
latency AS (
    SELECT l.request_id,
           CAST(floor((epoch_us(l.assigned_at) - epoch_us(r.registered_at)) / 1000000.0) AS BIGINT)
               AS latency_seconds
    FROM reduced l JOIN requests r ON r.request_id = l.request_id
    WHERE l.state_id IN (2, 3) AND l.assigned_at IS NOT NULL AND r.registered_at IS NOT NULL
)
SELECT request_id, latency_seconds FROM latency
