-- Pending backlog by age at the snapshot.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
aged AS (
    SELECT r.registered_at,
           epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(r.registered_at) AS age
    FROM requests r JOIN st ON st.request_id = r.request_id
    WHERE st.state_id = 1 AND r.registered_at IS NOT NULL
)
SELECT CASE WHEN age >= 30 * 86400 * 1000000::BIGINT THEN '>=30d'
            WHEN age >= 7 * 86400 * 1000000::BIGINT THEN '7d-30d'
            WHEN age >= 86400 * 1000000::BIGINT THEN '1d-7d'
            WHEN age >= 3600 * 1000000::BIGINT THEN '1h-1d'
            ELSE '<1h' END AS bucket,
       count(*) AS requests, min(registered_at) AS oldest
FROM aged GROUP BY 1
