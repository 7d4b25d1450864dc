-- Pending requests that waited longer than parameter 2 minutes at the snapshot.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
)
SELECT r.request_id, r.registered_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(r.registered_at)) / 1000000.0) AS BIGINT) AS waited_seconds
FROM requests r JOIN st ON st.request_id = r.request_id
WHERE st.state_id = 1
  AND r.registered_at < TIMESTAMP '2025-07-01 00:00:00'
      - to_minutes((SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 2))
