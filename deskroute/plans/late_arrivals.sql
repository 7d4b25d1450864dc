-- Submissions first received more than an hour after registration.
WITH firsts AS (
    SELECT request_id, min(received_at) AS received_at FROM intake GROUP BY request_id
),
win AS (
    SELECT f.request_id, f.received_at, min(i.registered_at) AS registered_at
    FROM firsts f JOIN intake i
      ON i.request_id = f.request_id AND i.received_at = f.received_at
    GROUP BY f.request_id, f.received_at
)
SELECT request_id, registered_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(registered_at)) / 1000000.0) AS BIGINT)
           AS delay_seconds
FROM win
WHERE registered_at IS NOT NULL
  AND epoch_us(received_at) - epoch_us(registered_at) > 3600 * 1000000::BIGINT
