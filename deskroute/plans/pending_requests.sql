-- Registered pending requests with their registration time.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
)
SELECT r.request_id, r.registered_at FROM requests r JOIN st ON st.request_id = r.request_id
WHERE st.state_id = 1
