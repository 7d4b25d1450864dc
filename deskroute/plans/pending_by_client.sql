-- Pending backlog per client.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
)
SELECT r.client_id, count(*) AS pending, min(r.registered_at) AS oldest
FROM requests r JOIN st ON st.request_id = r.request_id
WHERE st.state_id = 1 GROUP BY r.client_id
