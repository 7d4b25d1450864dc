-- Each client's requests by current state.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
)
SELECT r.client_id, count(*) AS requests,
       count(*) FILTER (WHERE st.state_id = 1) AS pending,
       count(*) FILTER (WHERE st.state_id = 2) AS active,
       count(*) FILTER (WHERE st.state_id = 3) AS finished,
       min(r.registered_at) AS first_at, max(r.registered_at) AS last_at
FROM requests r LEFT JOIN st ON st.request_id = r.request_id
WHERE r.client_id IS NOT NULL GROUP BY r.client_id
