-- Pending requests with the first reason that holds them back.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
checked AS (
    SELECT s.request_id,
           CASE WHEN r.request_id IS NULL THEN 'not registered'
                WHEN r.client_id IS NULL
                     OR r.client_id NOT IN (SELECT client_id FROM desk_clients) THEN 'unknown client'
                WHEN r.registered_at IS NULL THEN 'no registration time' END AS reason
    FROM st s LEFT JOIN requests r ON r.request_id = s.request_id
    WHERE s.state_id = 1
)
SELECT request_id, reason IS NULL AS ok, reason FROM checked
