-- Support for products whose type the client had not acquired by an earlier finished request.
WITH done AS (
    SELECT request_id FROM ledger GROUP BY request_id HAVING max(state_id) = 3
),
acquired AS (
    SELECT q.client_id, p.product_type_id, min(q.registered_at) AS since
    FROM product_requests p
    JOIN done USING (request_id)
    JOIN requests q USING (request_id)
    WHERE q.client_id IS NOT NULL AND q.registered_at IS NOT NULL AND p.product_type_id IS NOT NULL
    GROUP BY ALL
),
checked AS (
    SELECT s.request_id, q.client_id, s.product_id,
           CASE WHEN p.product_type_id IS NULL THEN 'unknown product'
                WHEN a.since IS NULL THEN 'never acquired'
                WHEN a.since >= q.registered_at THEN 'acquired later' END AS reason
    FROM support_requests s
    JOIN requests q USING (request_id)
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN acquired a ON a.client_id = q.client_id AND a.product_type_id = p.product_type_id
    WHERE q.client_id IS NOT NULL AND q.registered_at IS NOT NULL AND s.product_id IS NOT NULL
)
SELECT * FROM checked WHERE reason IS NOT NULL
