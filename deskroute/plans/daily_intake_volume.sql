-- Registered requests per day and kind.
WITH kinds AS (
    SELECT r.request_id,
           CASE WHEN p.request_id IS NOT NULL AND s.request_id IS NOT NULL THEN 'both'
                WHEN p.request_id IS NOT NULL THEN 'product'
                WHEN s.request_id IS NOT NULL THEN 'support'
                ELSE 'none' END AS kind
    FROM requests r
    LEFT JOIN (SELECT DISTINCT request_id FROM product_requests) p ON p.request_id = r.request_id
    LEFT JOIN (SELECT DISTINCT request_id FROM support_requests) s ON s.request_id = r.request_id
)
SELECT CAST(r.registered_at AS DATE) AS day, k.kind, count(*) AS requests
FROM requests r JOIN kinds k ON k.request_id = r.request_id
WHERE r.registered_at IS NOT NULL GROUP BY 1, 2
