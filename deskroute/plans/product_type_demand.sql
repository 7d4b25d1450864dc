-- Product requests per type and month.
SELECT p.product_type_id, CAST(date_trunc('month', r.registered_at) AS DATE) AS month,
       count(*) AS requests
FROM product_requests p JOIN requests r ON r.request_id = p.request_id
WHERE r.registered_at IS NOT NULL GROUP BY 1, 2
