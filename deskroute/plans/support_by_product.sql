-- Support requests per product and support type.
SELECT product_id, support_type_id, count(DISTINCT request_id) AS tickets
FROM support_requests GROUP BY 1, 2
