-- Row count of every desk table.
SELECT 'product_types' AS table_name, count(*) AS row_count FROM product_types
UNION ALL
SELECT 'support_types' AS table_name, count(*) AS row_count FROM support_types
UNION ALL
SELECT 'desk_parameters' AS table_name, count(*) AS row_count FROM desk_parameters
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'desk_clients' AS table_name, count(*) AS row_count FROM desk_clients
UNION ALL
SELECT 'agents' AS table_name, count(*) AS row_count FROM agents
UNION ALL
SELECT 'requests' AS table_name, count(*) AS row_count FROM requests
UNION ALL
SELECT 'product_requests' AS table_name, count(*) AS row_count FROM product_requests
UNION ALL
SELECT 'support_requests' AS table_name, count(*) AS row_count FROM support_requests
UNION ALL
SELECT 'ledger' AS table_name, count(*) AS row_count FROM ledger
UNION ALL
SELECT 'intake' AS table_name, count(*) AS row_count FROM intake
UNION ALL
SELECT 'completions' AS table_name, count(*) AS row_count FROM completions
