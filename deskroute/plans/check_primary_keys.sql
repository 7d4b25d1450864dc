-- Null or repeated keys per keyed table.
SELECT 'product_types' AS table_name, product_type_id AS key_value,
       CASE WHEN product_type_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM product_types GROUP BY product_type_id
HAVING product_type_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'support_types' AS table_name, support_type_id AS key_value,
       CASE WHEN support_type_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM support_types GROUP BY support_type_id
HAVING support_type_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'desk_parameters' AS table_name, parameter_id AS key_value,
       CASE WHEN parameter_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM desk_parameters GROUP BY parameter_id
HAVING parameter_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value,
       CASE WHEN product_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM products GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'desk_clients' AS table_name, client_id AS key_value,
       CASE WHEN client_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM desk_clients GROUP BY client_id
HAVING client_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'agents' AS table_name, agent_id AS key_value,
       CASE WHEN agent_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM agents GROUP BY agent_id
HAVING agent_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'requests' AS table_name, request_id AS key_value,
       CASE WHEN request_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM requests GROUP BY request_id
HAVING request_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_requests' AS table_name, request_id AS key_value,
       CASE WHEN request_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM product_requests GROUP BY request_id
HAVING request_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'support_requests' AS table_name, request_id AS key_value,
       CASE WHEN request_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM support_requests GROUP BY request_id
HAVING request_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ledger' AS table_name, request_id AS key_value,
       CASE WHEN request_id IS NULL THEN 'null key' ELSE 'repeated key' END AS reason,
       count(*) AS row_count
FROM ledger GROUP BY request_id
HAVING request_id IS NULL OR count(*) > 1
