-- Non-null references with no parent row.
SELECT 'products' AS table_name, 'product_type_id' AS column_name, product_type_id AS value,
       count(*) AS orphan_rows
FROM products WHERE product_type_id IS NOT NULL AND product_type_id NOT IN (SELECT product_type_id FROM product_types) GROUP BY product_type_id
UNION ALL
SELECT 'requests' AS table_name, 'client_id' AS column_name, client_id AS value,
       count(*) AS orphan_rows
FROM requests WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM desk_clients) GROUP BY client_id
UNION ALL
SELECT 'product_requests' AS table_name, 'request_id' AS column_name, request_id AS value,
       count(*) AS orphan_rows
FROM product_requests WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests) GROUP BY request_id
UNION ALL
SELECT 'product_requests' AS table_name, 'product_type_id' AS column_name, product_type_id AS value,
       count(*) AS orphan_rows
FROM product_requests WHERE product_type_id IS NOT NULL AND product_type_id NOT IN (SELECT product_type_id FROM product_types) GROUP BY product_type_id
UNION ALL
SELECT 'support_requests' AS table_name, 'request_id' AS column_name, request_id AS value,
       count(*) AS orphan_rows
FROM support_requests WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests) GROUP BY request_id
UNION ALL
SELECT 'support_requests' AS table_name, 'support_type_id' AS column_name, support_type_id AS value,
       count(*) AS orphan_rows
FROM support_requests WHERE support_type_id IS NOT NULL AND support_type_id NOT IN (SELECT support_type_id FROM support_types) GROUP BY support_type_id
UNION ALL
SELECT 'support_requests' AS table_name, 'product_id' AS column_name, product_id AS value,
       count(*) AS orphan_rows
FROM support_requests WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'ledger' AS table_name, 'request_id' AS column_name, request_id AS value,
       count(*) AS orphan_rows
FROM ledger WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests) GROUP BY request_id
UNION ALL
SELECT 'ledger' AS table_name, 'agent_id' AS column_name, agent_id AS value,
       count(*) AS orphan_rows
FROM ledger WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents) GROUP BY agent_id
UNION ALL
SELECT 'ledger' AS table_name, 'state_id' AS column_name, state_id AS value,
       count(*) AS orphan_rows
FROM ledger WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT unnest([1, 2, 3])) GROUP BY state_id
