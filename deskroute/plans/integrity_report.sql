-- Violation counts for every key, reference and length check.
SELECT 'product_types' AS table_name, 'product_type_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM product_types WHERE product_type_id IS NULL) AS violations
UNION ALL
SELECT 'product_types', 'product_type_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_types WHERE product_type_id IS NOT NULL
                                         GROUP BY product_type_id HAVING count(*) > 1))
UNION ALL
SELECT 'support_types' AS table_name, 'support_type_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM support_types WHERE support_type_id IS NULL) AS violations
UNION ALL
SELECT 'support_types', 'support_type_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM support_types WHERE support_type_id IS NOT NULL
                                         GROUP BY support_type_id HAVING count(*) > 1))
UNION ALL
SELECT 'desk_parameters' AS table_name, 'parameter_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM desk_parameters WHERE parameter_id IS NULL) AS violations
UNION ALL
SELECT 'desk_parameters', 'parameter_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM desk_parameters WHERE parameter_id IS NOT NULL
                                         GROUP BY parameter_id HAVING count(*) > 1))
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM products WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'products', 'product_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL
                                         GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'desk_clients' AS table_name, 'client_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM desk_clients WHERE client_id IS NULL) AS violations
UNION ALL
SELECT 'desk_clients', 'client_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM desk_clients WHERE client_id IS NOT NULL
                                         GROUP BY client_id HAVING count(*) > 1))
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM agents WHERE agent_id IS NULL) AS violations
UNION ALL
SELECT 'agents', 'agent_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM agents WHERE agent_id IS NOT NULL
                                         GROUP BY agent_id HAVING count(*) > 1))
UNION ALL
SELECT 'requests' AS table_name, 'request_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM requests WHERE request_id IS NULL) AS violations
UNION ALL
SELECT 'requests', 'request_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM requests WHERE request_id IS NOT NULL
                                         GROUP BY request_id HAVING count(*) > 1))
UNION ALL
SELECT 'product_requests' AS table_name, 'request_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM product_requests WHERE request_id IS NULL) AS violations
UNION ALL
SELECT 'product_requests', 'request_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_requests WHERE request_id IS NOT NULL
                                         GROUP BY request_id HAVING count(*) > 1))
UNION ALL
SELECT 'support_requests' AS table_name, 'request_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM support_requests WHERE request_id IS NULL) AS violations
UNION ALL
SELECT 'support_requests', 'request_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM support_requests WHERE request_id IS NOT NULL
                                         GROUP BY request_id HAVING count(*) > 1))
UNION ALL
SELECT 'ledger' AS table_name, 'request_id' AS column_name, 'null key' AS "check",
       (SELECT count(*) FROM ledger WHERE request_id IS NULL) AS violations
UNION ALL
SELECT 'ledger', 'request_id', 'repeated key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ledger WHERE request_id IS NOT NULL
                                         GROUP BY request_id HAVING count(*) > 1))
UNION ALL
SELECT 'products', 'product_type_id', 'orphan',
       (SELECT count(*) FROM products WHERE product_type_id IS NOT NULL AND product_type_id NOT IN (SELECT product_type_id FROM product_types))
UNION ALL
SELECT 'requests', 'client_id', 'orphan',
       (SELECT count(*) FROM requests WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM desk_clients))
UNION ALL
SELECT 'product_requests', 'request_id', 'orphan',
       (SELECT count(*) FROM product_requests WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests))
UNION ALL
SELECT 'product_requests', 'product_type_id', 'orphan',
       (SELECT count(*) FROM product_requests WHERE product_type_id IS NOT NULL AND product_type_id NOT IN (SELECT product_type_id FROM product_types))
UNION ALL
SELECT 'support_requests', 'request_id', 'orphan',
       (SELECT count(*) FROM support_requests WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests))
UNION ALL
SELECT 'support_requests', 'support_type_id', 'orphan',
       (SELECT count(*) FROM support_requests WHERE support_type_id IS NOT NULL AND support_type_id NOT IN (SELECT support_type_id FROM support_types))
UNION ALL
SELECT 'support_requests', 'product_id', 'orphan',
       (SELECT count(*) FROM support_requests WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
UNION ALL
SELECT 'ledger', 'request_id', 'orphan',
       (SELECT count(*) FROM ledger WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM requests))
UNION ALL
SELECT 'ledger', 'agent_id', 'orphan',
       (SELECT count(*) FROM ledger WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents))
UNION ALL
SELECT 'ledger', 'state_id', 'orphan',
       (SELECT count(*) FROM ledger WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT unnest([1, 2, 3])))
UNION ALL
SELECT 'product_types', 'name', 'too long',
       (SELECT count(*) FROM product_types WHERE strlen(name) > 100)
UNION ALL
SELECT 'support_types', 'name', 'too long',
       (SELECT count(*) FROM support_types WHERE strlen(name) > 100)
UNION ALL
SELECT 'desk_parameters', 'name', 'too long',
       (SELECT count(*) FROM desk_parameters WHERE strlen(name) > 100)
UNION ALL
SELECT 'desk_parameters', 'value', 'too long',
       (SELECT count(*) FROM desk_parameters WHERE strlen(value) > 100)
UNION ALL
SELECT 'desk_clients', 'name', 'too long',
       (SELECT count(*) FROM desk_clients WHERE strlen(name) > 100)
UNION ALL
SELECT 'agents', 'name', 'too long',
       (SELECT count(*) FROM agents WHERE strlen(name) > 100)
UNION ALL
SELECT 'products', 'name', 'too long',
       (SELECT count(*) FROM products WHERE strlen(name) > 100)
UNION ALL
SELECT 'products', 'description', 'too long',
       (SELECT count(*) FROM products WHERE strlen(description) > 200)
UNION ALL
SELECT 'requests', 'note', 'too long',
       (SELECT count(*) FROM requests WHERE strlen(note) > 200)
