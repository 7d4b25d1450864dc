-- Stored text longer than its byte limit.
SELECT 'product_types' AS table_name, 'name' AS column_name, product_type_id AS key_value,
       strlen(name) AS byte_length
FROM product_types WHERE strlen(name) > 100
UNION ALL
SELECT 'support_types' AS table_name, 'name' AS column_name, support_type_id AS key_value,
       strlen(name) AS byte_length
FROM support_types WHERE strlen(name) > 100
UNION ALL
SELECT 'desk_parameters' AS table_name, 'name' AS column_name, parameter_id AS key_value,
       strlen(name) AS byte_length
FROM desk_parameters WHERE strlen(name) > 100
UNION ALL
SELECT 'desk_parameters' AS table_name, 'value' AS column_name, parameter_id AS key_value,
       strlen(value) AS byte_length
FROM desk_parameters WHERE strlen(value) > 100
UNION ALL
SELECT 'desk_clients' AS table_name, 'name' AS column_name, client_id AS key_value,
       strlen(name) AS byte_length
FROM desk_clients WHERE strlen(name) > 100
UNION ALL
SELECT 'agents' AS table_name, 'name' AS column_name, agent_id AS key_value,
       strlen(name) AS byte_length
FROM agents WHERE strlen(name) > 100
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, product_id AS key_value,
       strlen(name) AS byte_length
FROM products WHERE strlen(name) > 100
UNION ALL
SELECT 'products' AS table_name, 'description' AS column_name, product_id AS key_value,
       strlen(description) AS byte_length
FROM products WHERE strlen(description) > 200
UNION ALL
SELECT 'requests' AS table_name, 'note' AS column_name, request_id AS key_value,
       strlen(note) AS byte_length
FROM requests WHERE strlen(note) > 200
