-- States, product and support types, and parameters with defaults.
SELECT 'state' AS dimension, id, name, CAST(NULL AS VARCHAR) AS value
FROM (VALUES (1, 'pending'), (2, 'assigned'), (3, 'finished')) AS s(id, name)
UNION ALL
SELECT 'product_type', product_type_id, name, NULL FROM product_types
UNION ALL
SELECT 'support_type', support_type_id, name, NULL FROM support_types
UNION ALL
SELECT 'parameter', parameter_id, name, value FROM desk_parameters
UNION ALL
SELECT 'parameter', d.id, NULL, d.value
FROM (VALUES (1, '2'), (2, '1')) AS d(id, value)
WHERE d.id NOT IN (SELECT parameter_id FROM desk_parameters)
