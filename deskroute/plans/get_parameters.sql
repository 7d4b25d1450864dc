-- The cap and the wait threshold as numbers.
SELECT (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 1) AS cap,
       (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 2) AS wait_minutes
