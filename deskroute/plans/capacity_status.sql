-- Pool classification, first matching rule wins.
WITH st AS (
    SELECT request_id, max(state_id) AS state_id FROM ledger GROUP BY request_id
),
totals AS (
    SELECT (SELECT count(*) FROM st WHERE state_id = 2) AS active,
           (SELECT count(*) FROM agents) AS agents
)
SELECT active, agents,
       CASE WHEN agents = 0 THEN 'no agents'
            WHEN agents > active THEN 'free agents'
            WHEN floor(active / agents) < (SELECT CAST(trim(value) AS BIGINT) FROM desk_parameters WHERE parameter_id = 1) THEN 'under cap'
            ELSE 'saturated' END AS status
FROM totals
