-- Completions, then the k oldest pending requests matched to free (level, agent) slots.
WITH reduced AS (
    SELECT request_id, agent_id, state_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
done AS (
    SELECT DISTINCT request_id FROM completions WHERE request_id IS NOT NULL
),
after AS (
    SELECT r.request_id, r.agent_id,
           CASE WHEN d.request_id IS NOT NULL THEN 3 ELSE r.state_id END AS state_id,
           r.assigned_at
    FROM reduced r LEFT JOIN done d ON d.request_id = r.request_id
),
k AS (
    SELECT count(*) AS k
    FROM after a JOIN reduced r ON r.request_id = a.request_id
    WHERE a.state_id = 3 AND r.state_id IS DISTINCT FROM 3
),
loads AS (
    SELECT ag.agent_id, count(a.request_id) AS load
    FROM agents ag LEFT JOIN after a ON a.agent_id = ag.agent_id AND a.state_id = 2
    GROUP BY ag.agent_id
),
cap AS (
    SELECT CAST(trim(value) AS BIGINT) AS cap FROM desk_parameters WHERE parameter_id = 1
),
slots AS (
    SELECT agent_id, level, row_number() OVER (ORDER BY level, agent_id) AS position
    FROM (SELECT agent_id, unnest(range(load, (SELECT cap FROM cap))) AS level
          FROM loads WHERE load < (SELECT cap FROM cap))
),
queue AS (
    SELECT a.request_id,
           row_number() OVER (ORDER BY rq.registered_at NULLS LAST, a.request_id) AS position
    FROM after a LEFT JOIN requests rq ON rq.request_id = a.request_id
    WHERE a.state_id = 1
)
SELECT q.request_id, q.position, s.agent_id,
       CASE WHEN s.agent_id IS NULL THEN 1 ELSE 2 END AS state_id, s.level AS prior_load
FROM queue q LEFT JOIN slots s ON s.position = q.position
WHERE q.position <= (SELECT k FROM k)
