-- Requests that came, were assigned and still waited at midnight, per active day.
WITH reduced AS (
    SELECT request_id, state_id, assigned_at FROM (
        SELECT *,
               row_number() OVER (PARTITION BY request_id
                   ORDER BY state_id DESC NULLS LAST, agent_id ASC NULLS LAST,
                            assigned_at ASC NULLS LAST) AS rn
        FROM ledger WHERE request_id IS NOT NULL
    ) WHERE rn = 1
),
placed AS (
    SELECT CAST(r.registered_at AS DATE) AS came, l.state_id,
           CASE WHEN l.state_id IN (2, 3) THEN CAST(l.assigned_at AS DATE) END AS gone
    FROM requests r LEFT JOIN reduced l ON l.request_id = r.request_id
    WHERE r.registered_at IS NOT NULL
),
days AS (
    SELECT came AS day FROM placed UNION SELECT gone FROM placed WHERE gone IS NOT NULL
)
SELECT d.day,
       count(*) FILTER (WHERE p.came = d.day) AS registered,
       count(*) FILTER (WHERE p.gone = d.day) AS assigned,
       count(*) FILTER (WHERE p.came <= d.day AND (p.state_id = 1 OR p.gone > d.day)) AS waiting
FROM days d CROSS JOIN placed p
GROUP BY d.day
