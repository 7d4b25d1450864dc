-- Mean handling time of requests active at the snapshot, per agent.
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
firsts AS (
    SELECT request_id, event_id, agent_id, finished_at FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY finished_at, event_id) AS rn
        FROM completions WHERE request_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.agent_id, count(*) AS finished,
       avg((epoch_us(f.finished_at) - epoch_us(r.assigned_at)) / 1000000.0) AS avg_handling_seconds
FROM reduced r JOIN firsts f ON f.request_id = r.request_id
WHERE r.state_id = 2 AND r.assigned_at IS NOT NULL
GROUP BY r.agent_id
