-- Completion events that do not fit the ledger, first reason first.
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
),
events AS (
    SELECT DISTINCT event_id, request_id, agent_id, finished_at FROM completions
),
judged AS (
    SELECT e.event_id, e.request_id,
        CASE
            WHEN e.request_id IS NULL THEN 'no request'
            WHEN r.request_id IS NULL
                 AND e.request_id NOT IN (SELECT request_id FROM intake) THEN 'unknown request'
            WHEN e.event_id <> f.event_id THEN 'repeat'
            WHEN r.request_id IS NOT NULL AND r.state_id IS DISTINCT FROM 2 THEN 'not active'
            WHEN r.state_id = 2 AND e.agent_id IS NOT NULL
                 AND e.agent_id IS DISTINCT FROM r.agent_id THEN 'agent mismatch'
        END AS reason
    FROM events e
    LEFT JOIN reduced r ON r.request_id = e.request_id
    LEFT JOIN firsts f ON f.request_id = e.request_id
)
SELECT event_id, request_id, reason FROM judged WHERE reason IS NOT NULL
