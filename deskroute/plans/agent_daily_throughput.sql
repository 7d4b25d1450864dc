-- Requests finished per agent and day, credited at the first finish.
WITH firsts AS (
    SELECT request_id, event_id, agent_id, finished_at FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY finished_at, event_id) AS rn
        FROM completions WHERE request_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT agent_id, CAST(finished_at AS DATE) AS day, count(*) AS finished
FROM firsts WHERE agent_id IS NOT NULL GROUP BY 1, 2
