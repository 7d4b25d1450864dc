-- Intake rows and distinct submissions per registration hour.
SELECT date_trunc('hour', registered_at) AS window_start,
       count(*) AS rows, count(DISTINCT request_id) AS submissions
FROM intake WHERE registered_at IS NOT NULL
GROUP BY 1
