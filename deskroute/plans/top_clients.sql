-- The ten clients with the most requests.
SELECT row_number() OVER (ORDER BY requests DESC, client_id) AS rank, client_id, requests
FROM (SELECT client_id, count(*) AS requests FROM requests WHERE client_id IS NOT NULL GROUP BY 1)
ORDER BY requests DESC, client_id LIMIT 10
