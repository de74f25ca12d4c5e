-- The ten callers with the most requests, ties by client id, with their share of all requests.
WITH per_client AS (SELECT client_id, count(*) AS n FROM range_requests GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, client_id ASC) AS INTEGER) AS rank,
       client_id, CAST(n AS BIGINT) AS n_requests,
       n / (SELECT count(*) FROM range_requests) AS share
FROM per_client ORDER BY rank LIMIT 10
