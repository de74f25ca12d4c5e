-- Per endpoint and UTC day: requests, distinct callers and mean service time.
SELECT endpoint, CAST(timezone('UTC', received_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients,
       avg(latency_ms) AS mean_latency_ms
FROM range_requests GROUP BY 1, 2
