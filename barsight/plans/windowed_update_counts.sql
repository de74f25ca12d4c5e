-- Per ticker and five-minute event-time window: distinct revisions received at most
-- ten minutes late, and the close of the latest of them (event time, then update id).
WITH revisions AS (
    SELECT DISTINCT * FROM bar_updates
    WHERE (epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 <= 600
),
windowed AS (
    SELECT *, to_timestamp(floor(epoch_us(event_ts) / 300000000) * 300) AS window_start,
           row_number() OVER (
               PARTITION BY ticker, floor(epoch_us(event_ts) / 300000000)
               ORDER BY event_ts DESC, update_id DESC
           ) AS rn
    FROM revisions
)
SELECT ticker, window_start, CAST(count(*) AS BIGINT) AS n_updates,
       max(CASE WHEN rn = 1 THEN close END) AS last_close
FROM windowed GROUP BY ticker, window_start
