-- Distinct revisions received more than an hour after they were produced.
WITH revisions AS (SELECT DISTINCT * FROM bar_updates)
SELECT update_id, ticker, "Date", status, event_ts, received_at,
       (epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 AS delay_seconds
FROM revisions WHERE (epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 > 3600
