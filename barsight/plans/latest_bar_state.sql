-- Latest revision of each ticker and date by event time, ties by the larger update id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY event_ts DESC, update_id DESC) AS rn
    FROM bar_updates
)
SELECT ticker, "Date", update_id, status, open, high, low, close, volume, event_ts FROM ranked WHERE rn = 1
