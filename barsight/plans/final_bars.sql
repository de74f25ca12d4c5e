-- Latest final or correction revision per ticker and date (event time, then update id).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY event_ts DESC, update_id DESC) AS rn
    FROM bar_updates WHERE status IN ('final', 'correction')
)
SELECT ticker, "Date", open, high, low, close, volume, status FROM ranked WHERE rn = 1
