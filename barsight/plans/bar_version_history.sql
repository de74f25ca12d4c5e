-- Revisions that no other one beats among all that had arrived by then, and when the next such one came.
WITH updates AS (SELECT DISTINCT ON (update_id) * FROM bar_updates),
current AS (
    SELECT * FROM updates u WHERE NOT EXISTS (
        SELECT 1 FROM updates o WHERE o.ticker = u.ticker AND o."Date" = u."Date" AND o.received_at <= u.received_at
          AND (o.event_ts > u.event_ts OR (o.event_ts = u.event_ts AND o.update_id > u.update_id)))
)
SELECT ticker, "Date", update_id, status, open, high, low, close, volume, event_ts, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY ticker, "Date" ORDER BY received_at) AS valid_to
FROM current
