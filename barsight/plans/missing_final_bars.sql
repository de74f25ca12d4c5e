-- Ticker-days with only intraday revisions: distinct revisions and the latest event time.
WITH revisions AS (SELECT DISTINCT * FROM bar_updates)
SELECT ticker, "Date", CAST(count(*) AS BIGINT) AS n_updates, max(event_ts) AS last_event_ts
FROM revisions GROUP BY ticker, "Date"
HAVING count(*) FILTER (WHERE status <> 'intraday') = 0
