-- Open days of each listing's exchange, within its listing and the bar history, with no bar.
WITH last_bar AS (SELECT max("Date") AS last FROM price_bars),
expected AS (
    SELECT l.ticker, l.exchange, CAST(d.day AS DATE) AS day
    FROM listings l, last_bar,
         LATERAL (SELECT unnest(generate_series(l.listed_on,
                   least(coalesce(l.delisted_on - 1, last_bar.last), last_bar.last), INTERVAL 1 DAY)) AS day) d
)
SELECT e.ticker, e.exchange, e.day FROM expected e
WHERE isodow(e.day) < 6
  AND NOT EXISTS (SELECT 1 FROM trading_days t WHERE t.exchange = e.exchange AND t.day = e.day AND t.session = 'closed')
  AND NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.ticker = e.ticker AND b."Date" = e.day)
