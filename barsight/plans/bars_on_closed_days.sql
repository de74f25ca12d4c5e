-- Listed bars dated on a weekend or on a closed day of their exchange.
SELECT b.ticker, b."Date", l.exchange
FROM price_bars b JOIN listings l ON b.ticker = l.ticker
WHERE isodow(b."Date") IN (6, 7)
   OR EXISTS (SELECT 1 FROM trading_days t
              WHERE t.exchange = l.exchange AND t.day = b."Date" AND t.session = 'closed')
