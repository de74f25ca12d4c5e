-- Bars with no null in any column and no NaN in a floating column.
SELECT * FROM price_bars
WHERE ticker IS NOT NULL AND "Date" IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open)
  AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low)
  AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL
