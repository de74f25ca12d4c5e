-- The date with the largest mean traded value; NaN first, nulls last, earliest date wins.
SELECT "Date" AS date, avg(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) AS average_traded_value
FROM price_bars GROUP BY "Date"
ORDER BY isnan(average_traded_value) DESC NULLS LAST, average_traded_value DESC NULLS LAST, date ASC NULLS LAST
LIMIT 1
