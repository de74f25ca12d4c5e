-- Mean traded value per date over all rows; a null date is its own group.
SELECT "Date" AS date, avg(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) AS average_traded_value
FROM price_bars GROUP BY "Date"
