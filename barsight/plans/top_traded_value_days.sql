-- The ten dates with the largest mean traded value, ranked.
WITH per_date AS (
    SELECT "Date" AS date, avg(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) AS average_traded_value
    FROM price_bars GROUP BY "Date"
)
SELECT CAST(row_number() OVER (
           ORDER BY isnan(average_traded_value) DESC NULLS LAST, average_traded_value DESC NULLS LAST, date ASC NULLS LAST
       ) AS INTEGER) AS rank,
       date, average_traded_value
FROM per_date
ORDER BY rank
LIMIT 10
