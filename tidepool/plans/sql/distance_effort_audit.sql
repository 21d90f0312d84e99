-- Surveyed distance per state and year against the protocol bands.
SELECT state, Year AS year, count(*) AS rows,
       count(*) FILTER (WHERE Distance IS NULL) AS null_distance,
       count(*) FILTER (WHERE Distance = 0) AS zero_distance,
       count(*) FILTER (WHERE Distance > 0 AND Distance < 5) AS below_minimum,
       count(*) FILTER (WHERE Distance >= 5 AND Distance < 30) AS subsampled,
       count(*) FILTER (WHERE Distance = 30) AS full,
       count(*) FILTER (WHERE Distance > 30) AS over_full,
       count(*) FILTER (WHERE Distance < 0) AS negative
FROM west_coast_raw_union
GROUP BY state, Year
