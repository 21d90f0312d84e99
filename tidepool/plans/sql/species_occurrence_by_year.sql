-- Presence of each species per state and year.
WITH p AS (
    SELECT *, CASE WHEN c IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)')
                   THEN 'Southern Sea Palm' ELSE c END AS species
    FROM (SELECT *, regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS c
          FROM west_coast_raw_union)
    WHERE Amount > 0
)
SELECT state, Year AS year, species, count(*) AS presence_rows, CAST(sum(Amount) AS BIGINT) AS total_amount,
       count(DISTINCT Site) AS sites_present,
       count(DISTINCT (Site, Date, Transect)) FILTER (WHERE Site IS NOT NULL AND Date IS NOT NULL AND Transect IS NOT NULL)
           AS transect_visits
FROM p
WHERE species IS NOT NULL
GROUP BY state, Year, species
