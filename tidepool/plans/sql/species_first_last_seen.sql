-- First and last year each species was present in each state.
WITH p AS (
    SELECT *, CASE WHEN c IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)')
                   THEN 'Southern Sea Palm' ELSE c END AS species
    FROM (SELECT *, regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS c
          FROM west_coast_raw_union)
    WHERE Amount > 0
)
SELECT state, species, min(Year) AS first_year, max(Year) AS last_year,
       count(DISTINCT Year) AS years_present, count(DISTINCT Site) AS sites_present,
       count(*) AS presence_rows
FROM p
WHERE species IS NOT NULL
GROUP BY state, species
