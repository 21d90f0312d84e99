-- Every raw class code per state with its cleaned form and species.
WITH codes AS (
    SELECT state, Classcode AS classcode, count(*) AS row_count, min(Year) AS first_year, max(Year) AS last_year,
        regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS cleaned
    FROM west_coast_raw_union
    GROUP BY state, Classcode
)
SELECT state, classcode, cleaned,
       CASE WHEN cleaned IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)') THEN 'Southern Sea Palm'
            ELSE cleaned END AS species,
       coalesce(classcode <> cleaned, false) AS padded,
       row_count, first_year, last_year
FROM codes
