-- Canopy rows breaking the recording convention per state and year.
WITH r AS (
    SELECT state, Year, Amount, Stipes,
        coalesce(regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')
                 IN ('Giant Kelp', 'Feather Boa Kelp'), false) AS canopy
    FROM west_coast_raw_union
)
SELECT state, Year AS year,
       count(*) FILTER (WHERE canopy) AS canopy_rows,
       count(*) FILTER (WHERE canopy AND Amount >= 1 AND Stipes IS NULL) AS canopy_null_stipes,
       count(*) FILTER (WHERE canopy AND Amount IS NOT NULL AND Amount NOT IN (0, 1)) AS canopy_amount_not_one,
       count(*) FILTER (WHERE NOT canopy AND Stipes IS NOT NULL) AS other_with_stipes
FROM r
GROUP BY state, Year
