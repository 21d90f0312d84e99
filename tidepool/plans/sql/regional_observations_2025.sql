-- 2025 rows of the three states: recoded, effort-corrected per row, flagged.
WITH stacked AS (
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'CA' AS state
    FROM algae_ca WHERE Year = 2025
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'OR' AS state
    FROM algae_or WHERE Year = 2025
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'WA' AS state
    FROM algae_wa WHERE Year = 2025
),
recoded AS (
    SELECT *,
        CASE WHEN Classcode = 'Southern Sea Palm (<30)' THEN 'Southern Sea Palm'
             WHEN Classcode = 'Southern Sea Palm (>30)' THEN 'Southern Sea Palm'
             ELSE Classcode END AS species
    FROM stacked
)
SELECT
    Site AS site_name,
    Year AS year,
    Classcode AS classcode,
    species,
    Amount AS amount_raw,
    Stipes AS stipes_raw,
    Distance AS distance,
    CAST(Amount AS DOUBLE) / CAST(Distance AS DOUBLE) * 30 AS amount_extrapolated,
    CAST(Stipes AS DOUBLE) / CAST(Distance AS DOUBLE) * 30 AS stipes_extrapolated,
    Latitude AS latitude,
    Longitude AS longitude,
    state,
    coalesce(species IN ('Giant Kelp', 'Feather Boa Kelp'), false) AS is_canopy_kelp,
    coalesce(species = 'No Blade Kelp', false) AS is_no_blade_kelp
FROM recoded
