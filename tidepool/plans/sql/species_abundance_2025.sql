-- Positive effort-corrected abundance per site, state and species.
SELECT
    site_name, year, state, species,
    sum(CASE WHEN is_canopy_kelp THEN stipes_extrapolated
             WHEN NOT is_no_blade_kelp THEN amount_extrapolated END) AS normalized_amount
FROM regional_observations_2025
GROUP BY site_name, year, state, species
HAVING sum(CASE WHEN is_canopy_kelp THEN stipes_extrapolated
                WHEN NOT is_no_blade_kelp THEN amount_extrapolated END) > 0
