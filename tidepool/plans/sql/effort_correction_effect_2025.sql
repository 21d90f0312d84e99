-- Raw against effort-corrected totals per state and species.
SELECT state, species, count(*) AS rows,
       CAST(sum(raw) AS BIGINT) AS raw_total,
       sum(corrected) AS corrected_total,
       sum(corrected) / nullif(CAST(sum(raw) AS DOUBLE), 0) AS ratio
FROM (
    SELECT state, species,
        CASE WHEN is_canopy_kelp THEN stipes_raw ELSE amount_raw END AS raw,
        CASE WHEN is_canopy_kelp THEN stipes_extrapolated ELSE amount_extrapolated END AS corrected
    FROM regional_observations_2025
    WHERE (is_canopy_kelp AND stipes_extrapolated IS NOT NULL)
       OR (NOT is_canopy_kelp AND NOT is_no_blade_kelp AND amount_extrapolated IS NOT NULL)
)
GROUP BY state, species
