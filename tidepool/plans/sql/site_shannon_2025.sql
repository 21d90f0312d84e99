-- Shannon index (4 dp, never negative zero) and richness per site.
SELECT
    site_name, year, state,
    round(-sum(p * ln(p)) * 10000) / 10000 + 0.0 AS shannon_index,
    CAST(count(DISTINCT species) AS BIGINT) AS species_richness
FROM species_relative_abundance_2025
GROUP BY site_name, year, state
