-- Ten sites with the highest Hill number in each state.
SELECT state, place, site_name, hill_1d, species_richness, shannon_index
FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY state
        ORDER BY hill_1d DESC, species_richness DESC, site_name ASC NULLS LAST) AS BIGINT) AS place
    FROM biodiversity_mart_2025
)
WHERE place <= 10
