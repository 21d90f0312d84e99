-- 2025 diversity per state and region; exact means rounded half away from zero.
SELECT
    state, ca_region,
    count(*) AS sites,
    sign(sum(CAST(round(shannon_index * 10000) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(shannon_index * 10000) AS HUGEINT))) + count(*)) // (2 * count(*)))
        / 10000 + 0.0 AS mean_shannon,
    sign(sum(CAST(round(hill_1d * 10000) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(hill_1d * 10000) AS HUGEINT))) + count(*)) // (2 * count(*)))
        / 10000 + 0.0 AS mean_hill_1d,
    sign(sum(species_richness))
        * ((200 * abs(sum(species_richness)) + count(*)) // (2 * count(*))) / 100 + 0.0 AS mean_richness,
    count(*) FILTER (WHERE species_richness = 0) AS empty_sites,
    count(*) FILTER (WHERE species_richness = 1) AS single_species_sites
FROM biodiversity_mart_2025
GROUP BY state, ca_region
