-- Diversity mart: every 2025 site with H', richness, J', 1D and California region.
SELECT
    r.site_name,
    CAST(2025 AS BIGINT) AS year,
    r.state,
    r.latitude,
    r.longitude,
    coalesce(h.shannon_index, 0.0) AS shannon_index,
    CAST(coalesce(h.species_richness, 0) AS BIGINT) AS species_richness,
    CASE WHEN coalesce(h.species_richness, 0) <= 1 THEN 0.0
         ELSE round(h.shannon_index / ln(h.species_richness) * 10000) / 10000 + 0.0 END
        AS pielou_evenness,
    round(exp(coalesce(h.shannon_index, 0.0)) * 10000) / 10000 + 0.0 AS hill_1d,
    CASE WHEN r.state = 'CA' THEN
        CASE WHEN round(r.latitude * 1e6) / 1e6 >= 37.83 THEN 'Northern'
             WHEN round(r.latitude * 1e6) / 1e6 >= 34.45 THEN 'Central'
             ELSE 'Southern' END
    END AS ca_region
FROM regional_sites_2025 r
LEFT JOIN site_shannon_2025 h ON r.site_name = h.site_name AND r.state = h.state
ORDER BY r.state NULLS FIRST, r.site_name NULLS FIRST
