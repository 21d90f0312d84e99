-- Transect density per region and year; exact 4 dp mean of the 4 dp densities.
SELECT
    coalesce(r.ca_region, 'Southern') AS ca_region,
    d.survey_year,
    count(*) AS transects,
    count(DISTINCT d.site_name) AS sites,
    CAST(sum(d.plant_count) AS BIGINT) AS total_plants,
    CAST(sum(d.total_stipes) AS BIGINT) AS total_stipes,
    CASE WHEN count(d.stipes_per_meter) > 0 THEN
        sign(sum(CAST(round(d.stipes_per_meter * 10000) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(d.stipes_per_meter * 10000) AS HUGEINT))) + count(d.stipes_per_meter))
           // (2 * count(d.stipes_per_meter))) / 10000 + 0.0
    END AS mean_stipes_per_meter
FROM kelp_transect_density d
LEFT JOIN ca_region_assignment r ON d.site_name = r.site_name
GROUP BY 1, 2
