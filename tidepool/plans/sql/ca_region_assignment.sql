-- Reporting region of each registry site from its 6 dp latitude.
SELECT
    site_name,
    latitude,
    CASE WHEN latitude >= 37.83 THEN 'Northern' WHEN latitude >= 34.45 THEN 'Central'
         ELSE 'Southern' END AS ca_region
FROM ca_site_registry
